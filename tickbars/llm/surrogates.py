"""Personal data replaced by keyed surrogates, with Spark expressions alone.

Each entity becomes a made-up one of its own kind: digits become digits, letters
become letters of the same script and case, and marks stay; a name after a title
becomes a name of the title's gender, also where the same text has it without one
or after a title that tells none.  The surrogate depends on a key and the entity
without regard to case, so one person is one surrogate in the whole corpus.  Surrogates that two entities share, or that are real entities
themselves, are drawn again until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm.tables import read_table
from tickbars.plans.workspace import stored

MALE = "Mr|Mister|Sir|Herrn?|Monsieur|Señor|Sr|Don|Signore?"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Doña|Signora"
TITLE = rf"(?:{MALE}|{FEMALE}|Mx|Dr|Dra|Doctora?|Doktor|Docteur|Prof|Professor|Professeur|Profesora?|Judge|Rev|Reverend|Capt|Captain|Sgt|Senator)"
#: Letters of one word, with inner capitals, hyphens and apostrophes but without a possessive s.
LETTERS = r"[\p{L}\p{M}]"
TAIL = rf"(?:['’-](?!s(?!{LETTERS})){LETTERS}++)*+"
NAME = rf"(?!{TITLE}(?!{LETTERS}))\p{{Lu}}(?:{LETTERS}++|['’]\p{{Lu}}{LETTERS}++){TAIL}"
BEFORE_NAME = r"(?:\p{Lu}\. ?|(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el|ter|ten|zu) |d['’]|al-)*+"
#: Scripts without case: the word after a title, or the characters before one.
CASELESS_TITLED = r"(?<![\p{L}\p{M}])(?:السيدة|السيد|الدكتورة|الدكتور|الأستاذة|الأستاذ|श्रीमती|श्री|מר|גברת|ד\"ר)\s[\p{Lo}\p{M}]++"
SURNAMES = "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何高林罗羅郑鄭梁谢謝宋唐许許韩韓冯馮邓鄧曹彭曾肖萧蕭田董袁潘蒋蔣蔡余杜叶葉程苏蘇魏吕呂丁任沈姚卢盧姜崔钟鐘谭譚陆陸汪范金石廖贾賈夏韦韋付方白邹鄒孟熊秦邱江尹薛闫段雷侯龙龍史陶黎贺賀顾顧毛郝龚邵万钱錢严嚴武戴莫孔汤"
UNSPACED = r"[\p{IsHan}\p{IsKatakana}\p{IsHangul}ー々]"
#: All these characters come after U+1100; the range is tested first, as scripts take long to look up.
TITLED_AFTER = rf"(?=[\u1100-\x{{10FFFF}}])(?:[{SURNAMES}]\p{{IsHan}}{{0,3}}?(?=先生|女士|小姐|太太|教授|医生|醫生|博士)|(?<!{UNSPACED}){UNSPACED}{{1,12}}?(?=さん|さま|様|氏| 씨))"
# Common given names of the languages above; with a capitalised word behind it, one of them names a person without a title.
GIVEN = (
    "Ahmed Alexander Alice Amy Ana Andrea Andreas Andrew Angela Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christian Christine Claudia Daniel David "
    "Elena Elizabeth Emily Emma Eric Fatima Francisco Frank François George Hans Heinrich Helen Isabel Isabelle Jacques James Javier Jean Jennifer Jessica Joan John "
    "José Joseph Juan Julia Jürgen Karl Karen Katharina Kevin Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel "
    "Mohammed Monika Nancy Nicolas Olga Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Richard Robert Sandra Sarah Sofia Sophie Stefan Stephen "
    "Steven Susan Susanne Sylvie Teresa Thomas Ursula William Wolfgang").split()
#: After titles or a given name: one or more names.
NAMED = rf"(?=\p{{Lu}})(?<!{LETTERS})(?:(?:{TITLE}\.?\s)++|(?:{'|'.join(GIVEN)}) ){BEFORE_NAME}{NAME}(?: {BEFORE_NAME}{NAME})*+"
PERSON = f"{NAMED}|{CASELESS_TITLED}|{TITLED_AFTER}"
#: Each name inside what ``PERSON`` matches.
NAMES = rf"(?<![\p{{L}}\p{{M}}'’-])\p{{Lu}}(?=\.)|(?<!{LETTERS}){NAME}|(?<=\s)[\p{{Lo}}\p{{M}}]++\z|\A{UNSPACED}++\z"
EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
#: Digits that start like a date or a book number, or have a time among them, are no telephone or card number.
OTHER_NUMBER = r"[0-9]{4}[-/.][01]?[0-9][-/.][0-3]?[0-9](?![0-9])|[0-3]?[0-9][-/.][01]?[0-9][-/.][0-9]{4}(?![0-9])|97[89][ -]?(?:[0-9][ -]?){9}[0-9Xx](?![0-9])"
NUMBER = rf"(?=[+(0-9])(?<![\p{{L}}0-9]|[0-9][-:./])(?!{OTHER_NUMBER})\+?\(?[0-9](?:[ ()./-]{{0,2}}[0-9]){{8,18}}(?![\p{{L}}0-9]|:[0-9])"
ADDRESS = r"(?<![\p{L}0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}0-9])"
ENTITY = "|".join([EMAIL, ADDRESS, NUMBER, PERSON])
#: Set around each entity; a control character that texts have themselves is followed by another one.
ESCAPE, ESCAPED, MARK = "\x01", "\x01\x02", "\x01\x03"
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
             "אבגדהוזחטיכלמנסעפצקרשת", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "一丁七三上下中主九二五井人今元光八六公八北十千南口古吉同名和四国土大天太子学小山川工左年心手文日明月木本東林正水火生田白百目石空立竹米糸"]
#: Endings that mark a Latin name's gender.
ENDINGS = {"m": "on", "f": "a"}
#: After this many draws without a free surrogate, its last part grows by a character.
DRAWS_PER_LENGTH = 4


def title_gender(person: Column) -> Column:
    """``m``, ``f``, or ``n`` where no title tells."""
    return F.when(person.rlike(rf"(?<!{LETTERS})(?:{FEMALE})\.?\s"), "f").when(person.rlike(rf"(?<!{LETTERS})(?:{MALE})\.?\s"), "m").otherwise("n")


def known_names(names: Column) -> Column:
    """Pattern of a text's names as they stand without a title, the longest first; empty if there are none."""
    long = F.filter(names, lambda n: F.length(n) > 1)
    ordered = F.transform(F.array_sort(F.transform(long, lambda n: F.struct((-F.length(n)).alias("size"), n.alias("name")))), lambda x: x["name"])
    whole = lambda n: F.when(n.rlike(UNSPACED), n).otherwise(F.concat(F.lit(f"(?<!{LETTERS})"), n, F.lit(f"(?!{LETTERS})")))
    return F.coalesce(F.array_join(F.transform(ordered, whole), "|"), F.lit(""))


def surrogate(entity: Column, gender: Column, key: str, attempt: Column) -> Column:
    def drawn(c: Column, i: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.sha2(F.concat_ws("|", F.lit(key), attempt, F.lower(entity)), 256), i), F.lit(2**31))
        # letters of other scripts become Latin ones
        out = F.when(c.rlike(r"\p{Lu}"), F.substr(F.lit(ALPHABETS[2]), (chance % 26 + 1).cast("int"), F.lit(1))) \
            .when(c.rlike(r"\p{L}"), F.substr(F.lit(ALPHABETS[1]), (chance % 26 + 1).cast("int"), F.lit(1))).otherwise(c)
        for alphabet in ALPHABETS:
            out = F.when(F.instr(F.lit(alphabet), c) > 0, F.substr(F.lit(alphabet), (chance % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    def octet(part: Column, i: Column) -> Column:
        """A number from 0 to 255 with as many digits as ``part``, or three."""
        chance = F.pmod(F.xxhash64(F.sha2(F.concat_ws("|", F.lit(key), attempt, entity), 256), i), F.lit(2**31))
        return F.when(F.length(part) == 1, chance % 10).when(F.length(part) == 2, chance % 90 + 10).otherwise(chance % 156 + 100).cast("string")

    longer = F.concat(entity, F.repeat(F.right(entity, F.lit(1)), F.floor(attempt / DRAWS_PER_LENGTH).cast("int")))
    same = F.when(entity.rlike(r"\A(?:[0-9]{1,3}\.){3}[0-9]{1,3}\z"), F.array_join(F.transform(F.split(longer, r"\."), octet), ".")) \
        .otherwise(F.array_join(F.transform(F.split(longer, ""), drawn), ""))
    latin = entity.rlike(r"\A[\p{IsLatin}'’-]+\z")
    return F.when(latin & (gender == "m"), F.concat(same, F.lit(ENDINGS["m"]))).when(latin & (gender == "f"), F.concat(same, F.lit(ENDINGS["f"]))).otherwise(same)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, gender, surrogate`` for distinct rows of ``entity, gender``, all surrogates distinct and none an entity."""
    drawn = entities.withColumn("attempt", F.lit(0))
    real = entities.select(F.lower("entity").alias("made")).distinct().withColumn("taken", F.lit(True))
    while True:
        drawn = drawn.select("entity", "gender", "attempt", surrogate(F.col("entity"), F.col("gender"), key, F.col("attempt")).alias("surrogate")).withColumn("made", F.lower("surrogate"))
        first = F.row_number().over(Window.partitionBy("made").orderBy("entity", "gender")) > 1
        drawn = stored(drawn.withColumn("again", first).join(real, "made", "left").withColumn("again", F.col("again") | F.col("taken").isNotNull()), "surrogates")
        if drawn.where("again").isEmpty():
            return drawn.select("entity", "gender", "surrogate")
        drawn = drawn.select("entity", "gender", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, n_entities`` for every row, with surrogates in the text.

    A null text stays null and has no entities.  Repeated rows are treated one by
    one and get equal texts; other columns are left out.
    """
    # gaps and entities in turn, so that the pattern runs over each text once
    parts = F.split(F.regexp_replace(F.replace(F.col(text_col), F.lit(ESCAPE), F.lit(ESCAPED)), ENTITY, f"{MARK}$0{MARK}"), MARK, -1)
    every_second = lambda parts, first: F.filter(parts, lambda part, i: i % 2 == first)
    is_person = lambda hit: ~hit.rlike("[0-9@]")
    names = F.array_distinct(F.flatten(F.transform(F.filter(every_second("parts", 1), is_person), lambda hit: F.regexp_extract_all(hit, F.lit(NAMES), F.lit(0)))))
    split = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), parts.alias("parts")).withColumn("names", names) \
        .withColumn("known", known_names(F.col("names")))
    # names are marked one by one, with and without title, so that each has its own surrogate wherever it stands
    marked = F.transform("parts", lambda part, i: F.when(i % 2 == 0, F.when(F.col("known") == "", part).otherwise(F.regexp_replace(part, F.col("known"), F.lit(f"{MARK}k$0{MARK}"))))
                         .when(is_person(part), F.regexp_replace(part, F.lit(NAMES), F.concat(F.lit(MARK), title_gender(part), F.lit(f"$0{MARK}"))))
                         .otherwise(F.concat(F.lit(f"{MARK}-"), part, F.lit(MARK))))
    again = F.when(F.col("known") == "", 0).otherwise(F.aggregate(every_second("parts", 0), F.lit(0), lambda n, gap: n + F.regexp_count(gap, F.concat(F.lit("(?:"), "known", F.lit(")(?: (?:"), "known", F.lit("))*")))))
    split = split.select("row", "id", (F.size(every_second("parts", 1)) + again).alias("n"), F.split(F.array_join(marked, ""), MARK, -1).alias("parts"))
    # a mention whose title tells no gender, or without one, has that of the name's first mention that does
    gendered = F.filter(every_second("parts", 1), lambda hit: F.left(hit, F.lit(1)).isin("m", "f"))
    split = split.withColumn("gendered", gendered)
    first = lambda hit: F.left(F.get(F.filter("gendered", lambda t: F.substr(t, F.lit(2)) == F.substr(hit, F.lit(2))), F.lit(0)), F.lit(1))
    code = lambda hit: F.when(F.left(hit, F.lit(1)).isin("k", "n"), F.coalesce(first(hit), F.lit("n"))).otherwise(F.left(hit, F.lit(1)))
    found = stored(split.select("row", "id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.transform(every_second("parts", 0), lambda gap: F.replace(gap, F.lit(ESCAPED), F.lit(ESCAPE))).alias("gaps"),
                                F.transform(every_second("parts", 1), lambda hit: F.struct(F.substr(hit, F.lit(2)).alias("hit"), code(hit).alias("code"))).alias("hits")), "personal-data")
    gender = F.when(F.col("found.code").isin("m", "f"), F.col("found.code")).otherwise("")
    hits = found.select("row", F.posexplode("hits").alias("place", "found")).select("row", "place", "found.hit", gender.alias("gender"), F.lower("found.hit").alias("entity"))
    made = distinct_surrogates(hits.select("entity", "gender").distinct(), key)
    capital = F.when(F.col("hit").rlike(r"\A\p{Lu}"), F.concat(F.upper(F.substring("surrogate", 1, 1)), F.expr("substring(surrogate, 2)"))).otherwise(F.col("surrogate"))
    by_row = hits.join(made, ["entity", "gender"]).groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", capital.alias("new")))), lambda x: x["new"]).alias("new"))
    new = F.coalesce("new", F.array().cast("array<string>"))
    rebuilt = F.array_join(F.zip_with("gaps", new, lambda gap, made: F.concat(gap, F.coalesce(made, F.lit("")))), "")
    return found.join(by_row, "row", "left").select(F.col("id").alias(id_col), rebuilt.alias("text"), F.col("n").alias("n_entities"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key="corpus")
