"""Secrets in texts, and who they belong to.

Three patterns find what looks like a credential by its form.  Whether a
candidate is live is then a question about the whole corpus: a string that many
owners carry is an example copied from documentation, one that a single owner
carries is theirs.  Candidates are compared by hash; each is counted first per
repository and owner, then over these, so a string copied everywhere is summed
in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.arrays import let
from tickbars.llm.tables import read_table
from tickbars.plans.workspace import stored

#: kind -> (pattern, group that holds the value, least characters of the value)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # shorter runs cannot count, so they are not matched
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
}
#: Unlabelled strings of mixed letters and digits; they count as secrets only if one owner alone carries them.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])(?=[a-z0-9+/_=-]{0,40}[A-Z])(?=[A-Z0-9+/_=-]{0,40}[a-z])[A-Za-z0-9+/_=-]{24,}+"
KINDS = [*PATTERNS, "opaque"]
#: A string carried by this many owners is a copied example.
COPIED_OWNERS = 3
REPLACEMENT = "[secret removed]"


def matches(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Non-overlapping matches from the left as structs of code point positions (end exclusive) and value.

    The text between the matches gives their positions: both lists are cut by the same pattern.
    """
    span = "array<struct<start: int, rank: int, end: int, value: string>>"

    def located(found: Column) -> Column:
        def step(state: Column, match: Column) -> Column:
            start = state["at"] + F.length(match["gap"])
            end = start + F.length(match["hit"])
            value = F.regexp_extract(match["hit"], pattern, group) if group else match["hit"]
            this = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), value.alias("value")))
            return F.struct(end.alias("at"), F.concat(state["spans"], this.cast(span)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
        return F.filter(F.aggregate(found, start, step)["spans"], lambda s: F.length(s["value"]) >= least)

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    paired = F.filter(F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit"))), lambda x: x["hit"].isNotNull())
    return F.when(text.rlike(pattern), let(paired, located)).otherwise(F.array().cast(span))


def candidates(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without its text, with ``spans``: every string that has a secret's form, in order of position."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [matches(text, p, kind, group, least) for kind, (p, group, least) in PATTERNS.items()]
    found.append(matches(text, OPAQUE, "opaque", 0, 24))
    return documents.select(*[c for c in documents.columns if c != text_col], F.array_sort(F.concat(*found)).alias("spans"))


def ownership(spans: DataFrame) -> DataFrame:
    """``secret, repositories, owners`` from rows of ``secret, repository, owner``: distinct carriers of each string."""
    carriers = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = carriers.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """``row, id_col, spans`` for every row; a span is ``start, end, kind, value, repositories, owners, live``.

    Spans of the three named kinds are always reported; ``live`` is false where
    the string is a widely copied example.  Unlabelled strings are reported only
    where they are live.  A null text has no spans; null is an owner and a
    repository of its own.  Repeated rows are reported one by one, other columns
    are left out.
    """
    named = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"))
    found = stored(candidates(named).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("secret", F.xxhash64("span.value"))
    judged = spans.join(ownership(spans), "secret").withColumn("live", F.col("owners") < COPIED_OWNERS)
    kept = judged.where(F.col("live") | (F.col("span.rank") < len(PATTERNS)))
    kinds = F.array(*map(F.lit, KINDS))
    by_row = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.end", F.get(kinds, F.col("span.rank")).alias("kind"), "span.value", "repositories", "owners", "live"))).alias("found"))
    none = F.array().cast(by_row.schema["found"].dataType)
    return found.select("row", F.col("id").alias(id_col)).join(by_row, "row", "left").select("row", id_col, F.coalesce("found", none).alias("spans"))


def without_secrets(text: Column, spans: Column) -> Column:
    """``text`` with every live span replaced; overlapping spans are replaced as one."""
    live = F.filter(spans, lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REPLACEMENT)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.coalesce(gap, F.array().cast("array<string>"))).alias("parts"))

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(live) > 0, let(F.aggregate(live, start, step), joined)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    named = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_list(named), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
