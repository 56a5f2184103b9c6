"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Every document gets a short vector of transformed statistics.  For each
language and source a minimum-covariance-determinant estimate finds the centre
and spread of the bulk of its documents, and a document whose Mahalanobis
distance from that centre is too large is rejected.

The estimate is the deterministic variant: it starts from medians and quartile
ranges and repeats concentration steps, each of which keeps the three quarters
of a group's documents nearest to the current estimate and estimates anew from
those, until no group's determinant falls any more.  Each step is two grouped
aggregations with partial sums, so a source that holds most rows is summed where
its rows lie, and its estimate goes to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.arrays import ascii_words, let
from tickbars.llm.tables import read_table
from tickbars.plans.workspace import discard, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Transformed statistics, each with the spread below which differences do not
#: matter. Its square is added to the variance, which keeps a statistic that is
#: zero in nearly all documents from making every other value an outlier.
VECTOR = {"word_length": 0.12, "symbol_rate": 0.05, "line_repeats": 0.15, "word_repeats": 0.15, "capital_rate": 0.08}
SUBSET_SHARE = 0.75
#: Makes the covariance of the nearest three quarters of a five-dimensional normal sample that of the whole.
CONSISTENCY = 1.41
#: Concentration goes on while the logarithm of some group's determinant falls by more than this.
LEAST_FALL = 0.01
#: Tasks that the rows of one group are dealt to when its estimate is joined.
GROUP_TASKS = 16
#: Squared distance that one in a hundred thousand normal vectors of five values exceeds.
MAX_SQUARED_DISTANCE = 30.86


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``, the first occurrence included."""
    window = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    windows = F.slice(window, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(starts: Column) -> Column:
        lengths = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(pairs: Column) -> Column:
        """Positions whose hash has an equal neighbour in hash order."""
        same = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda p: p["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(let(let(pairs, repeated_starts), covered))

    return let(windows, count)


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without its text, with a struct ``stats`` of counts; a null text counts as an empty one."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    stats = let(ascii_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        repeated_window_words(words).alias("n_repeat_words"),
    ))
    counted = documents.select(
        *[c for c in documents.columns if c != text_col],
        stats.alias("counted"),
        (F.length(text) - count_chars(text, SPACES)).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_chars(text, CAPITALS).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
    )
    return counted.select(*[c for c in documents.columns if c != text_col], F.struct(
        "counted.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "counted.n_repeat_words", "n_capitals", "lines.n_lines").alias("stats"))


def _vector(stats: str) -> list[Column]:
    s = lambda name: F.col(f"{stats}.{name}")
    share = lambda part, whole: s(part) / F.greatest(s(whole), F.lit(1))
    return [
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))).alias("word_length"),
        F.log1p(share("n_symbols", "n_words")).alias("symbol_rate"),
        share("n_dup_lines", "n_lines").alias("line_repeats"),
        share("n_repeat_words", "n_words").alias("word_repeats"),
        share("n_capitals", "word_chars").alias("capital_rate"),
    ]


def _factored(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Group means ``m_*``, the Cholesky factor ``l_*`` of covariances ``c_*`` with the minimum spreads added, and its ``log_det``."""
    names = list(VECTOR)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{b}_{a}") + (VECTOR[a] ** 2 if a == b else 0.0)
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if a == b else rest / F.col(f"l_{b}_{b}"))
    log_det = sum((2 * F.log(f"l_{a}_{a}") for a in names), F.lit(0.0))
    return groups.select(*keys, *[f"m_{a}" for a in names], *[f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]], log_det.alias("log_det"))


def _squared_distance() -> Column:
    """Squared Mahalanobis distance by forward substitution with the group's Cholesky factor."""
    names, solved = list(VECTOR), []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b, y in zip(names[:i], solved):
            rest = rest - F.col(f"l_{a}_{b}") * y
        solved.append(rest / F.col(f"l_{a}_{a}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns that ``groups`` has for their ``keys``, null where it has none; a group's rows are dealt to several tasks."""
    dealt = rows.withColumn("share", F.floor(F.rand(1) * GROUP_TASKS).cast("int"))
    copies = groups.withColumn("share", F.explode(F.lit(list(range(GROUP_TASKS)))))
    return dealt.join(copies, [*keys, "share"], "left").drop("share")


def covariance_estimates(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``keys``, as a stored table: means and Cholesky factor."""
    names = list(VECTOR)
    pairs = [(b, a) for i, a in enumerate(names) for b in names[: i + 1]]
    quartiles = vectors.groupBy(*keys).agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{a}") for a in names])
    start = _factored(quartiles.select(
        *keys, *[F.col(f"q_{a}")[1].alias(f"m_{a}") for a in names],
        *[(F.pow((F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.349, 2) if a == b else F.lit(0.0)).alias(f"c_{b}_{a}") for b, a in pairs]), keys)
    # the start describes no subset, so any first step is better
    estimate, fall = stored(start.withColumn("log_det", F.lit(float("inf"))), "quality-start"), float("inf")
    while fall > LEAST_FALL:
        near = with_groups(vectors, estimate, keys).select(*vectors.columns, _squared_distance().alias("d2"))
        limits = near.groupBy(*keys).agg(F.percentile_approx("d2", SUBSET_SHARE, 1000).alias("limit"))
        moments = with_groups(near, limits, keys).where("d2 <= limit").groupBy(*keys).agg(
            *[F.avg(a).alias(f"m_{a}") for a in names], *[F.covar_pop(b, a).alias(f"k_{b}_{a}") for b, a in pairs])
        step = _factored(moments.select("*", *[(CONSISTENCY * F.col(f"k_{b}_{a}")).alias(f"c_{b}_{a}") for b, a in pairs]), keys)
        # a group keeps its better estimate, so determinants only fall and the loop ends
        better = stored(estimate.unionByName(step).groupBy(*keys).agg(F.min_by(F.struct(*step.columns[len(keys):]), "log_det").alias("best")).select(*keys, "best.*"), "quality-step")
        fall = estimate.select(*keys, F.col("log_det").alias("before")).join(better, keys).agg(F.max(F.col("before") - F.col("log_det"))).collect()[0][0] or 0.0
        discard(estimate)
        estimate = better
    return estimate


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``id_col``, the text's statistics, ``base_failed``, ``squared_distance`` and ``kept`` for every row.

    ``base_failed`` marks texts under 50 words and texts more than half of whose
    words lie in repeated three-word windows; null and empty texts are among them.
    The others are judged against the bulk of their language and source; null is
    a language or source of its own.  A group too small or too uniform to spread
    is judged by the minimum spreads.  Repeated rows are judged one by one, and
    other columns are left out.
    """
    named = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(k) for c, k in ((lang_col, "group_lang"), (source_col, "group_source"))])
    counted = stored(text_statistics(named), "quality-statistics")
    failed = (F.col("stats.n_words") < MIN_WORDS) | (100 * F.col("stats.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("stats.n_words"))
    keys = ["group_lang", "group_source"]
    vectors = counted.where(~failed).select(*keys, *_vector("stats"))
    estimate = covariance_estimates(vectors, keys)
    judged = with_groups(counted.withColumns({"base_failed": failed} | dict(zip(VECTOR, _vector("stats")))), estimate, keys)
    distance = F.when(~F.col("base_failed"), _squared_distance())
    return judged.select(
        F.col("id").alias(id_col), "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        "base_failed", distance.alias("squared_distance"),
        F.coalesce(distance <= MAX_SQUARED_DISTANCE, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
