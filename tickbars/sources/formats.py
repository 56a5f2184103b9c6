"""Tables as files of any common format, without loss.

Columnar files keep every value as it is.  Text files do not by themselves, so
here every row stands on one line, and files can be read in pieces: in CSV, line
breaks and backslashes inside texts are escaped with a backslash.  A null stays
apart from an empty text, white space around texts is kept, times have all their
digits, and instants carry their offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "orc", "json", "csv")

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMES,
    # quotes are doubled, as other CSV readers expect
    "csv": _TIMES | {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}
#: An empty field without quotes is read as this, and this as null.  No escaped text equals it.
_CSV_NULL = {"nullValue": "\\N"}


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {', '.join(FORMATS)}, not {fmt!r}")


def one_line(text: Column) -> Column:
    """A text without line breaks, from which ``many_lines`` gets it back."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def many_lines(text: Column) -> Column:
    # a doubled backslash is set aside first, so that its second half never joins the letter behind it
    pieces = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(pieces, "\\")


def _texts(df: DataFrame, fmt: str, change) -> DataFrame:
    if fmt != "csv":
        return df
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """A writer of ``df`` in ``fmt``."""
    _check(fmt)
    return _texts(df, fmt, one_line).write.format(fmt).options(**OPTIONS[fmt])


def read(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """A table that ``writer`` wrote, with its declared schema."""
    _check(fmt)
    options = OPTIONS[fmt] | (_CSV_NULL if fmt == "csv" else {})
    return _texts(spark.read.format(fmt).schema(schema).options(**options).load(path), fmt, many_lines)
