"""Headed CSV export and import that round-trips every value of the landing tables.

Options are pinned so that nothing is lost on the way out and back: blanks around text are kept
(Spark trims them on write by default), quotes are doubled as in RFC 4180, an unquoted empty field
is NULL while a quoted empty field is the empty string, timestamps keep microseconds, and records
may span lines. Columns are read back by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# The reader maps a quoted empty field to this marker (its default would make it NULL, like an
# unquoted one), and ``read_csv`` turns the marker back into the empty string. A text that consists of
# markers is written with one more, which reading takes off again, so that no text can be mistaken for one.
_EMPTY_MARK = "\u0001"
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "inferSchema": "false",
                "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output."""
    text = lambda c: F.when(F.col(c).rlike(f"^{_EMPTY_MARK}+$"), F.concat(c, F.lit(_EMPTY_MARK))).otherwise(F.col(c))
    marked = df.select(*(text(c).alias(c) if kind == "string" else c for c, kind in df.dtypes))
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` into ``schema``, binding columns by header name.

    Every field is read as text and cast; a column missing from the file becomes NULL.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    present = set(raw.columns)

    def field(f: T.StructField) -> F.Column:
        if f.name not in present:
            return F.lit(None).cast(f.dataType)
        text = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(text.rlike(f"^{_EMPTY_MARK}+$"), text.substr(F.lit(2), F.length(text))).otherwise(text)
        return F.when(text != _EMPTY_MARK, text).cast(f.dataType)

    return raw.select([field(f).alias(f.name) for f in schema.fields])


def multiset_comparison(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: rows of each side and whether both hold the same rows the same number of times.

    Every value of a row, and which of them are NULL, goes into two independent 64-bit hashes. Their exact sums over
    either side agree if the rows do, in any order; for other rows that happens by chance once in some 10^38 cases. So
    no row is shuffled, however large the tables are. Values must be flat: numbers, text, dates or times.
    """
    cols = expected.columns
    both = (expected.select(*cols, F.lit(True).alias("_in"))
            .unionByName(actual.select(*cols, F.lit(False).alias("_in"))))
    values = [*(F.col(c).isNull() for c in cols), *cols]

    def difference(seed: int) -> F.Column:
        mark = F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")
        return F.coalesce(F.sum(F.when(F.col("_in"), mark).otherwise(-mark)), F.lit(0))

    rows_in, rows_out = F.count_if("_in"), F.count_if(~F.col("_in"))
    return both.agg(rows_in.alias("rows_written"), rows_out.alias("rows_read_back"),
                    ((rows_in == rows_out) & (difference(1) == 0) & (difference(2) == 0)).alias("equal"))
