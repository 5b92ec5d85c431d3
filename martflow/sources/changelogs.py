"""Changelogs as delimited text files: the row kind, then the row's fields.

Fields are separated by a vertical bar and quoted. A missing value is written ``\\N``. A
backslash, a line feed and a carriage return inside a value are written ``\\s``, ``\\n`` and
``\\r``, so every row is one line, large files can be read in parts, and any text comes back
as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORMAT = {"sep": "|", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}
MISSING = "\\N"
#: How characters are written. The backslash comes first on writing and last on reading.
ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _written(name: str) -> Column:
    text = F.col(name).cast("string")
    for character, shown in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(shown))
    return F.coalesce(text, F.lit(MISSING)).alias(name)


def _read(name: str, kind: str) -> Column:
    text = F.col(name)
    for character, shown in reversed(ESCAPES):
        text = F.replace(text, F.lit(shown), F.lit(character))
    return text.cast(kind).alias(name)


def write_changelog(rows: DataFrame, path: str) -> None:
    """Writes rows, whose first column is the row kind, to a new folder."""
    rows.select(*map(_written, rows.columns)).write.options(**FORMAT, quoteAll="true").csv(path)


def read_changelog(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """The rows of a folder of changelog files: ``row_kind``, then the named columns with
    their types. Lines without a row kind are left out."""
    schema = ", ".join(f"`{name}` string" for name in ("row_kind", *types))
    lines = spark.read.schema(schema).options(**FORMAT, nullValue=MISSING).csv(path)
    return (lines.where(F.col("row_kind").isNotNull())
            .select("row_kind", *(_read(name, kind) for name, kind in types.items())))
