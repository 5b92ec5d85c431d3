"""Strict parsing of JSON messages, once per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number that is a field's value: everything up to its colon (strings are skipped
# whole), then the number.
_FIELD_NUMBER = (r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]))*+:\s*+)'
                 r'(-?[0-9][0-9.eE+\-]*+)')


def with_message(rows: DataFrame, text: Column, layout: str, name: str) -> DataFrame:
    """Adds the struct ``name``: the message in ``text`` read by ``layout``, or null unless
    the text is exactly one JSON object with double-quoted names and strings.

    The text is read as the first of two list elements, since a plain read accepts anything
    after the object. The one-row ``explode`` keeps later filters above the parse; without it
    Spark copies the parse into each filter and each column.
    """
    objects = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{layout}>>",
                          {"allowSingleQuotes": "false"})
    read = rows.select("*", F.explode(F.array(objects)).alias("_objects"))
    return read.withColumn(name, F.when(F.size("_objects") == 2, F.col("_objects")[0])).drop("_objects")


def quoted_numbers(text: Column) -> Column:
    """The message with the numbers of its fields as strings, so that ``5.10`` and long
    decimals keep their spelling when read as text. Numbers in lists stay numbers."""
    return F.regexp_replace(text, F.lit(_FIELD_NUMBER), F.lit('$1"$2"'))
