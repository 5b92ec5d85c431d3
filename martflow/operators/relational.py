"""Relational operators on the facts: set and bag operations between carts and order
lines, ordered pagination, grouped totals and distinct sums.

Bag operations are written as one grouped count per side over a tagged union. The
group keys treat nulls as equal, as set operations do. This needs no join and no
replication of rows by their multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _tagged_counts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    a = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    b = right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    return (a.unionByName(b).groupBy(*keys)
            .agg(F.sum("_l").cast("bigint").alias("_lc"), F.sum("_r").cast("bigint").alias("_rc")))


def intersect_all_counts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Bag intersection as one row per key with ``copies = min(left, right) > 0``."""
    c = _tagged_counts(left, right, keys)
    copies = F.least("_lc", "_rc")
    return c.where(copies > 0).select(*keys, copies.alias("copies"))


def except_all_counts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Bag difference as one row per key with ``copies = left - right > 0``."""
    c = _tagged_counts(left, right, keys)
    copies = F.col("_lc") - F.col("_rc")
    return c.where(copies > 0).select(*keys, copies.alias("copies"))


def intersect_distinct(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    c = _tagged_counts(left, right, keys)
    return c.where((F.col("_lc") > 0) & (F.col("_rc") > 0)).select(*keys)


def except_distinct(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    c = _tagged_counts(left, right, keys)
    return c.where((F.col("_lc") > 0) & (F.col("_rc") == 0)).select(*keys)


def union_distinct(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    out = frames[0].select(*keys)
    for f in frames[1:]:
        out = out.unionByName(f.select(*keys))
    return out.distinct()


def page_rows(df: DataFrame, order: list, offset: int, n: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` of a total order, with their rank.

    ``orderBy().limit()`` takes the top ``offset + n`` rows of each partition before
    merging, so the whole table is never sorted in one task.
    """
    top = df.orderBy(*order).limit(offset + n)
    w = Window.orderBy(*order)
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") > offset)


def distinct_sum(df: DataFrame, keys: list[str], col: str, name: str,
                 count_name: str | None = None) -> DataFrame:
    """``SUM(DISTINCT col)`` per key, with an optional row count. Spark plans this as
    an aggregate on (key, value) first, so a hot key is reduced on the map side."""
    aggs = [F.sum_distinct(col).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def merge_wide_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Fills each null field of a left row from the right row with the same key;
    fields only the right side has are added."""
    shared = [c for c in left.columns if c in right.columns and c != key]
    r = right.select(F.col(key), *[F.col(c).alias(f"_r_{c}") for c in right.columns if c != key])
    j = left.join(r, key, "left")
    out = [F.col(key)]
    for c in left.columns:
        if c == key:
            continue
        out.append(F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if c in shared else F.col(c))
    out += [F.col(f"_r_{c}").alias(c) for c in right.columns if c != key and c not in left.columns]
    return j.select(*out)


def filter_by_tag(docs: DataFrame, array_col: str, text: str, sep: str = ",") -> DataFrame:
    """Keeps rows whose string array, joined with ``sep``, contains ``text``."""
    return docs.where(F.array_join(F.col(array_col), sep).contains(text))
