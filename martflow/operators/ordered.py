"""Ordered computations per key that stay distributed when one key is hot.

A plain ``Window.partitionBy(key)`` puts all rows of a key in one task. When one
account or device may hold a third of all rows, that task holds a third of the data.
These helpers split each key's rows into time (or sequence) buckets. They work
inside ``(key, bucket)`` partitions and carry what a bucket needs from its neighbours:

* ``with_sequence``: global row numbers per key. Local row numbers, plus an offset
  from a prefix sum over the small per-bucket count table.
* ``running_totals``: cumulative sum, count, max and min up to each row, all rows of
  equal order value included. Local running values, plus prefix totals of earlier
  buckets.
* ``with_neighbour``: a value of the row before or after. The bucket's outermost row comes
  from the small table of one edge row per bucket.
* ``range_frame``: aggregates over a trailing time span. Rows near a bucket's end
  are copied into the next bucket as look-back rows.
* ``row_frame``: aggregates over a frame of neighbouring rows by sequence number,
  with copies of the boundary rows of adjacent blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_carried(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """The rows of each (key, bucket) and the one row carried into it, which is not ``_own``.

    Carried rows take the rows' own way to a partition. There is one per bucket, so on a long
    history they are too many to join from memory.
    """
    return rows.withColumn("_own", F.lit(True)).unionByName(
        carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)


def with_sequence(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  name: str = "seq") -> DataFrame:
    """Add a 1-based row number per key in ``order``.

    ``bucket`` must not decrease along ``order`` (for example a time bucket of the
    first order column). Work per task is bounded by the bucket size, and the
    per-bucket count table has one row per (key, bucket).
    """
    b = df.withColumn("_b", bucket)
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_b").orderBy("_own", *order)
    number = F.max("_off").over(inside) + F.row_number().over(inside) - 1  # without the carried row
    return (_with_carried(b, offsets).withColumn(name, number.cast("bigint"))
            .where("_own").drop("_b", "_off", "_own"))


def running_totals(df: DataFrame, keys: list[str], order_col: str, bucket: Column,
                   sums: list[str] = (), maxes: list[str] = (), mins: list[str] = (),
                   count_name: str | None = None) -> DataFrame:
    """Cumulative aggregates per key up to each row, rows of equal ``order_col``
    included (a RANGE frame). Adds ``run_sum_<c>``, ``run_max_<c>``, ``run_min_<c>``
    and optionally a running row count.

    ``bucket`` must not decrease with ``order_col``, and equal values of
    ``order_col`` must fall in one bucket.
    """
    b = df.withColumn("_b", bucket)
    totals = b.groupBy(*keys, "_b").agg(
        *[F.sum(c).alias(f"_ts_{c}") for c in sums],
        *[F.max(c).alias(f"_tx_{c}") for c in maxes],
        *[F.min(c).alias(f"_tn_{c}") for c in mins],
        F.count(F.lit(1)).alias("_tc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *keys, "_b",
        *[F.sum(f"_ts_{c}").over(before).alias(f"_ps_{c}") for c in sums],
        *[F.max(f"_tx_{c}").over(before).alias(f"_px_{c}") for c in maxes],
        *[F.min(f"_tn_{c}").over(before).alias(f"_pn_{c}") for c in mins],
        F.sum("_tc").over(before).alias("_pc"))
    frame = (Window.partitionBy(*keys, "_b").orderBy("_own", order_col)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    result = []
    for c in sums:
        here, earlier = F.sum(c).over(frame), F.max(f"_ps_{c}").over(frame)
        result.append(F.coalesce(here + earlier, here, earlier).alias(f"run_sum_{c}"))
    for c in maxes:
        result.append(F.greatest(F.max(c).over(frame), F.max(f"_px_{c}").over(frame)).alias(f"run_max_{c}"))
    for c in mins:
        result.append(F.least(F.min(c).over(frame), F.min(f"_pn_{c}").over(frame)).alias(f"run_min_{c}"))
    if count_name:
        count = F.count_if("_own").over(frame) + F.coalesce(F.max("_pc").over(frame), F.lit(0))
        result.append(count.cast("bigint").alias(count_name))
    helper = [c for c in prefix.columns if c not in keys]
    return _with_carried(b, prefix).select("*", *result).where("_own").drop(*helper, "_own")


def with_neighbour(df: DataFrame, keys: list[str], order: str, bucket: Column, value: str,
                   name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the key's row before each one in ``order``, or of the row
    ``following`` it; null where there is none. Nulls come first in ``order``, and ``bucket``
    must not decrease along it."""
    def towards(c: str) -> Column:
        return F.col(c).desc_nulls_last() if following else F.col(c).asc_nulls_first()

    b = df.withColumn("_b", bucket)
    outermost = F.min_by if following else F.max_by
    edges = b.groupBy(*keys, "_b").agg(outermost(F.struct(value), F.struct(order)).alias("_edge"))
    edges = edges.select(*keys, "_b", F.lag("_edge").over(
        Window.partitionBy(*keys).orderBy(towards("_b"))).alias("_beyond"))
    seen = F.lag(F.coalesce("_beyond", F.struct(value))).over(
        Window.partitionBy(*keys, "_b").orderBy("_own", towards(order)))
    return (_with_carried(b, edges).withColumn(name, seen[value])
            .where("_own").drop("_b", "_beyond", "_own"))


def range_frame(df: DataFrame, keys: list[str], time_col: str, span_seconds: int,
                bucket_seconds: int, aggs: dict) -> DataFrame:
    """Aggregates over the rows of the same key with time in
    ``[time - span, time]`` (bounds and equal times included).

    ``aggs`` maps an output name to a function of a window spec returning a column,
    for example ``{"amount_1m": lambda w: F.sum("amount").over(w)}``. Rows in the
    last ``span`` of a bucket are copied into the next bucket, so each bucket sees
    every row its frames reach.
    """
    if span_seconds > bucket_seconds:
        raise ValueError("bucket_seconds must be at least span_seconds")
    span_us = span_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    t_us = F.unix_micros(F.col(time_col))
    bucket = F.floor(t_us / F.lit(bucket_us)).cast("bigint")
    native = df.withColumn("_b", bucket).withColumn("_native", F.lit(True))
    tail = (df.where(t_us - bucket * F.lit(bucket_us) >= F.lit(bucket_us - span_us))
            .withColumn("_b", bucket + 1).withColumn("_native", F.lit(False)))
    both = native.unionByName(tail).withColumn("_t_us", t_us)
    w = Window.partitionBy(*keys, "_b").orderBy("_t_us").rangeBetween(-span_us, Window.currentRow)
    out = both.select("*", *[fn(w).alias(name) for name, fn in aggs.items()])
    return out.where(F.col("_native")).drop("_b", "_native", "_t_us")


def row_frame(df: DataFrame, keys: list[str], seq_col: str, lower: int, upper: int,
              aggs: dict, block_rows: int = 100_000) -> DataFrame:
    """Aggregates over the rows whose sequence number lies in
    ``[seq + lower, seq + upper]`` within the key (``lower <= 0 <= upper``).

    Rows are grouped in blocks of ``block_rows`` sequence numbers; the last
    ``-lower`` rows of a block are copied into the next block and the first
    ``upper`` rows into the previous one.
    """
    if -lower >= block_rows or upper >= block_rows:
        raise ValueError("frame wider than a block")
    pos = F.col(seq_col) - 1
    block = F.floor(pos / F.lit(block_rows)).cast("bigint")
    in_block = pos - block * F.lit(block_rows)
    parts = [df.withColumn("_blk", block).withColumn("_native", F.lit(True))]
    if lower < 0:
        parts.append(df.where(in_block >= block_rows + lower)
                     .withColumn("_blk", block + 1).withColumn("_native", F.lit(False)))
    if upper > 0:
        parts.append(df.where(in_block < upper)
                     .withColumn("_blk", block - 1).withColumn("_native", F.lit(False)))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    w = Window.partitionBy(*keys, "_blk").orderBy(seq_col).rowsBetween(lower, upper)
    out = both.select("*", *[fn(w).alias(name) for name, fn in aggs.items()])
    return out.where(F.col("_native")).drop("_blk", "_native")


def counts_below(df: DataFrame, value: Column, buckets: int = 1000) -> DataFrame:
    """Per distinct ``value``: the number of rows ``below`` it and that of ``all`` rows.

    Distinct values are counted first and their counts summed up within ``buckets`` ranges of
    about equal size, so that no task sorts all values.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    cuts = F.percentile_approx("value", F.array(*(F.lit(i / buckets) for i in range(1, buckets))))
    cuts, total = counts.agg(F.array_distinct(cuts), F.sum("_n")).first()  # at most ``buckets`` values
    place = F.size(F.filter(F.lit(cuts or [0]), lambda cut: cut < F.col("value")))
    summed = running_totals(counts.withColumn("_all", F.lit(0)), ["_all"], "value", place, sums=["_n"])
    return summed.select("value", F.lit(total or 0).alias("all"), (F.col("run_sum__n") - F.col("_n")).alias("below"))
