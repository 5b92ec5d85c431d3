"""Mix sources to target weights by weighted random sampling, in DataFrame functions only.

Every document gets an exponential key, divided by its quality weight, so that better documents
tend to come first. A source's target is filled with whole passes over it, then with its
documents in key order until the rest of the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from martflow.llm.common import SPACE, settle

#: Key ranges per source. Only the range in which a target ends is sorted by row.
RANGES = 1 << 14
#: Quality of the texts with the most symbols; the best have 1.
LEAST_QUALITY = 0.1
#: Slices of a source's rows that are joined with its plan apart from each other.
SLICES = 64


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: words to take from each.

    Sources weigh 1, 2, 3 and so on again, in code point order with a missing name last, and
    share the sum of all sizes. A target stops at ``most`` times its source's size; the excess
    is shared anew by weight. This is filling vessels to one water level: with sources sorted
    by the level at which they are full, the level is the highest that any suffix of them gives.
    """
    ranked = sources.withColumn("weight", 1 + F.pmod(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(3)))
    limit = F.col("source_size") * F.lit(most)
    by_level = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    levels = ranked.withColumn("limit", limit).withColumn(
        "level", (F.sum("source_size").over(everything)
                  - F.sum("limit").over(by_level) + F.col("limit"))
        / (F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")))
    return levels.select("source", "source_size", F.least(
        "limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def sampling_key(seed: int, weight: Column) -> Column:
    """An exponential key with rate ``weight`` for each ``doc_id``, the same in every run."""
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11)
    return -F.log((hashed + 0.5) / F.lit(2.0 ** 53)) / weight


def key_range(key: Column) -> Column:
    """The range of a sampling key. Keys of the least quality spread evenly over all ranges, and
    no range gets over ``1 / LEAST_QUALITY`` times an even share of the documents of any quality."""
    return F.floor((1 - F.exp(-LEAST_QUALITY * key)) * RANGES).cast("int")


def takes(docs: DataFrame, size: Column, quality: Column, seed: int = 17) -> DataFrame:
    """Each document with ``size``, ``source_size``, ``target`` and ``times``, how often it is taken.

    ``docs`` has ``doc_id`` and ``source``, and ``quality`` lies between ``LEAST_QUALITY`` and 1. Rows are whole documents: a target is met to within
    half of the document at which it ends. Documents without words are taken with no words.
    Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    key = sampling_key(seed, quality)
    keyed = settle(docs.select("doc_id", "source", size.cast("long").alias("size"),
                               key.alias("key")).withColumn("range", key_range(F.col("key"))))
    targets = source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = targets.withColumn("passes", F.coalesce(whole, F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    # The range in which each source's target ends, and the words before it.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("of"), "range", upto.alias("upto"), (upto - F.col("size")).alias("before"))
    ends = targets.join(ranges, F.col("source").eqNullSafe(F.col("of"))).where("upto > rest").groupBy(
        "source").agg(F.min(F.struct("range", "before")).alias("end"))
    plan = targets.alias("t").join(ends.alias("e"), F.expr("t.source <=> e.source"), "left").select(
        F.col("t.source").alias("of"), "source_size", "target", "passes", "rest", "end")
    # A source may hold a third of all rows, so its plan is copied for slices of them.
    plan = plan.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    rows = keyed.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")).join(
        plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).drop(
        "of", "slice", "part")
    inside = rows.where(F.col("range") == F.col("end.range"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    inside = inside.withColumn("more", (
        F.col("end.before") + upto - F.col("size") / 2 <= F.col("rest")).cast("int"))
    outside = rows.where(~F.col("range").eqNullSafe(F.col("end.range"))).withColumn(
        "more", (F.col("end").isNull() | (F.col("range") < F.col("end.range"))).cast("int"))
    return inside.unionAll(outside).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("passes") + F.col("more")).otherwise(0).alias("times"))


def _words() -> Column:
    return F.expr(f"size(array_remove(split(coalesce(text, ''), '{SPACE}+'), ''))")


def _quality(words: Column) -> Column:
    """From ``LEAST_QUALITY`` to 1: the fewer symbols a text has per word, the better."""
    symbols = F.expr("regexp_count(coalesce(text, ''), '[#*$%&|<>]')")
    return F.greatest(F.lit(LEAST_QUALITY), 1 - symbols / F.greatest(words, F.lit(1)))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return takes(docs, _words(), _quality(_words())).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Rows with one ``doc_id`` are told apart by source and size, and identical ones are taken
    equally often.
    """
    chosen = takes(docs, _words(), _quality(_words())).groupBy("doc_id", "source", "size").agg(
        F.max("times").alias("times")).where("times > 0")
    rows = docs.select("doc_id", "source", _words().cast("long").alias("size"),
                       F.struct("*").alias("row"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("doc_id", "source", "size")]
    return (rows.alias("d").join(chosen.alias("c"), same)
            .select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select("row.*"))
