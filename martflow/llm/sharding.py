"""Even shards of a corpus: best-fit-decreasing packing of groups that must stay together."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.window import Window

from martflow.llm.common import settle

#: A group with more than one part in so many of the corpus is packed as an item of its own, of
#: which there are fewer than this. The smaller ones are hashed into as many items, so that the
#: packing's input has a fixed size however large the corpus is.
UNITS = 1 << 15


def pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item; bins hold ``capacity``, and only a larger item overfills one.

    Items enter in order of falling size. Open bins are kept sorted by the room left, so the
    tightest one that fits is found by binary search; a new bin opens when none fits.
    """
    bins, n_bins, room = [0] * len(sizes), 0, []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, bins[i] = room.pop(at)
        else:
            left, bins[i], n_bins = max(capacity, sizes[i]), n_bins, n_bins + 1
        insort(room, (left - sizes[i], bins[i]))
    return bins


def pack_evenly(sizes: Sequence[int], n_bins: int) -> list[int]:
    """The bin of each item, in ``n_bins`` bins of as equal a size as whole items allow.

    An item larger than an even share gets a bin for itself. The others are packed with the
    smallest capacity, to a 4096th, that needs no more bins than are left.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    bins, alone, rest = [0] * len(sizes), 0, sum(sizes)
    while alone < min(n_bins - 1, len(order)) and sizes[order[alone]] * (n_bins - alone) > rest:
        bins[order[alone]] = alone
        rest -= sizes[order[alone]]
        alone += 1
    items, left = order[alone:], n_bins - alone
    if not items:
        return bins
    held = [sizes[i] for i in items]
    high = max(-(-rest // left), held[0])
    low, near = high - 1, high // 4096
    step = near + 1
    while max(packed := pack(held, high)) >= left:
        low, high, step = high, high + step, 2 * step
    while high - low > near + 1:
        middle = (low + high) // 2
        if max(tried := pack(held, middle)) < left:
            high, packed = middle, tried
        else:
            low = middle
    for i, b in zip(items, packed):
        bins[i] = alone + b
    return bins


def packing_items(rows: DataFrame) -> list[Row]:
    """What is packed, from rows (``group``, ``size``): ``item``, ``large``, ``size`` and ``rows``.

    A large item is one group, named by it; another one holds all small groups of a hash.
    """
    groups = settle(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    share = (groups.agg(F.sum("size")).first()[0] or 0) // UNITS
    large = F.col("size") > share
    item = F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(UNITS)))
    return groups.groupBy(item.alias("item"), large.alias("large")).agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows")).orderBy("large", "item").collect()


def shard(docs: DataFrame, n_shards: int, size: Column, group: Column, key: Column) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its gapless place in the shard.

    Rows with an equal ``group`` share a shard, and shards come out near equal in the sum of
    ``size``; a group larger than an even share makes its shard larger. ``key`` orders rows
    within slices of a shard; rows with equal keys take neighbouring slots in any order. An
    empty table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    items = packing_items(docs.select(F.xxhash64(group).alias("group"), size.alias("size")))
    bins = pack_evenly([i["size"] for i in items], n_shards)
    slices = 64 + sum(i["rows"] for i in items) // 200_000
    # Names of its own, which no column of the table can have.
    own = lambda name: f"__{name}_of_packing"

    def shards_of(large: bool, name: str) -> DataFrame:  # fewer than UNITS rows, or as many
        return F.broadcast(docs.sparkSession.createDataFrame(pd.DataFrame(
            [(i["item"], b) for i, b in zip(items, bins) if i["large"] == large],
            columns=["item", "bin"], dtype="int64"), f"`{own(name)}` long, `{own(name + '_shard')}` long"))

    placed = (docs.withColumns({own("group"): F.xxhash64(group), own("key"): key}).drop("shard", "slot")
              .withColumn(own("unit"), F.pmod(own("group"), F.lit(UNITS)))
              .join(shards_of(True, "group"), own("group"), "left")
              .join(shards_of(False, "unit"), own("unit"), "left")
              .withColumn("shard", F.coalesce(own("group_shard"), own("unit_shard")).cast("int"))
              .withColumn(own("slice"), F.pmod(F.xxhash64(own("key")), F.lit(slices)).cast("int")))
    by_slice = ["shard", own("slice")]
    before = placed.groupBy(by_slice).count().select(
        *by_slice, (F.sum("count").over(Window.partitionBy("shard").orderBy(own("slice")))
                    - F.col("count")).alias(own("before")))
    return (placed
            .withColumn(own("row"), F.row_number().over(
                Window.partitionBy(by_slice).orderBy(own("key"))))
            .join(before, by_slice)
            .withColumn("slot", F.col(own("before")) + F.col(own("row")) - 1)
            .select(*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))


def shard_documents(spark: SparkSession, sf_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and slot; shards are near equal in bytes, equal texts together.

    A document's size is its text's UTF-8 bytes and eight for its header. Missing texts have
    none, and are grouped with empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("same"))
    return shard(docs, n_shards, F.col("size"), F.col("same"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_rows(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """All columns of a documents table with each row's shard and slot."""
    text = F.coalesce("text", F.lit(""))
    return shard(docs, n_shards, (F.octet_length(text) + F.lit(8)).cast("long"),
                 F.xxhash64(text), F.struct("doc_id", F.xxhash64(text)))
