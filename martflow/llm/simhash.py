"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from martflow.llm.common import settle, spaced_words
from martflow.llm.components import components


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. Texts with fewer words
    than a shingle are hashed as one; without words the fingerprint is zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):  # in slices, as a very long text has many shingles
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (``doc_id``, ``same``, ``fp``) for the whole text of every document; ``same`` is a hash
    of the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "same": batch["same"],
                                "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("same"), "text").mapInPandas(
        run, "doc_id long, same long, fp long")


def link_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints ``node``, ``fp`` within the distance.

    Every segment of a fingerprint is replaced by the members of a Hamming ball of radius one
    around it, and the patched fingerprints are the keys of one table. Two fingerprints are at
    most two bits apart exactly if they have such a key in common, so the matches fetched
    under a key need no comparison of all pairs: each is linked to the smallest one, after its
    whole distance to that one is verified. At most 65 distinct fingerprints can share a key,
    however many near copies a text has. The links connect the same groups as all pairs would.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    ball = F.expr("""explode(concat(array(fp),
        transform(sequence(0, 63), i -> fp ^ shiftleft(cast(1 as bigint), i))))""")
    by_key = Window.partitionBy("key")
    return (prints.select("node", "fp", ball.alias("key"))
            .withColumn("first", F.min(F.struct("node", "fp")).over(by_key))
            .where(F.col("first.node") != F.col("node"))
            .where(F.bit_count(F.expr("fp ^ first.fp")) <= max_distance)
            .select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Rows (``doc_id``, ``fp``, ``component_id``): the near-duplicate group of each document.

    A group is named by its smallest document and holds everything reachable over links of at
    most ``max_distance`` differing bits. Missing and empty texts share the fingerprint zero
    and so form a group. Rows with one ``doc_id`` count as one document with several texts.
    """
    prints = settle(fingerprints(docs, shingle))
    named = _named(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), max_distance)
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def _named(distinct: DataFrame, max_distance: int) -> DataFrame:
    """The group of each distinct fingerprint, named by the group's smallest ``node``."""
    groups = components(
        link_fingerprints(distinct, max_distance) if max_distance != 1
        else within_one_bit(distinct))
    return distinct.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))


def within_one_bit(prints: DataFrame) -> DataFrame:
    """Links of fingerprints that differ in one bit: each one's patched forms are looked up."""
    flipped = F.expr("""explode(transform(sequence(0, 63),
        i -> fp ^ shiftleft(cast(1 as bigint), i)))""")
    return (prints.select(F.col("node").alias("a"), flipped.alias("fp"))
            .join(prints.select("fp", F.col("node").alias("b")), "fp").select("a", "b"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    The one with the smallest ``doc_id`` stays, missing ids last. Groups are made of texts alone,
    so repeated or missing ids neither keep copies nor take other texts away. Of rows that agree
    in id and text any one stays.
    """
    prints = settle(fingerprints(docs, shingle))
    named = _named(prints.select("fp", F.col("fp").alias("node")).distinct(), max_distance)
    stays = prints.join(named, "fp").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "same")).alias("row"))
    # Never null, so that one exchange of the texts serves the join and the choice among repeats.
    own = ["__id_of_row", "__text_of_row"]
    number = lambda doc_id: F.coalesce(F.col(doc_id).cast("long"), F.lit(-1))
    stays = stays.select(number("row.doc_id").alias(own[0]), F.col("row.same").alias(own[1]))
    return docs.withColumns({own[0]: number("doc_id"), own[1]: F.xxhash64("text")}).join(
        stays, own, "left_semi").dropDuplicates(own).select(docs.columns)
