"""What each filter of a chain removes, in every order that the filters could run in.

The ids that fail a filter are stored as a table of their own. A filter's table splits the
documents into those that it removes (left-semi join) and those that survive it (left-anti
join). After all filters each document lies in one group: those that fail exactly the same
filters. The survivors and losses of any prefix of any order are sums over these few groups,
so further orders read no ids again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from martflow.llm.common import settle
from martflow.session import fresh_dir

#: Failure conditions by filter, on a text's bytes, words and characters. ``E``, a text that a
#: document with a smaller id has too, needs the whole table.
CONDITIONS = {
    "A": lambda raw, words, length: len(words) < 200,
    "B": lambda raw, words, length: 100 * len(set(words)) < 50 * len(words),
    "C": lambda raw, words, length: 100 * _count(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 2 * length,
    "D": lambda raw, words, length: _count(raw, b"#$%&*|") > 0,
}
FILTERS = (*CONDITIONS, "E")
#: The id of documents without one; smaller than any other.
NO_ID = -2 ** 63
#: What tells rows apart: repeated ids may have different texts.
ROW = ["doc_id", "digest"]
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _count(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, failed = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            raw = text.encode()
            words = raw.split()  # at ASCII white space
            digests.append(blake2b(raw, digest_size=16).digest())
            failed.append([name for name, fails in CONDITIONS.items() if fails(raw, words, len(text))])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()),
             pa.array(failed, pa.list_(pa.string()))], ["doc_id", "part", "digest", "failed"])


def judge(docs: DataFrame) -> DataFrame:
    """Each document's id, part (its source), text digest and the filters that its text fails."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string").alias("text")).mapInArrow(
            _judge, "doc_id long, part string, digest binary, failed array<string>")


def failing_ids(judged: DataFrame) -> DataFrame:
    """One id table per filter, as rows with the column ``filter``."""
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = judged.join(first, ROW, "left_anti").select(F.lit("E").alias("filter"), *ROW)
    return judged.select(F.explode("failed").alias("filter"), *ROW).unionAll(copies)


def failure_groups(rows: DataFrame, failing: DataFrame, filters: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``failed``, a bit for each filter whose table in ``failing`` has the row."""
    groups = rows.withColumn("failed", F.lit(0))
    for place, name in enumerate(filters):
        ids = failing.where(F.col("filter") == name).select(*ROW)
        removed = groups.join(ids, ROW, "left_semi").withColumn("failed", F.col("failed") + (1 << place))
        groups = settle(removed.unionAll(groups.join(ids, ROW, "left_anti")))
    return groups


def effects(groups: DataFrame, filters: tuple[str, ...]) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter does there.

    ``groups`` has a row per document: ``part``, ``failed``, ``good`` and ``toxic``.
    """
    spark, n = groups.sparkSession, len(filters)
    bits = {name: 1 << place for place, name in enumerate(filters)}
    steps = [("".join(order), step + 1, sum(bits[f] for f in order[:step]), bits[order[step]])
             for order in permutations(filters) for step in range(n)]
    before_and_bit = sorted({(before, bit) for _, _, before, bit in steps})
    sums = groups.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"),
        F.sum(F.col("toxic").cast("long")).alias("toxic"))
    tried = sums.withColumn("x", F.explode(F.array(*(
        F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"))
        for before, bit in before_and_bit)))).select("*", "x.*")
    reached, fails = F.expr("failed & before = 0"), F.expr("failed & bit != 0")
    cases = {"kept": (reached & ~fails, "n"), "removed": (reached & fails, "n"),
             "redundant": (~reached & fails, "n"), "unique_fails": (F.expr("failed = bit"), "n"),
             "good_lost": (reached & fails, "good"), "toxic_lost": (reached & fails, "toxic")}
    measured = tried.groupBy("part", "before", "bit").agg(*(
        F.sum(F.when(case, F.col(value)).otherwise(0)).alias(name) for name, (case, value) in cases.items()))
    # Orders in which just these filters run before this one; a window has 2 ** (n - 1) rows.
    ways = F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)))[F.expr("bit_count(before)")]
    total = F.sum(F.col("removed") * ways).over(Window.partitionBy("part", "bit"))
    orders = spark.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    return measured.withColumn("shapley", total).join(F.broadcast(orders), ["before", "bit"]).select(
        "part", "filter_order", "step", *MEASURES, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step, zeros included.

    ``kept`` documents pass this and all earlier steps, ``removed`` ones go here, ``redundant``
    ones fail this filter but went earlier, ``unique_fails`` fail no other, ``good_lost`` and
    ``toxic_lost`` are removed ones with that label, and ``shapley`` is the filter's ``removed``
    over all orders. Missing texts count as empty, a missing source is the empty part, and a
    missing id is smaller than any other. Equal rows are judged alike. Only the columns named
    here are read; no documents give no rows.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "filter-audit")
    judge(docs).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    failing_ids(judged).write.partitionBy("filter").parquet(f"{folder}/failing")
    failing = spark.read.schema("doc_id long, digest binary, filter string").parquet(f"{folder}/failing")
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = judged.drop("failed").join(labelled, "doc_id", "left").select(
        *ROW, "part", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    return effects(failure_groups(rows, failing, FILTERS), FILTERS)


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit_filters(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
