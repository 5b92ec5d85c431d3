"""Rollups of the app log kept as partial sums, for streams of many small batches.

A batch changes what its own devices did on the days of its events, and nothing else. Only these
device days are measured again, with the batch and without it, and the difference is stored as the
batch's part of the sums. So ten late lines cost ten device days, not the whole day. Late and
repeated lines count as in the batch job, and a batch that runs again replaces its own part.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.timefmt import window_text
from martflow.operators import applog, keywords, rollups
from martflow.sources import versions

#: Devices are stored in this many buckets, of which a batch reads only its own.
BUCKETS = 32
#: Seconds between two events of which one can change what the other counts for.
REACH = 10


#: Keeps the rows of the device days that a batch touches.
Wanted = Callable[[DataFrame], DataFrame]


class Rollup(NamedTuple):
    """How a table counts events: rows to add up by the start ``_t`` of their window and ``keys``.

    What a device adds on a day may depend only on its own events up to ``REACH`` seconds around it.
    """
    count: Callable[[DataFrame, Wanted], DataFrame]
    keys: list[str]
    sums: list[str]


def _window_start(time: str) -> Column:
    return F.window(time, rollups.ROLLUP_WINDOW)["start"]


def _visitors(events: DataFrame, wanted: Wanted) -> DataFrame:
    return rollups.visitor_measures(
        wanted(applog.page_events(events)), wanted(applog.daily_unique_visits(events)),
        wanted(applog.bounce_entries(events, REACH))).withColumn("_t", _window_start("_t"))


def _hours(events: DataFrame, wanted: Wanted) -> DataFrame:
    return rollups.hourly_pv_uv(wanted(applog.page_events(events))).withColumn(
        "_t", F.to_timestamp("dt", "yyyy-MM-dd HH:mm"))


def _keywords(dictionary: DataFrame, events: DataFrame, wanted: Wanted) -> DataFrame:
    found = keywords.extract_keywords(wanted(applog.search_phrases(events)), dictionary)
    return found.select(_window_start("ts").alias("_t"), "keyword", F.lit(1).alias("ct"))


def _products(events: DataFrame, wanted: Wanted) -> DataFrame:
    events = wanted(events)
    return rollups.product_traffic(
        applog.product_impressions(applog.split_display_log(events)),
        applog.product_clicks(events)).withColumn("_t", F.col("window.start"))


def _counts(rollup: Rollup, stored: DataFrame, first_days: DataFrame, device_days: DataFrame) -> DataFrame:
    """What some device days add to a rollup, from all events on and next to them."""
    events = applog.fix_new_flag(
        applog.first_copy_per_digest(stored.drop("day", "bucket", "batch")), first_days)

    def wanted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.to_date("ts")).join(device_days, ["mid", "day"], "left_semi")

    return rollup.count(events, wanted).select("_t", *rollup.keys, *rollup.sums)


def _difference(rollup: Rollup, new: DataFrame, old: DataFrame) -> DataFrame:
    """What to add to the sums of each window."""
    sums = (new.unionByName(old.withColumns({m: -F.col(m) for m in rollup.sums}))
            .groupBy("_t", *rollup.keys).agg(*(F.sum(m).alias(m) for m in rollup.sums)))
    return sums.where(" or ".join(f"{m} <> 0" for m in rollup.sums))


def keep_traffic_sums(lines: DataFrame, dictionary: DataFrame, folder: str, checkpoint: str,
                      trigger: dict | None = None, merge_every: int = 64) -> StreamingQuery:
    """Keeps the sums behind the rollups below up to date with a stream of log lines.

    ``dictionary`` holds the words for search phrases. After every ``merge_every`` batches the
    files of as many are merged.
    """
    received, flags = f"{folder}/received", f"{folder}/first_flagged"
    kept = {
        f"{folder}/visitor_sums": Rollup(_visitors, rollups.VISITOR_KEYS, rollups.VISITOR_MEASURES),
        f"{folder}/hour_sums": Rollup(_hours, [], ["pv", "uv"]),
        f"{folder}/keyword_sums": Rollup(partial(_keywords, dictionary), ["keyword"], ["ct"]),
        f"{folder}/product_sums": Rollup(_products, ["sku_id"], ["display_ct", "click_ct"]),
    }

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id > merge_every and batch_id % merge_every == 1:
            done = list(range(batch_id - merge_every - 1, batch_id - 1))
            versions.merge(spark, received, "batch", done, batch_id - 1, ("day", "bucket"))
            for sums in kept:
                versions.merge(spark, sums, "batch", done, batch_id - 1, ("day",))
        rows = applog.typed_events(batch.withColumn("digest", F.unhex(F.sha2("line", 256))), "digest").withColumns({
            "day": F.to_date("ts"), "bucket": F.pmod(F.xxhash64("mid"), F.lit(BUCKETS)).cast("int"),
            "batch": F.lit(batch_id)}).where("day is not null").persist(StorageLevel.DISK_ONLY)
        stored = None
        try:
            buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most BUCKETS
            if not buckets:
                return
            versions.publish(rows, received, "batch", [batch_id], batch_id, within=("day", "bucket"))
            flagged = applog.first_new_day(rows)
            versions.upsert(flagged, flags, ["mid"], ["_first_new_day"], batch_id, BUCKETS, keep_first=True)

            def first_days(before: int) -> DataFrame:
                known = versions.current(spark, flags, "bucket", before=before)
                return flagged.limit(0) if known is None else known.where(
                    F.col("bucket").isin(buckets)).drop("bucket")

            was, now = first_days(batch_id), first_days(batch_id + 1)
            # Days whose flags fall because the device turns out to have been new before.
            moved = was.withColumnRenamed("_first_new_day", "day").join(now, "mid").where(
                "day <> _first_new_day").select("mid", "day")
            near = F.array(*(F.to_date(F.col("ts") + F.expr(f"INTERVAL {s} SECONDS")) for s in (-REACH, 0, REACH)))
            device_days = rows.select("mid", F.explode(near).alias("day")).unionByName(moved).distinct()
            around = device_days.select("mid", F.explode(F.array(
                *(F.date_add("day", n) for n in (-1, 0, 1)))).alias("day")).distinct()
            days = [r.day for r in around.select("day").distinct().collect()]  # one date a day
            stored = (versions.current(spark, received, "batch")
                      .where(F.col("day").isin(days) & F.col("bucket").isin(buckets))
                      .join(around, ["mid", "day"], "left_semi").persist(StorageLevel.DISK_ONLY))
            before = stored.where(F.col("batch") < batch_id)
            for sums, rollup in kept.items():
                change = _difference(rollup, _counts(rollup, stored, now, device_days),
                                     _counts(rollup, before, was, device_days))
                versions.publish(change.withColumns({"day": F.to_date("_t"), "batch": F.lit(batch_id)}),
                                 sums, "batch", [batch_id], batch_id, within=("day",))
        finally:
            rows.unpersist()
            if stored is not None:
                stored.unpersist()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def visitor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor rollup of all lines received so far."""
    return rollups.visitor_stats(versions.current(spark, f"{folder}/visitor_sums", "batch"))


def hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact distinct devices per hour of all lines received so far."""
    return (versions.current(spark, f"{folder}/hour_sums", "batch")
            .groupBy(F.date_format("_t", "yyyy-MM-dd HH:00").alias("dt"))
            .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).where("pv > 0"))


def keyword_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup of searched keywords of all lines received so far."""
    return (versions.current(spark, f"{folder}/keyword_sums", "batch")
            .groupBy(F.window("_t", rollups.ROLLUP_WINDOW).alias("window"), "keyword")
            .agg(F.sum("ct").alias("ct")).where("ct > 0")
            .select(*window_text(), "keyword", F.lit("SEARCH").alias("source"), "ct"))


def product_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The app log's part of the product rollup, of all lines received so far."""
    return rollups.summed_traffic(versions.current(spark, f"{folder}/product_sums", "batch"))
