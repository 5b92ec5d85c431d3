"""Continuous jobs that land, route and enrich messages, each with a checkpoint.

None uses a watermark, so a message is never too late. What a job must remember it keeps in a
table of its own, written by batch, so that a batch which runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.casting import money
from martflow.operators import applog, changes, commerce, dims
from martflow.sources import sinks, versions


def _start(df: DataFrame, path: str, checkpoint: str, fmt: str, partition_by: list[str],
           trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
            .partitionBy(*partition_by).trigger(**(trigger or {"availableNow": True})).start())


def archive_logs(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raw lines unchanged as text files, one folder per UTC arrival day. The file
    sink commits each batch once, so a restart adds no line twice."""
    out = lines.select(F.date_format("kafka_ts", "yyyy-MM-dd").alias("dt"), "line")
    return _start(out, path, checkpoint, "text", ["dt"], trigger)


def _for_each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                    trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def land_changes_hourly(messages: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Valid changes of a message stream, each message once, stored by ``dt`` and ``hr`` of ``ts``.

    A message that is delivered again has the same time, so a batch is compared only with the
    digests of the hours that it touches. Read the table with ``versions.current``, by ``batch``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        digest = F.unhex(F.sha2("value", 256))
        rows = applog.first_copy_per_digest(changes.maxwell_changes(batch, digest.alias("digest")), keep=True)
        rows = sinks.hourly_partition_columns(rows).persist(StorageLevel.DISK_ONLY)
        try:
            hours = [tuple(r) for r in rows.select("dt", "hr").distinct().collect()]
            landed = versions.current(batch.sparkSession, path, "batch", before=batch_id)
            new = rows
            if landed is not None:
                known = sinks.of_hours(landed, hours).select("digest")
                new = rows.join(known, "digest", "left_anti")
            versions.publish(new.withColumn("batch", F.lit(batch_id)), path, "batch", [batch_id], batch_id,
                             within=("dt", "hr"))
        finally:
            rows.unpersist()
    return _for_each_batch(messages, write, checkpoint, trigger)


def route_changes(messages: DataFrame, rules_path: str, folder: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Routes each micro-batch by the rule table as it is when the batch runs, so rule edits
    apply without a restart; an empty rule table stops the job with an error.

    Rules of sink type ``hbase`` fill dimension tables. ``<folder>/dimensions`` keeps the last
    value of each column of each key, so a change that lacks a column leaves it;
    ``routed_dimensions`` reads the rows. Other rows go to ``<folder>/facts``, stored by
    ``sink_table``; read them with ``versions.current``, by ``batch``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rules = batch.sparkSession.read.parquet(rules_path)
        routed = changes.match_rules(changes.maxwell_changes(batch), rules).persist(StorageLevel.DISK_ONLY)
        try:
            facts = routed.where(F.coalesce(F.col("sink_type") != "hbase", F.lit(True)))
            versions.publish(facts.select(*changes.ROUTED_COLUMNS, F.lit(batch_id).alias("batch")),
                             f"{folder}/facts", "batch", [batch_id], batch_id, within=("sink_table",))
            versions.upsert(changes.dimension_cells(routed), f"{folder}/dimensions", ["sink_table", "pk", "column"],
                            changes.CHANGE_ORDER, batch_id, together=["sink_table", "pk"])
        finally:
            routed.unpersist()
    return _for_each_batch(messages, write, checkpoint, trigger)


def routed_dimensions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The dimension tables that ``route_changes`` keeps in ``folder``; None before any change."""
    cells = versions.current(spark, f"{folder}/dimensions", "bucket")
    return None if cells is None else changes.dimension_rows(cells)


def publish_tables(messages: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Rows of the eight business tables as JSON messages, one folder for each ``ods_`` topic.
    The file sink commits each batch once."""
    rows = changes.route_by_table(changes.maxwell_changes(messages))
    out = rows.select("topic", F.to_json(F.struct("op", "ts", "data"), {"ignoreNullFields": "false"}).alias("value"))
    return _start(out, path, checkpoint, "text", ["topic"], trigger)


def enrich_payments(messages: DataFrame, read_users: Callable[[SparkSession], DataFrame], path: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each payment with its user as the user table is when the payment's batch runs.

    ``read_users`` reads that table and is called for every batch. Rows already written keep
    the values of their time. Read the result with ``versions.current``, by ``batch``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        paid = commerce.payments(changes.maxwell_changes(batch))
        rows = commerce.with_current_user(paid, read_users(batch.sparkSession))
        versions.publish(rows.withColumn("batch", F.lit(batch_id)), path, "batch", [batch_id], batch_id)
    return _for_each_batch(messages, write, checkpoint, trigger)


def dedupe_order_lines(messages: DataFrame, folder: str, checkpoint: str, quiet_seconds: int = 180,
                       trigger: dict | None = None) -> StreamingQuery:
    """Passes on each order line when it first arrives. An order is forgotten ``quiet_seconds``
    after its last row, so a repeat after that is passed on again.

    ``<folder>/remembered`` holds the lines of the orders seen lately, with each order's last
    arrival. A batch reads and writes only the buckets of its own orders, and drops the orders
    there that have been quiet. Read ``<folder>/lines`` with ``versions.current``, by ``batch``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{folder}/remembered"
        rows = commerce.line_arrivals(changes.maxwell_changes(batch)).withColumn("known", F.lit(False))
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(256)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # at most 256
        before = versions.current(spark, state, "bucket", before=batch_id)
        if before is not None:
            # A remembered line stands at its order's last arrival, before all new rows.
            rows = rows.unionByName(before.where(F.col("bucket").isin(touched)).select(
                F.lit(-1).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"), "order_id",
                "detail_id", "arrival", F.lit(True).alias("known")))
        seen = commerce.first_of_each_burst(rows, quiet_seconds).persist(StorageLevel.DISK_ONLY)
        try:
            passed = seen.where(~F.col("known")).select(*commerce.LINE_ARRIVAL, F.lit(batch_id).alias("batch"))
            versions.publish(passed, f"{folder}/lines", "batch", [batch_id], batch_id)
            newest = seen.agg(F.max("last_arrival")).first()[0]
            alive = seen.where(F.col("is_last") & (F.col("last_arrival") > F.lit(newest) - F.expr(
                f"INTERVAL {int(quiet_seconds)} SECONDS")))
            versions.publish(alive.select("order_id", "detail_id", F.col("last_arrival").alias("arrival"),
                                          bucket.alias("bucket")), state, "bucket", touched, batch_id)
        finally:
            seen.unpersist()
    return _for_each_batch(messages, write, checkpoint, trigger)


def match_order_lines(messages: DataFrame, folder: str, checkpoint: str, ttl_seconds: int = 600,
                      trigger: dict | None = None) -> StreamingQuery:
    """Pairs of an order and its line that arrive within ``ttl_seconds`` of each other, in either
    order, each pair once.

    ``<folder>/waiting`` buffers the rows of both kinds by order; a batch reads and writes only
    the buckets of its own orders and drops what has waited longer. Of a row that is delivered
    again, the first arrival counts: ``<folder>/seen`` keeps the ids alone. Read
    ``<folder>/pairs`` with ``versions.current``, by ``batch``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, bucket = batch.sparkSession, F.pmod(F.xxhash64("order_id"), F.lit(256)).cast("int")
        rows = commerce.order_and_line_arrivals(changes.maxwell_changes(batch)).withColumn("bucket", bucket)
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]  # at most 256
        seen, waiting = (versions.current(spark, f"{folder}/{name}", "bucket", before=batch_id)
                         for name in ("seen", "waiting"))
        ids = ["bucket", "kind", "id"]
        if seen is not None:
            seen = seen.where(F.col("bucket").isin(touched)).select(*ids)
            rows = rows.join(seen, ids, "left_anti")
        rows = rows.withColumn("is_new", F.lit(True)).persist(StorageLevel.DISK_ONLY)
        try:
            known = rows.select(*ids)
            versions.publish(known if seen is None else known.unionByName(seen), f"{folder}/seen", "bucket",
                             touched, batch_id)
            held = rows
            if waiting is not None:
                held = rows.unionByName(waiting.where(F.col("bucket").isin(touched)).withColumn("is_new", F.lit(False)))
            pairs = commerce.match_arrivals(held, ttl_seconds).withColumn("batch", F.lit(batch_id))
            versions.publish(pairs, f"{folder}/pairs", "batch", [batch_id], batch_id)
            newest = held.agg(F.max("arrival")).first()[0]
            alive = held.where(F.col("arrival") >= F.lit(newest) - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
            versions.publish(alive.drop("is_new"), f"{folder}/waiting", "bucket", touched, batch_id)
        finally:
            rows.unpersist()
    return _for_each_batch(messages, write, checkpoint, trigger)


def refresh_sku_dimension(skus: DataFrame, families: DataFrame, brands: DataFrame, categories: DataFrame,
                          path: str, version: int) -> None:
    """Keeps the flattened SKU table at ``path``: only SKUs that changed, or whose family, brand or
    category got another name, are written again, with this ``version``.

    Run it with a higher version whenever one of the tables changed; without a change it
    writes nothing. Read the table with ``versions.current``, by ``bucket``.
    """
    fresh = dims.flatten_sku(skus.withColumn("price", money("price")), families, brands, categories)
    stored = versions.current(skus.sparkSession, path, "bucket", before=version)
    changed = fresh if stored is None else dims.changed_rows(fresh, stored)
    versions.upsert(changed.withColumn("version", F.lit(version)), path, ["id"], ["version"], version)


def write_active_devices(lines: DataFrame, path: str) -> None:
    """Each day's active devices in a table of log lines as JSON documents, one collection per day.
    A day that is written again replaces its collection."""
    sinks.write_daily_documents(applog.daily_active_devices(applog.parse_events(lines)), path)
