"""Continuous tables that count every event, however late it arrives.

Each micro-batch is added to a table of received rows, stored by event day. The days that
it touches are then computed again by the batch operators and replaced. No watermark drops
a row, no state grows with a busy key, and after a restart a repeated batch changes nothing, since
the newest version of a batch's rows and of a day's results replaces the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import applog, changes, commerce, keywords, rollups, txns
from martflow.sources import versions

Tables = dict[str, Callable[[DataFrame], DataFrame]]

#: Tables whose inserts are stored by the day of their ``create_time``.
FACTS = ["order_info", "order_detail", "payment_info", *commerce.BEHAVIOURS]


def _day(time: str | Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


def _days_near(seconds: int) -> Column:
    """The days whose results an event can change: its own and any within ``seconds``."""
    span = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return F.array_distinct(F.array(_day(F.col("at") - span), _day("at"), _day(F.col("at") + span)))


def refresh_days(stream: DataFrame, receive: Callable[[DataFrame], DataFrame], tables: Tables,
                 folder: str, checkpoint: str, reach_seconds: int,
                 also_touched: Callable[[DataFrame], DataFrame] | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keeps ``tables`` up to date with a stream of messages.

    ``receive`` turns messages into rows with their event time ``at``. Each function in
    ``tables`` computes one table, with its storage ``day``, from the received rows of some
    days and those up to ``reach_seconds`` around them. ``also_touched`` names further
    days (column ``day``) that a batch changes. Read a table with ``versions.current``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, received = batch.sparkSession, f"{folder}/received"
        rows = receive(batch).where(F.col("at").isNotNull()).persist(StorageLevel.DISK_ONLY)
        earlier = None
        try:
            touched = rows.select(F.explode(_days_near(reach_seconds)).alias("day"))
            if also_touched:
                touched = touched.unionByName(also_touched(rows))
            days = [r.day for r in touched.distinct().collect()]  # one short text a day
            versions.publish(rows.withColumn("day", _day("at")).withColumn("batch", F.lit(batch_id)),
                             received, "batch", [batch_id], batch_id, within=("day",))
            if not days:
                return
            near = F.array(*(F.date_add(F.lit(d).cast("date"), n) for d in days
                             for n in ((-1, 0, 1) if reach_seconds else (0,))))
            # The batch's own rows are at hand, so only those of other batches are read back.
            earlier = (versions.current(spark, received, "batch").where(F.col("batch") != batch_id)
                       .where(F.array_contains(near, F.col("day").cast("date")))
                       .where(F.arrays_overlap(_days_near(reach_seconds), F.array(*map(F.lit, days))))
                       .select(*rows.columns))
            if len(tables) > 1:
                earlier = earlier.persist(StorageLevel.DISK_ONLY)
            stored = rows.unionByName(earlier)
            for name, table in tables.items():
                versions.publish(table(stored).where(F.col("day").isin(days)), f"{folder}/{name}",
                                 "day", days, batch_id)
        finally:
            rows.unpersist()
            if earlier is not None:
                earlier.unpersist()
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _received_events(lines: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2("line", 256))
    return applog.typed_events(lines.withColumn("digest", digest), "digest").withColumn("at", F.col("ts"))


def _moved_flags(path: str, events: DataFrame) -> DataFrame:
    """Days that lose their new-visitor flags because a device's first flagged day turns
    out to be earlier. Adds the batch's flagged days, one row a device and day, to ``path``."""
    flagged = events.where(F.col("is_new") == "1").select("mid", F.to_date("ts").alias("flagged")).distinct()
    flagged.write.mode("append").parquet(path)
    here = flagged.groupBy("mid").agg(F.min("flagged").alias("_here"))
    later = F.min(F.when(F.col("flagged") > F.col("_here"), F.col("flagged")))
    return (events.sparkSession.read.parquet(path).join(here, "mid").groupBy("mid", "_here")
            .agg(F.min("flagged").alias("_first"), later.alias("_next"))
            .where((F.col("_first") == F.col("_here")) & F.col("_next").isNotNull())
            .select(_day("_next").alias("day")))


def _fixed_events(path: str, stored: DataFrame) -> DataFrame:
    """Received events, one per distinct line, with the corrected new-visitor flag."""
    firsts = (stored.sparkSession.read.parquet(path).groupBy("mid")
              .agg(F.min("flagged").alias("_first_new_day")))
    return applog.fix_new_flag(applog.first_copy_per_digest(stored), firsts)


def _visitor_stats(events: DataFrame) -> DataFrame:
    return rollups.visitor_stats(rollups.visitor_measures(
        applog.page_events(events), applog.daily_unique_visits(events), applog.bounce_entries(events)))


def refresh_traffic(lines: DataFrame, dictionary: DataFrame, folder: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """The app-log tables of a stream of log lines: launches, page views, displays, first
    visits, bounces, active devices, hourly views and devices, visitor and keyword rollups,
    and ``product_traffic``, the app log's part of the product rollup.
    ``dictionary`` holds the words for search phrases."""
    flags = f"{folder}/flagged"

    def table(make: Callable[[DataFrame], DataFrame], day: Column) -> Callable[[DataFrame], DataFrame]:
        return lambda stored: make(_fixed_events(flags, stored)).withColumn("day", day)

    def keyword_stats(events: DataFrame) -> DataFrame:
        return rollups.keyword_stats(keywords.extract_keywords(applog.search_phrases(events), dictionary))

    def product_traffic(events: DataFrame) -> DataFrame:
        return rollups.product_traffic(applog.product_impressions(applog.split_display_log(events)),
                                       applog.product_clicks(events))

    by_time, by_window = _day("ts"), F.substring("stt", 1, 10)
    return refresh_days(lines, _received_events, {
        "start_log": table(applog.split_start_log, by_time),
        "page_log": table(applog.split_page_log, by_time),
        "display_log": table(applog.split_display_log, by_time),
        "unique_visits": table(applog.daily_unique_visits, by_time),
        "bounces": table(applog.bounce_entries, by_time),
        "active_devices": table(applog.daily_active_devices, by_time),
        "hourly_pv_uv": table(lambda e: rollups.hourly_pv_uv(applog.page_events(e)), F.substring("dt", 1, 10)),
        "visitor_stats": table(_visitor_stats, by_window),
        "keyword_stats": table(keyword_stats, by_window),
        "product_traffic": table(product_traffic, _day("window.start")),
    }, folder, checkpoint, reach_seconds=10, also_touched=partial(_moved_flags, flags), trigger=trigger)


def backfill_traffic(lines: DataFrame, folder: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Hourly traffic of archived log files, whose text lines are the column ``value``.

    New files in the watched folder (``sources.watch_text``) are taken up while the job runs, and
    a restart reads none twice. A line that is in several files counts once, in the hour of its
    event. Read ``<folder>/hourly_traffic`` with ``versions.current``, by ``day``.
    """
    def receive(batch: DataFrame) -> DataFrame:
        # An archive keeps the text alone; the place in a topic is unknown.
        events = _received_events(batch.select(
            F.lit(0).alias("kafka_partition"), F.lit(0).cast("bigint").alias("kafka_offset"),
            F.lit(None).cast("timestamp").alias("kafka_ts"), F.col("value").alias("line")))
        return events.select("digest", *applog.MESSAGE_ID, "mid", "ts", "kind", "during_time", "at")

    def table(stored: DataFrame) -> DataFrame:
        traffic = rollups.hourly_traffic(applog.first_copy_per_digest(stored))
        return traffic.withColumn("day", F.col("dt").cast("string"))

    return refresh_days(lines, receive, {"hourly_traffic": table}, folder, checkpoint, reach_seconds=0, trigger=trigger)


def _received_facts(messages: DataFrame) -> DataFrame:
    rows = changes.maxwell_changes(messages).where(F.col("table").isin(FACTS) & (F.col("op") == "insert"))
    return rows.withColumn("at", commerce.parse_time(F.col("data")["create_time"]))


def refresh_orders(messages: DataFrame, users: DataFrame, provinces: DataFrame, flat_sku: DataFrame,
                   as_of: str, folder: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Order-wide and payment-wide rows and the province rollup of a stream of change
    messages, each order's payment shared out over its lines, and ``product_sales``. The product
    rollup is ``rollups.product_stats`` over that table and ``product_traffic``. Lines lie
    within 5 seconds of their order, payments half an hour behind it.

    ``brand_revenue`` is summed by arrival batch within each day of orders. A batch that runs
    again replaces its days, so nothing is added twice; ``rollups.whole_batches`` adds up the
    days of one arrival batch."""
    def wide(stored: DataFrame) -> DataFrame:
        return commerce.order_wide(commerce.order_facts(stored), commerce.order_lines(stored), users,
                                   provinces, flat_sku, as_of)

    def allocated(stored: DataFrame) -> DataFrame:
        facts = commerce.order_facts(stored)
        shares = commerce.allocate_payment(
            commerce.buffered_order_join(facts, commerce.order_lines(stored)), facts)
        created = facts.select(F.col("id").alias("order_id"), _day("create_ts").alias("day"))
        return shares.join(created, "order_id")

    def payments(stored: DataFrame) -> DataFrame:
        return commerce.payment_wide(commerce.payments(stored), wide(stored)).withColumn("day", _day("pay_ts"))

    def province_stats(stored: DataFrame) -> DataFrame:
        return rollups.province_stats(wide(stored), provinces).withColumn("day", F.substring("stt", 1, 10))

    def product_sales(stored: DataFrame) -> DataFrame:
        favors, carts, refunds, comments = (commerce.behaviour(stored, t) for t in (
            "favor_info", "cart_info", "order_refund_info", "comment_info"))
        lines = wide(stored)
        paid = commerce.payment_wide(commerce.payments(stored), lines)
        return rollups.product_sales(favors, carts, lines, paid, refunds, comments)

    return refresh_days(messages, _received_facts, {
        "order_wide": lambda stored: wide(stored).withColumn("day", _day("create_ts")),
        "allocated_payments": allocated,
        "brand_revenue": lambda stored: rollups.brand_revenue(allocated(stored), flat_sku, ["day"]),
        "payment_wide": payments,
        "province_stats": province_stats,
        "product_sales": lambda stored: product_sales(stored).withColumn("day", _day("window.start")),
    }, folder, checkpoint, reach_seconds=1805, trigger=trigger)


def refresh_accounts(payments: DataFrame, folder: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Fraud alerts and hourly spend of a stream of card payments. An alert depends on the
    minute before a charge."""
    return refresh_days(payments, lambda rows: rows.withColumn("at", F.col("transaction_time")), {
        "fraud_alerts": lambda stored: txns.fraud_alerts(stored).withColumn("day", _day("transaction_time")),
        "spend_report": lambda stored: txns.spend_report(stored).withColumn("day", _day("log_ts")),
    }, folder, checkpoint, reach_seconds=60, trigger=trigger)


def keep_first_orders(messages: DataFrame, user_status: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps the earliest order of every user that ``user_status`` does not know, one row each.

    ``commerce.flag_first_orders`` flags orders with this table, and its users are those to add
    to the status table. An earlier order that arrives late takes the place of the later one.
    Read the table with ``versions.current``, by ``bucket``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        orders = commerce.order_facts(changes.maxwell_changes(batch))
        versions.upsert(commerce.earliest_orders(orders, user_status), path, ["user_id"],
                        ["create_ts", "id"], batch_id, keep_first=True)
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
