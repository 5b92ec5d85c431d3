"""Paths through the shop: visits of a device, its return on later days, the steps of a user
from a product view to a payment, and the stations of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.casting import to_id
from martflow.functions.text import nfkc_lower
from martflow.functions.timefmt import parse_time, time_bucket
from martflow.operators.applog import is_entry, page_events, product_clicks
from martflow.operators.changes import table_changes
from martflow.operators.ordered import running_totals, counts_below


def visit_sessions(events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """One row per visit: its pages, duration, landing and exit page, and whether it reached
    payment.

    A visit starts at each session entry and lasts until the device's next one; pages before a
    device's first entry form one visit. The entry of each page is a running maximum over time
    buckets, so a device with very many pages is spread over tasks.
    """
    at = F.struct("ts", "kafka_partition", "kafka_offset")
    pages = page_events(events).select("mid", "ts", "page_id", "during_time", at.alias("at"),
                                       F.when(is_entry(), at).alias("entry"))
    pages = running_totals(pages, ["mid"], "at", time_bucket("ts", bucket_seconds), maxes=["entry"])
    page = F.struct("at", "page_id")
    return (pages.groupBy("mid", "run_max_entry")
            .agg(F.min(page).alias("first"), F.max(page).alias("last"),
                 F.count(F.lit(1)).alias("page_ct"),
                 F.coalesce(F.sum("during_time"), F.lit(0)).alias("duration_ms"),
                 F.coalesce(F.max(F.col("page_id") == "payment"), F.lit(False)).alias("reached_payment"))
            .select("first.at.kafka_partition", "first.at.kafka_offset", "mid",
                    F.col("first.at.ts").alias("start_ts"), F.col("last.at.ts").alias("end_ts"),
                    F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
                    "page_ct", "duration_ms", "reached_payment"))


def device_retention(events: DataFrame) -> DataFrame:
    """New devices per day, and how many of them are seen again on each day after.

    A device is new on the UTC day of its first event flagged as new. Works on one row per
    device and day; a device without such an event is left out.
    """
    seen = events.groupBy("mid", F.to_date("ts").alias("dt")).agg(F.max(F.col("is_new") == "1").alias("new"))
    cohorts = seen.where("new").groupBy("mid").agg(F.min("dt").alias("cohort_dt"))
    days = (seen.join(cohorts, "mid").where("dt >= cohort_dt")
            .groupBy("cohort_dt", F.date_diff("dt", "cohort_dt").alias("day_no"))
            .agg(F.count(F.lit(1)).alias("returned_devices")))
    first = F.max(F.when(F.col("day_no") == 0, F.col("returned_devices")))
    return days.select("cohort_dt", "day_no", first.over(Window.partitionBy("cohort_dt")).alias("new_devices"),
                       "returned_devices")


def purchase_funnel(events: DataFrame, carts: DataFrame, wide: DataFrame, pay_wide: DataFrame,
                    flat_sku: DataFrame) -> DataFrame:
    """User and SKU pairs that were viewed, carted, ordered and paid, per day of the first view
    and category.

    Each step is the pair's first event at or after the step before; a missing step ends the
    chain. All steps are joined and grouped by the pair, so they share one partitioning.
    """
    pair = ["user_id", "sku_id"]
    chain = (product_clicks(events).withColumn("user_id", to_id("uid")).where(F.col("user_id").isNotNull())
             .groupBy(*pair).agg(F.min("ts").alias("viewed")))
    for step, before, feed, time in (("carted", "viewed", carts, "create_ts"),
                                     ("ordered", "carted", wide, "create_ts"),
                                     ("paid", "ordered", pay_wide, "pay_ts")):
        feed = feed.select(*(F.col(c).alias(f"_{c}") for c in pair), F.col(time).alias("_at"))
        chain = (chain.join(feed, (F.col("user_id") == F.col("_user_id")) & (F.col("sku_id") == F.col("_sku_id"))
                            & (F.col("_at") >= F.col(before)), "left")
                 .groupBy(*chain.columns).agg(F.min("_at").alias(step)))
    sku = flat_sku.select(F.col("id").alias("_sku"), "category3_id", "category3_name")
    return (chain.join(sku, F.col("sku_id") == F.col("_sku"), "left")
            .groupBy(F.to_date("viewed").alias("dt"), "category3_id")
            .agg(F.max("category3_name").alias("category3_name"),
                 *(F.count(c).alias(c) for c in ("viewed", "carted", "ordered", "paid"))))


#: Order states by the column that holds the time at which an order first had them.
ORDER_STATIONS = {"paid_ts": "1002", "cancelled_ts": "1003", "finished_ts": "1004",
                  "refund_ts": "1005", "refunded_ts": "1006"}


def order_lifecycle(changes: DataFrame, current: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each current order with the times at which it was paid, cancelled, finished or refunded,
    and the amount refunded. A status that is repeated later keeps its first time."""
    status = F.col("data")["order_status"]
    stations = (table_changes(changes, "order_info").where(F.col("op").isin("insert", "update"))
                .groupBy("id").agg(*(F.min(F.when(status == code, F.col("ts"))).alias(name)
                                     for name, code in ORDER_STATIONS.items())))
    refunded = refunds.groupBy(F.col("order_id").alias("id")).agg(F.sum("refund_amount").alias("refund_amount"))
    return (current.withColumn("create_ts", parse_time("create_time"))
            .join(stations, "id", "left").join(refunded, "id", "left")
            .select("id", "user_id", "order_status", "total_amount", "create_ts", *ORDER_STATIONS,
                    (F.unix_seconds("paid_ts") - F.unix_seconds("create_ts")).alias("seconds_to_pay"),
                    F.coalesce("refund_amount", F.lit(0)).cast("decimal(18,2)").alias("refund_amount")))


def channel_revenue(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, buyers and amount per UTC day and app channel: that of the buyer's last event at or
    before the order, on any device. Orders without such an event have no channel.

    Events and orders of a user share one time line, and the last event is carried along it, so
    no order is paired with all events of a busy user.
    """
    seen = F.struct("ts", "kafka_partition", "kafka_offset", "ch")
    line = events.select(to_id("uid").alias("user_id"), F.col("ts").alias("at"), seen.alias("event"),
                         F.lit(None).cast("decimal(18,2)").alias("total_amount"), F.lit(False).alias("is_order"))
    line = line.where(F.col("user_id").isNotNull()).unionByName(orders.select(
        "user_id", F.col("create_ts").alias("at"), F.lit(None).cast(line.schema["event"].dataType).alias("event"),
        "total_amount", F.lit(True).alias("is_order")))
    carried = running_totals(line, ["user_id"], "at", time_bucket("at", 86_400), maxes=["event"]).where("is_order")
    per_buyer = carried.groupBy(F.to_date("at").alias("dt"), F.col("run_max_event.ch").alias("ch"), "user_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    return per_buyer.groupBy("dt", "ch").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"))


def search_outcomes(events: DataFrame) -> DataFrame:
    """Per search phrase: its searches and devices, and the searches that led to a product page or
    to payment. A search owns the device's page views up to the next search or session entry."""
    is_search = (F.col("page_id") == "good_list") & F.col("item").isNotNull()
    starts = F.coalesce(is_search, F.lit(False))
    views = page_events(events).select(
        "mid", "ts", "page_id", F.struct("ts", "kafka_partition", "kafka_offset").alias("at"),
        F.when(starts | is_entry(), F.struct(
            "ts", "kafka_partition", "kafka_offset", F.when(starts, F.col("item")).alias("item"))).alias("start"))
    owned = running_totals(views, ["mid"], "at", time_bucket("ts", 3600), maxes=["start"])
    searches = owned.where(F.col("run_max_start.item").isNotNull()).groupBy("mid", "run_max_start").agg(
        F.max(F.col("page_id") == "good_detail").alias("viewed"), F.max(F.col("page_id") == "payment").alias("paid"))
    phrase = F.trim(F.regexp_replace(nfkc_lower("run_max_start.item"), r"(?U)\s+", " "))
    per_device = searches.groupBy(phrase.alias("phrase"), "mid").agg(
        F.count("*").alias("searches"), F.count_if("viewed").alias("viewed"), F.count_if("paid").alias("paid"))
    return per_device.groupBy("phrase").agg(
        F.sum("searches").alias("searches"), F.count("*").alias("devices"),
        F.sum("viewed").alias("viewed"), F.sum("paid").alias("paid"))


def customer_value(payments: DataFrame, as_of: str) -> DataFrame:
    """Each buyer's last payment, order count and spend up to now, with scores from 1 to 5: the
    share of buyers that do worse, in fifths. Equal values get equal scores."""
    per_order = payments.where(F.col("user_id").isNotNull() & F.col("pay_ts").isNotNull()).groupBy(
        "user_id", "order_id").agg(F.max("pay_ts").alias("last"), F.sum("total_amount").alias("amount"))
    buyers = per_order.groupBy("user_id").agg(
        F.to_date(F.max("last")).alias("last_paid"), F.count("order_id").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"))
    buyers = buyers.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), "last_paid"))
    scored = buyers
    for score, value in {"recency_score": -F.col("recency_days"), "orders_score": F.col("orders"),
                         "amount_score": F.col("amount")}.items():
        table = counts_below(buyers, value).select(
            F.col("value").alias(f"_{score}"), F.expr("int(1 + 5 * below div all)").alias(score))
        scored = scored.join(table, value == F.col(f"_{score}"))
    return scored.select("user_id", "last_paid", "recency_days", "orders", "amount",
                         "recency_score", "orders_score", "amount_score")
