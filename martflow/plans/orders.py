"""Order and change-data jobs: the normalised change table, routing, dimensions,
facts, wide joins, product and province rollups, the revenue dashboard, allocation
and relational views of carts and orders. Each job takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.casting import money
from martflow.functions.timefmt import time_bucket
from martflow.operators import (applog, changes, commerce, dims, journeys, relational, reports,
                                rollups)
from martflow.plans.inputs import AGE_AS_OF, Layers
from martflow.plans.traffic import DASHBOARD_DAY
from martflow.session import pin_utc
from martflow.sources import tables


#: Source tables of orders with their lines.
ORDER_TABLES = ["order_info", "order_detail"]


def normalize_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return L.changes.select(*changes.CHANGE_COLUMNS)


def quarantine_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages that are not valid changes, with partition, offset and text."""
    pin_utc(spark)
    return changes.quarantined_changes(tables.db_messages(spark, base_dir))


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return L.orders.select(*commerce.ORDER_FACT_COLUMNS)


def route_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    rules = tables.read_table(spark, base_dir, "table_process")
    return changes.route_by_rules(L.changes, rules)


def route_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return changes.route_by_table(L.changes)


def upsert_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return L.current_users


def routed_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension tables that the routing rules build from the change stream.
    ``martflow.streaming.jobs.route_changes`` keeps them as tables."""
    L = Layers(spark, base_dir)
    return changes.routed_dimensions(L.changes, L.table("table_process"))


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each user with the time span in which it held."""
    L = Layers(spark, base_dir)
    return dims.user_history(L.table("user_info"), L.changes)


def current_sku_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    skus = tables.read_table(spark, base_dir, "sku_info")
    return dims.current_sku_dimension(skus, L.changes)


def flatten_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return L.flat_sku


def enrich_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return commerce.enrich_lines(L.lines, L.flat_sku)


def enrich_orders(spark: SparkSession, base_dir: str, as_of: str = AGE_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return commerce.enrich_orders(L.orders, L.provinces,
                                  L.current_users, as_of)


def first_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    status = tables.read_table(spark, base_dir, "user_status")
    return commerce.first_orders(L.orders, status)


def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return L.order_wide.select(*commerce.ORDER_WIDE_COLUMNS)


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return L.payment_wide.drop("pay_ts")


def product_stats(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Ten-second product rollup. With ``day``, only that day's windows are complete."""
    return _product_stats(Layers(spark, base_dir, shared=True, day=day))


def _product_stats(L: Layers) -> DataFrame:
    ev = L.any_events
    impressions = applog.product_impressions(applog.split_display_log(ev))
    return rollups.product_stats(
        rollups.product_traffic(impressions, applog.product_clicks(ev)),
        rollups.product_sales(L.favors, L.carts, L.joined_lines, L.payment_wide, L.refunds, L.comments),
        L.flat_sku)


def province_stats(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Ten-second province rollup. With ``day``, only that day's windows are complete."""
    L = Layers(spark, base_dir, day=day, sources=ORDER_TABLES)
    return rollups.province_stats(L.joined_lines, L.provinces)


def _ordered_products(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """The day's order part of the product rollup, which is all that ordered amounts need."""
    L = Layers(spark, base_dir, day=day, sources=ORDER_TABLES)
    return rollups.with_products(rollups.product_orders(L.joined_lines), L.flat_sku)


def gmv_of_day(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.gmv(_ordered_products(spark, base_dir, day), day)


def top_spu(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.top_spu(_ordered_products(spark, base_dir, day), day)


def top_categories(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.top_categories(_ordered_products(spark, base_dir, day), day)


def top_brands(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.top_brands(_ordered_products(spark, base_dir, day), day)


def province_revenue(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.province_revenue(province_stats(spark, base_dir, day), day)


def daily_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    ev = L.fixed_events
    return reports.daily_overview(_product_stats(L), L.joined_lines,
                                  applog.daily_unique_visits(ev), applog.page_events(ev))


def sliding_window_order_join(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return commerce.sliding_window_order_join(L.orders, L.lines)


def buffered_order_join(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    j = commerce.buffered_order_join(L.orders, L.lines)
    return j.select("order_id", "detail_id", "order_arrival", "line_arrival")


def _allocated(L: Layers) -> DataFrame:
    return commerce.allocate_payment(commerce.buffered_order_join(L.orders, L.lines), L.orders)


def allocate_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return _allocated(L).drop("order_arrival", "line_arrival")


def brand_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return rollups.brand_revenue(_allocated(L), L.flat_sku)


def brand_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated revenue per brand and UTC day, for the daily brand dashboard."""
    L = Layers(spark, base_dir, shared=True)
    return rollups.brand_daily_revenue(_allocated(L), L.orders, L.flat_sku)


def spu_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per product family and UTC day."""
    L = Layers(spark, base_dir, shared=True)
    return rollups.spu_distinct_orders(commerce.join_order_lines(L.orders, L.lines), L.flat_sku)


def product_keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second keyword rollup from the names of ordered, carted and clicked SKUs. Its rows
    have the layout of the search keywords' rollup and go into the same table."""
    L = Layers(spark, base_dir, shared=True)
    skus = L.table("sku_info", ["id", "sku_name"]).withColumnRenamed("id", "sku_id")
    names = [L.lines.select(F.col("line_ts").alias("ts"), "sku_name", F.lit("ORDER").alias("source")),
             L.carts.select(F.col("create_ts").alias("ts"), "sku_name", F.lit("CART").alias("source")),
             applog.product_clicks(L.events).join(skus, "sku_id").select(
                 "ts", "sku_name", F.lit("CLICK").alias("source"))]
    return rollups.product_keyword_stats(names[0].unionByName(names[1]).unionByName(names[2]),
                                         L.table("keyword_dict"))


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that don't add up with their lines, payments or refunds, to find lost messages."""
    L = Layers(spark, base_dir, shared=True)
    return commerce.order_differences(L.orders, L.lines, L.payments, L.refunds)


def channel_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which app channel the orders of each day come from."""
    L = Layers(spark, base_dir)
    return journeys.channel_revenue(L.orders, L.events)


def customer_value(spark: SparkSession, base_dir: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Recency, order count and spend of each buyer, with scores for customer segments."""
    L = Layers(spark, base_dir, shared=True, sources=["payment_info"])
    return journeys.customer_value(L.payments, as_of)


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and SKU pairs that go from viewing to carting, ordering and paying, per day of the
    first view and category."""
    L = Layers(spark, base_dir, shared=True)
    return journeys.purchase_funnel(L.events, L.carts, L.order_wide, L.payment_wide, L.flat_sku)


def lake_hourly_ingest(spark: SparkSession, base_dir: str, delay_seconds: int = 60,
                       watermark_delay_seconds: int = 10) -> DataFrame:
    """Readiness of the hourly partitions of the change lake: rows per (dt, hr) and
    whether the hour's end plus ``delay`` is at or before the watermark (largest
    change time minus ``watermark_delay``). The landing itself is
    ``martflow.sources.sinks.write_hourly``."""
    L = Layers(spark, base_dir)
    from martflow.sources.sinks import hourly_partition_columns

    ch = hourly_partition_columns(L.changes)
    per_hour = ch.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("ts").alias("_max_ts"),
                                          F.min(F.date_trunc("hour", "ts")).alias("_hour"))
    # One row per landed hour: a global window over this small table is cheap.
    wm = F.max("_max_ts").over(Window.partitionBy()) - F.expr(f"INTERVAL {watermark_delay_seconds} SECONDS")
    end = F.col("_hour") + F.expr(f"INTERVAL {3600 + delay_seconds} SECONDS")
    return per_hour.select("dt", "hr", "rows", (end <= wm).alias("closed"))


def compact_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the change table hourly, compacts every landed partition into a new
    location, and reads back the compacted rows."""
    L = Layers(spark, base_dir)
    from martflow.session import fresh_dir
    from martflow.sources import sinks

    root = fresh_dir(spark, "change-lake")
    landed = f"{root}/landed"
    sinks.write_hourly(L.changes, landed)
    parts = [tuple(r) for r in spark.read.parquet(landed).select("dt", "hr").distinct().collect()]
    compacted = f"{root}/compacted"
    sinks.compact_partitions(spark, landed, compacted, parts)
    return (spark.read.parquet(compacted)
            .select("kafka_partition", "kafka_offset", F.col("dt").cast("string"),
                    F.format_string("%02d", F.col("hr").cast("int")).alias("hr")))


def _cart_skus(spark, base_dir):
    L = Layers(spark, base_dir)
    return L.carts.where(F.col("sku_id").isNotNull())


def _line_skus(spark, base_dir):
    L = Layers(spark, base_dir)
    return L.lines.where(F.col("sku_id").isNotNull())


def skus_carted_and_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.intersect_distinct(_cart_skus(spark, base_dir), _line_skus(spark, base_dir), ["sku_id"])


def skus_carted_never_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return relational.except_distinct(_cart_skus(spark, base_dir), L.lines, ["sku_id"])


def skus_with_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    clicks = applog.product_clicks(L.events)
    frames = [clicks, L.carts, L.favors]
    return relational.union_distinct([f.where(F.col("sku_id").isNotNull()) for f in frames], ["sku_id"])


def cart_order_pairs_all(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return relational.intersect_all_counts(L.carts,
                                           L.lines_with_user,
                                           ["user_id", "sku_id"])


def uncarted_order_units(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    return relational.except_all_counts(L.lines_with_user,
                                        L.carts, ["user_id", "sku_id"])


def distinct_price_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    out = relational.distinct_sum(L.lines, ["sku_id"], "order_price",
                                  "price_sum", "lines")
    return out.select("sku_id", F.col("price_sum").cast("decimal(18,2)"), "lines")


def largest_orders_page(spark: SparkSession, base_dir: str, offset: int = 20, n: int = 10) -> DataFrame:
    L = Layers(spark, base_dir)
    order = [F.col("total_amount").desc_nulls_last(), F.col("id").asc()]
    page = relational.page_rows(L.orders, order, offset, n)
    return page.select("rank", "id", "user_id", "total_amount")


def province_user_revenue(spark: SparkSession, base_dir: str, province_id: int = 1) -> DataFrame:
    L = Layers(spark, base_dir)
    o = L.orders.where(F.col("province_id") == province_id)
    return o.groupBy("user_id").agg(F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
                                    F.count(F.lit(1)).alias("orders"))


def order_status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return changes.order_status_totals(L.changes)


ORDER_STATE = {"user_id": commerce.to_id, "province_id": commerce.to_id,
               "order_status": lambda c: c, "total_amount": money,
               "create_time": lambda c: c, "operate_time": lambda c: c}


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return changes.current_rows(L.changes, "order_info", ORDER_STATE)


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order once, with the times of its payment, cancellation, end and refund."""
    L = Layers(spark, base_dir, shared=True)
    current = changes.current_rows(L.changes, "order_info", ORDER_STATE)
    return journeys.order_lifecycle(L.changes, current, L.refunds)


def payment_running_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    pays = commerce.payments(L.changes)
    out = changes.running_changelog(pays, ["user_id"], ["create_time", "id"], "total_amount",
                                    time_bucket("pay_ts", 86400))
    return out.select("user_id", "seq", "row_kind", F.col("total").cast("decimal(18,2)").alias("total"))


def orders_soon_after_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir, shared=True)
    users = tables.read_table(spark, base_dir, "user_info")
    regs = commerce.registrations(users, L.changes)
    return commerce.orders_soon_after_signup(L.orders, regs)


def orders_by_known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    status = tables.read_table(spark, base_dir, "user_status", ["user_id"])
    o = L.orders
    return (o.join(status.withColumnRenamed("user_id", "_su"), F.col("user_id") == F.col("_su"), "left_semi")
            .select("id", "user_id", "total_amount"))


def unseen_order_users(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    status = tables.read_table(spark, base_dir, "user_status", ["user_id"])
    o = L.orders
    return (o.join(status.withColumnRenamed("user_id", "_su"), F.col("user_id") == F.col("_su"), "left_anti")
            .select("id", "user_id", "create_ts"))


def sku_price_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    skus = tables.read_table(spark, base_dir, "sku_info")
    return commerce.sku_price_as_of(L.lines, skus, L.changes)


def lookup_current_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment with the user row current when the job runs (left lookup; a miss
    keeps the payment)."""
    L = Layers(spark, base_dir, shared=True)
    return commerce.with_current_user(commerce.payments(L.changes), L.current_users)


def dedupe_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line when it first arrives, and again after its order was quiet for three
    minutes. ``martflow.streaming.jobs.dedupe_order_lines`` does it continuously."""
    pin_utc(spark)
    arrivals = commerce.line_arrivals(changes.maxwell_changes(tables.db_messages(spark, base_dir)))
    return commerce.first_of_each_burst(arrivals).select(*commerce.LINE_ARRIVAL)
