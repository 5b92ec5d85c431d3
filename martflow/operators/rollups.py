"""Rollups: ten-second visitor, product, province and keyword statistics, brand
revenue per arrival batch, hourly page views and exact distinct-device counts.

Each feed is aggregated on its own and the partial results are unioned and summed,
so a shuffle carries at most one row per (window, key) and map task. Distinct counts
are exact: a first aggregate on (key, id) collapses repeats of a hot id on the map
side, and a second one counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.timefmt import window_text
from martflow.operators.applog import is_entry
from martflow.operators.keywords import extract_keywords

ROLLUP_WINDOW = "10 seconds"

VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]


def _measure_row(df: DataFrame, time_col: str, keys: list[str], measures: dict,
                 all_measures: list[str]) -> DataFrame:
    cols = [F.col(time_col).alias("_t"), *[F.col(k) for k in keys]]
    for m in all_measures:
        cols.append((measures[m] if m in measures else F.lit(0)).cast("bigint").alias(m))
    return df.select(*cols)


def visitor_measures(pages: DataFrame, visits: DataFrame, bounces: DataFrame) -> DataFrame:
    """Aligns the feeds: a page view gives pv 1, its duration, and sv 1 when it is an
    entry; a first visit gives uv 1; a bounce gives uj 1. Each is placed by its ts."""
    pv = _measure_row(pages, "ts", VISITOR_KEYS,
                      {"pv_ct": F.lit(1), "dur_sum": F.coalesce(F.col("during_time"), F.lit(0)),
                       "sv_ct": F.when(is_entry(), 1).otherwise(0)}, VISITOR_MEASURES)
    uv = _measure_row(visits, "ts", VISITOR_KEYS, {"uv_ct": F.lit(1)}, VISITOR_MEASURES)
    uj = _measure_row(bounces, "ts", VISITOR_KEYS, {"uj_ct": F.lit(1)}, VISITOR_MEASURES)
    return pv.unionByName(uv).unionByName(uj)


def visitor_stats(measures: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Sums of the visitor measures per tumbling window and (vc, ch, ar, is_new);
    null dimension values form their own group."""
    agg = (measures.groupBy(F.window("_t", size).alias("window"), *VISITOR_KEYS)
           .agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]))
    nonzero = F.greatest(*[F.col(m) for m in VISITOR_MEASURES]) > 0
    return agg.where(nonzero).select(*window_text(), *VISITOR_KEYS, *VISITOR_MEASURES)


PRODUCT_COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_ct",
                  "paid_order_ct", "refund_order_ct", "comment_ct", "good_comment_ct"]
PRODUCT_AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
PRODUCT_COLUMNS = ["stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id",
                   "tm_name", "category3_id", "category3_name", "display_ct", "click_ct",
                   "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                   "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
                   "comment_ct", "good_comment_ct"]


def _feed(df: DataFrame, time_col: str, aggs: dict, size: str) -> DataFrame:
    """Aggregate one product feed per (window, sku_id) and pad the other measures."""
    part = (df.groupBy(F.window(time_col, size).alias("window"), "sku_id")
            .agg(*[expr.alias(name) for name, expr in aggs.items()]))
    cols = [F.col("window"), F.col("sku_id")]
    for m in PRODUCT_COUNTS:
        cols.append((F.col(m) if m in aggs else F.lit(0)).cast("bigint").alias(m))
    for m in PRODUCT_AMOUNTS:
        cols.append((F.col(m) if m in aggs else F.lit(0)).cast("decimal(18,2)").alias(m))
    return part.select(*cols)


def _count() -> Column:
    return F.count(F.lit(1))


def _together(feeds: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, feeds)


def product_traffic(impressions: DataFrame, clicks: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Measures of the feeds from the app log, timed by the page event."""
    return _together([_feed(impressions, "ts", {"display_ct": _count()}, size),
                      _feed(clicks, "ts", {"click_ct": _count()}, size)])


def summed_traffic(parts: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """``product_traffic`` from displays and clicks that were counted in parts, at times ``_t``."""
    total = _feed(parts, "_t", {m: F.sum(m) for m in ("display_ct", "click_ct")}, size)
    return total.where("display_ct > 0 or click_ct > 0")


def product_orders(lines: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Measures of the order feed: lines joined to their orders, by the order's time."""
    return _feed(lines, "create_ts", {"order_sku_num": F.sum("sku_num"),
                                      "order_amount": F.sum("split_total_amount"),
                                      "order_ct": F.count_distinct("order_id")}, size)


def product_sales(favors: DataFrame, carts: DataFrame, wide: DataFrame, pay_wide: DataFrame,
                  refunds: DataFrame, comments: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Measures of the feeds from the change stream: behaviour inserts by ``create_ts``, orders
    by the order's time and payments by the payment's. Distinct order counts are exact."""
    return _together([
        _feed(favors, "create_ts", {"favor_ct": _count()}, size),
        _feed(carts, "create_ts", {"cart_ct": _count()}, size),
        _feed(comments, "create_ts", {"comment_ct": _count(),
                                      "good_comment_ct": F.count(F.when(F.col("appraise") == "1201", 1))},
              size),
        product_orders(wide, size),
        _feed(pay_wide, "pay_ts", {"payment_amount": F.sum("split_total_amount"),
                                   "paid_order_ct": F.count_distinct("order_id")}, size),
        _feed(refunds, "create_ts", {"refund_amount": F.sum("refund_amount"),
                                     "refund_order_ct": F.count_distinct("order_id")}, size),
    ])


def product_stats(traffic: DataFrame, sales: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Ten-second product rollup per SKU from ``product_traffic`` and ``product_sales``, with
    SKU names and price."""
    total = (traffic.unionByName(sales).groupBy("window", "sku_id")
             .agg(*[F.sum(m).cast("bigint").alias(m) for m in PRODUCT_COUNTS],
                  *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(18,2)").alias(m)
                    for m in PRODUCT_AMOUNTS]))
    return with_products(total, flat_sku)


def with_products(total: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Measures per window and SKU in the layout of ``product_stats``, with names and price."""
    sku = flat_sku.select(F.col("id").alias("_sku"), F.col("sku_name"),
                          F.col("price").cast("decimal(18,2)").alias("sku_price"), "spu_id",
                          "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")
    out = total.join(sku, F.col("sku_id") == F.col("_sku"), "left")
    return out.select(*window_text(), *PRODUCT_COLUMNS[2:])


def province_stats(wide: DataFrame, provinces: DataFrame, size: str = ROLLUP_WINDOW) -> DataFrame:
    """Ten-second province rollup of ordered amount and distinct orders, by the
    order's time, with province names and codes."""
    agg = (wide.groupBy(F.window("create_ts", size).alias("window"), "province_id")
           .agg(F.sum("split_total_amount").cast("decimal(18,2)").alias("order_amount"),
                F.count_distinct("order_id").alias("order_count")))
    prov = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"),
                                        "area_code", "iso_code", "iso_3166_2")
    return (agg.join(prov, F.col("province_id") == F.col("_pid"), "left")
            .select(*window_text(), "province_id", "province_name", "area_code", "iso_code",
                    "iso_3166_2", "order_amount", "order_count"))


def keyword_stats(tokens: DataFrame, source: str = "SEARCH", size: str = ROLLUP_WINDOW) -> DataFrame:
    """Occurrences of each keyword per ten-second window, by the page event's time."""
    return (tokens.groupBy(F.window("ts", size).alias("window"), "keyword")
            .agg(F.count(F.lit(1)).alias("ct"))
            .select(*window_text(), "keyword", F.lit(source).alias("source"), "ct"))


def brand_revenue(allocated: DataFrame, flat_sku: DataFrame, by: list[str] = (),
                  size: str = "3 seconds") -> DataFrame:
    """Allocated revenue per brand within each arrival batch (the later arrival of
    the order and the line); not cumulative across batches. ``by`` names further columns to
    group by."""
    sku = flat_sku.select(F.col("id").alias("_sku"), "tm_id", "tm_name")
    a = (allocated.join(sku, F.col("sku_id") == F.col("_sku"), "left")
         .withColumn("_arrival", F.greatest("order_arrival", "line_arrival")))
    return (a.groupBy(F.window("_arrival", size).alias("w"), "tm_id", *by)
            .agg(F.any_value("tm_name").alias("tm_name"),
                 F.sum("final_detail_amount").cast("decimal(18,2)").alias("amount"))
            .select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "tm_id", "tm_name",
                    "amount", *by))


def whole_batches(revenue: DataFrame) -> DataFrame:
    """``brand_revenue`` rows that were summed in parts, one row per arrival batch and brand."""
    return revenue.groupBy("stt", "edt", "tm_id").agg(
        F.max("tm_name").alias("tm_name"), F.sum("amount").cast("decimal(18,2)").alias("amount"))


def product_keyword_stats(names: DataFrame, dictionary: DataFrame,
                          size: str = ROLLUP_WINDOW) -> DataFrame:
    """Keywords of product names per ten-second window and source, in the layout of
    ``keyword_stats``. ``names`` has ``ts``, ``sku_name`` and ``source``, one row per event.

    Names repeat with every order and click, so each distinct name is split once and its
    keywords are joined to the names' counts.
    """
    counts = (names.where(F.col("ts").isNotNull() & F.col("sku_name").isNotNull())
              .groupBy(F.window("ts", size).alias("window"), "sku_name", "source")
              .agg(F.count(F.lit(1)).alias("_events")))
    tokens = extract_keywords(names.where(F.col("sku_name").isNotNull()).select("sku_name").distinct(),
                              dictionary, "sku_name", keys=("sku_name",), carry=())
    tokens = tokens.groupBy("sku_name", "keyword").agg(F.count(F.lit(1)).alias("_times"))
    return (counts.join(tokens, "sku_name").groupBy("window", "keyword", "source")
            .agg(F.sum(F.col("_events") * F.col("_times")).alias("ct"))
            .select(*window_text(), "keyword", "source", "ct"))


def brand_daily_revenue(allocated: DataFrame, orders: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Allocated revenue per brand and UTC day of the order. Orders without a readable time,
    and SKUs that are unknown or have no brand, form groups of their own."""
    sku = flat_sku.select(F.col("id").alias("_sku"), "tm_id", "tm_name")
    created = orders.select(F.col("id").alias("order_id"), F.to_date("create_ts").alias("dt"))
    return (allocated.join(created, "order_id", "left").join(sku, F.col("sku_id") == F.col("_sku"), "left")
            .groupBy("dt", "tm_id")
            .agg(F.max("tm_name").alias("tm_name"),
                 F.coalesce(F.sum("final_detail_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount")))


def spu_distinct_orders(joined: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Distinct orders per product family and UTC day, from lines joined to their orders. An
    order with several SKUs of one family counts once there."""
    sku = flat_sku.select(F.col("id").alias("_sku"), "spu_id", "spu_name")
    return (joined.join(sku, F.col("sku_id") == F.col("_sku"), "left")
            .groupBy(F.to_date("create_ts").alias("dt"), "spu_id", "order_id")
            .agg(F.max("spu_name").alias("spu_name"))
            .groupBy("dt", "spu_id")
            .agg(F.max("spu_name").alias("spu_name"), F.count(F.lit(1)).alias("order_ct")))


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Launches, page views, exact distinct devices and time on pages per UTC hour."""
    is_page = F.col("kind") == "page"
    per_device = events.groupBy(F.to_date("ts").alias("dt"), F.date_format("ts", "HH").alias("hour"), "mid").agg(
        F.count_if(F.col("kind") == "start").alias("launches"), F.count_if(is_page).alias("pages"),
        F.sum(F.when(is_page, F.col("during_time"))).alias("duration_ms"))
    return per_device.groupBy("dt", "hour").agg(
        F.sum("launches").alias("launches"), F.sum("pages").alias("pages"), F.count("*").alias("devices"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms"))


def hourly_pv_uv(pages: DataFrame) -> DataFrame:
    """Page views and exact distinct devices per ``yyyy-MM-dd HH:00`` hour."""
    per_device = (pages.withColumn("dt", F.date_format("ts", "yyyy-MM-dd HH:00"))
                  .groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("_n")))
    return (per_device.groupBy("dt")
            .agg(F.sum("_n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")))


def daily_distinct_devices(events: DataFrame) -> DataFrame:
    """Exact distinct devices and events per UTC day and channel. The first
    aggregate on (day, channel, device) collapses a hot device on the map side."""
    per_device = (events.withColumn("dt", F.to_date("ts"))
                  .groupBy("dt", "ch", "mid").agg(F.count(F.lit(1)).alias("_n")))
    return (per_device.groupBy("dt", "ch")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("_n").cast("bigint").alias("events")))


def segmented_uv(events: DataFrame) -> DataFrame:
    """Total, new and logged-in distinct devices per UTC day, in one pass.

    A device is new on a day when that day is the first on which it sent a
    ``'1'`` flag (the corrected flag), so the correction needs only the small
    per-(device, day) table, not a join of every event.
    """
    per = (events.withColumn("dt", F.to_date("ts"))
           .groupBy("mid", "dt")
           .agg(F.max(F.col("is_new") == "1").alias("_flag"),
                F.max(F.col("uid").isNotNull()).alias("_login")))
    firsts = (per.where("_flag").groupBy("mid").agg(F.min("dt").alias("_d0")))
    per = per.join(firsts, "mid", "left")
    new = F.coalesce(F.col("_flag") & (F.col("dt") == F.col("_d0")), F.lit(False))
    return (per.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("uv"),
                 F.count(F.when(new, 1)).alias("new_uv"),
                 F.count(F.when(F.col("_login"), 1)).alias("login_uv")))
