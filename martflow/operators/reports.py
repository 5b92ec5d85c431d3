"""Dashboard queries over the rollups: one day's GMV, top families, categories,
brands and keywords, province revenue, visitor measures, ratios and hourly series.

A rollup row belongs to the day of its ``stt``. Stored rollups are partitioned by
that day, so the day filter prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def of_day(rollup: DataFrame, day: str) -> DataFrame:
    return rollup.where(F.substring("stt", 1, 10) == day)


def gmv(product_stats: DataFrame, day: str) -> DataFrame:
    """Total ordered amount of the day; 0.00 when there are no rows."""
    return (of_day(product_stats, day)
            .agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(18,2)").alias("gmv")))


def _top(df: DataFrame, key: str, name: str, limit: int, extra: dict | None = None) -> DataFrame:
    """Groups by ``key`` (null is its own group), keeps positive amounts, ranks by
    amount descending then key ascending with null last, and keeps ``limit`` ranks.

    The ranked input is one row per group of the day, so the ordering runs on a
    small table; ``limit`` makes Spark take the top rows per partition first.
    """
    aggs = [F.any_value(name).alias(name),
            F.sum("order_amount").cast("decimal(18,2)").alias("order_amount")]
    for col, expr in (extra or {}).items():
        aggs.append(expr.alias(col))
    g = df.groupBy(key).agg(*aggs).where(F.col("order_amount") > 0)
    top = g.orderBy(F.col("order_amount").desc(), F.col(key).asc_nulls_last()).limit(limit)
    w = Window.orderBy(F.col("order_amount").desc(), F.col(key).asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_spu(product_stats: DataFrame, day: str, limit: int = 10) -> DataFrame:
    """Top product families by ordered amount; ``order_ct`` sums the SKU rows' counts,
    so an order with two SKUs of one family counts twice."""
    t = _top(of_day(product_stats, day), "spu_id", "spu_name", limit,
             {"order_ct": F.sum("order_ct").cast("bigint")})
    return t.select("spu_id", "spu_name", "order_amount", "order_ct", "rank")


def top_categories(product_stats: DataFrame, day: str, limit: int = 4) -> DataFrame:
    t = _top(of_day(product_stats, day), "category3_id", "category3_name", limit)
    return t.select("category3_id", "category3_name", "order_amount", "rank")


def top_brands(product_stats: DataFrame, day: str, limit: int = 20) -> DataFrame:
    t = _top(of_day(product_stats, day), "tm_id", "tm_name", limit)
    return t.select("tm_id", "tm_name", "order_amount", "rank")


def province_revenue(province_stats: DataFrame, day: str) -> DataFrame:
    return (of_day(province_stats, day).groupBy("province_id")
            .agg(F.any_value("province_name").alias("province_name"),
                 F.sum("order_amount").cast("decimal(18,2)").alias("order_amount"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def visitors_by_new_flag(visitor_stats: DataFrame, day: str) -> DataFrame:
    return (of_day(visitor_stats, day).groupBy("is_new")
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in VISITOR_MEASURES]))


def _ratio_columns() -> dict:
    """Bounce rate and depth to 2 places; seconds per session rounded to whole ms,
    then to 1 place of seconds. Half-up, exact decimals; 0 without sessions or
    visitors."""
    sv = F.col("sv_ct").cast("decimal(20,0)")
    guard = (F.col("sv_ct") == 0) | (F.col("uv_ct") == 0) | F.col("sv_ct").isNull() | F.col("uv_ct").isNull()
    bounce = F.round(F.col("uj_ct").cast("decimal(20,0)") * 100 / sv, 2)
    depth = F.round(F.col("pv_ct").cast("decimal(20,0)") / sv, 2)
    ms = F.round(F.col("dur_sum").cast("decimal(20,0)") / sv, 0)
    secs = F.round(ms / 1000, 1)
    zero2 = F.lit(0).cast("decimal(20,2)")
    return {
        "bounce_rate": F.when(guard, zero2).otherwise(bounce).cast("decimal(20,2)"),
        "depth": F.when(guard, zero2).otherwise(depth).cast("decimal(20,2)"),
        "avg_session_sec": F.when(guard, F.lit(0).cast("decimal(20,1)")).otherwise(secs).cast("decimal(20,1)"),
    }


def visitor_ratios(by_flag: DataFrame) -> DataFrame:
    r = _ratio_columns()
    return by_flag.select("is_new", *[c.alias(n) for n, c in r.items()])


def visitor_comparison(by_flag: DataFrame) -> DataFrame:
    """Five metric rows (uv, pv and the three ratios) with the new visitors' value and
    the returning visitors' value side by side; a missing group gives 0."""
    r = _ratio_columns()
    vals = by_flag.select("is_new",
                          F.col("uv_ct").cast("decimal(20,2)").alias("uv"),
                          F.col("pv_ct").cast("decimal(20,2)").alias("pv"),
                          *[c.cast("decimal(20,2)").alias(n) for n, c in r.items()])
    metrics = ["uv", "pv", "bounce_rate", "depth", "avg_session_sec"]
    zero = F.lit(0).cast("decimal(20,2)")
    aggs = []
    for m in metrics:
        for flag, prefix in (("1", "n_"), ("0", "o_")):
            aggs.append(F.coalesce(F.max(F.when(F.col("is_new") == flag, F.col(m))), zero)
                        .alias(prefix + m))
    one_row = vals.agg(*aggs)
    stack = ("stack(5, " + ", ".join(f"'{m}', n_{m}, o_{m}" for m in metrics)
             + ") as (metric, new_value, old_value)")
    return one_row.select(F.expr(stack))


def visitors_by_hour(visitor_stats: DataFrame, day: str) -> DataFrame:
    """Exactly 24 rows, hours ``00`` to ``23``, with zeros in the gaps."""
    d = of_day(visitor_stats, day).withColumn("hr", F.substring("stt", 12, 2))
    agg = d.groupBy("hr").agg(
        F.sum("uv_ct").cast("bigint").alias("uv"), F.sum("pv_ct").cast("bigint").alias("pv"),
        F.sum("uj_ct").cast("bigint").alias("uj"),
        F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).cast("bigint").alias("new_uv"))
    spark = visitor_stats.sparkSession
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))
    return (hours.join(agg, "hr", "left")
            .select("hr", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ["uv", "pv", "uj", "new_uv"]])
            .orderBy("hr"))


# Keyword score weight of each source.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def top_keywords(keyword_stats: DataFrame, day: str, limit: int = 20) -> DataFrame:
    """Keywords ranked by raw count (then keyword), shown with a source-weighted score."""
    weight = F.lit(0)
    for src, wt in KEYWORD_WEIGHTS.items():
        weight = F.when(F.col("source") == src, F.lit(wt)).otherwise(weight)
    g = (of_day(keyword_stats, day).groupBy("keyword")
         .agg(F.sum("ct").cast("bigint").alias("ct"),
              F.sum(F.col("ct") * weight).cast("bigint").alias("score")))
    top = g.orderBy(F.col("ct").desc(), F.col("keyword").asc()).limit(limit)
    w = Window.orderBy(F.col("ct").desc(), F.col("keyword").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def daily_pv_uv(visitor_stats: DataFrame, day: str) -> DataFrame:
    """Day totals of page views and visitors, and the number of rollup rows."""
    return (of_day(visitor_stats, day)
            .agg(F.coalesce(F.sum("pv_ct"), F.lit(0)).cast("bigint").alias("pv"),
                 F.coalesce(F.sum("uv_ct"), F.lit(0)).cast("bigint").alias("uv"),
                 F.count(F.lit(1)).alias("rollup_rows")))


def daily_overview(product_stats: DataFrame, wide: DataFrame, visits: DataFrame,
                   pages: DataFrame) -> DataFrame:
    """One row per UTC day: ordered and paid amounts, distinct orders, first visits
    and page views; missing parts are 0."""
    zero = F.lit(0).cast("decimal(18,2)")
    money_part = (product_stats.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("dt"))
                  .agg(F.sum("order_amount").alias("gmv"), F.sum("payment_amount").alias("paid")))
    orders_part = (wide.groupBy(F.to_date("create_ts").alias("dt"))
                   .agg(F.count_distinct("order_id").alias("orders")))
    uv_part = visits.groupBy("dt").agg(F.count(F.lit(1)).alias("uv"))
    pv_part = pages.groupBy(F.to_date("ts").alias("dt")).agg(F.count(F.lit(1)).alias("pv"))
    cols = {"gmv": zero, "paid": zero, "orders": F.lit(0).cast("bigint"),
            "uv": F.lit(0).cast("bigint"), "pv": F.lit(0).cast("bigint")}

    def pad(df):
        return df.select("dt", *[(F.col(c) if c in df.columns else v).alias(c) for c, v in cols.items()])

    allp = pad(money_part).unionByName(pad(orders_part)).unionByName(pad(uv_part)).unionByName(pad(pv_part))
    return (allp.where(F.col("dt").isNotNull()).groupBy("dt")
            .agg(F.sum("gmv").cast("decimal(18,2)").alias("gmv"),
                 F.sum("paid").cast("decimal(18,2)").alias("paid"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("uv").cast("bigint").alias("uv"),
                 F.sum("pv").cast("bigint").alias("pv")))
