"""Commerce operators: typed order, line and payment facts from the change table, the
order-wide and payment-wide joins, first-order flags, arrival-time joins and payment
allocation.

Joins to dimensions are plain joins. Adaptive execution broadcasts a dimension when its
measured size is small and splits skewed partitions otherwise (SKU 1 or one corporate
buyer can hold a large share of lines).
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.casting import money, to_id
from martflow.functions.timefmt import parse_time, time_bucket
from martflow.operators.changes import first_insert_per_id
from martflow.operators.dims import user_profile
from martflow.operators.ordered import running_totals, with_neighbour

ORDER_INFO = {
    "user_id": to_id, "province_id": to_id, "order_status": None,
    "total_amount": money, "activity_reduce_amount": money, "coupon_reduce_amount": money,
    "original_total_amount": money, "feight_fee": money,
    "create_time": None, "expire_time": None, "operate_time": None,
}
ORDER_DETAIL = {
    "order_id": to_id, "sku_id": to_id, "sku_name": None, "order_price": money,
    "sku_num": to_id, "create_time": None, "split_total_amount": money,
    "split_activity_amount": money, "split_coupon_amount": money,
}
PAYMENT_INFO = {
    "order_id": to_id, "user_id": to_id, "total_amount": money, "payment_type": None,
    "subject": None, "create_time": None, "callback_time": None,
}


def _typed(data: Column, spec: dict) -> list[Column]:
    out = []
    for name, conv in spec.items():
        v = data[name]
        out.append((conv(v) if conv else v).alias(name))
    return out


def inserted_rows(changes: DataFrame, table: str, spec: dict) -> DataFrame:
    """Typed insert images of a table, one per id (lowest partition and offset), with
    ``arrival`` (kafka_ts of the kept copy)."""
    first = first_insert_per_id(changes, table)
    return first.select("id", *_typed(F.col("data"), spec), F.col("kafka_ts").alias("arrival"))


def order_facts(changes: DataFrame) -> DataFrame:
    """Orders with creation time parts; ``arrival`` is kept for arrival-time joins."""
    o = inserted_rows(changes, "order_info", ORDER_INFO)
    ts = parse_time("create_time")
    return o.select("id", "user_id", "province_id", "order_status", "total_amount",
                    "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                    "feight_fee", "create_time", ts.alias("create_ts"),
                    F.date_format(ts, "yyyy-MM-dd").alias("create_date"),
                    F.date_format(ts, "HH").alias("create_hour"),
                    "expire_time", "operate_time", "arrival")


ORDER_FACT_COLUMNS = ["id", "user_id", "province_id", "order_status", "total_amount",
                      "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                      "feight_fee", "create_time", "create_ts", "create_date", "create_hour",
                      "expire_time", "operate_time"]


def order_lines(changes: DataFrame) -> DataFrame:
    """Order lines with ``line_ts`` (parsed create time) and ``arrival``."""
    d = inserted_rows(changes, "order_detail", ORDER_DETAIL)
    return d.withColumn("line_ts", parse_time("create_time"))


def payments(changes: DataFrame) -> DataFrame:
    p = inserted_rows(changes, "payment_info", PAYMENT_INFO)
    return p.withColumn("pay_ts", parse_time("create_time"))


#: Columns of the behaviour tables beside user, SKU and time.
BEHAVIOURS = {
    "cart_info": {"sku_name": None},
    "favor_info": {},
    "comment_info": {"appraise": None, "order_id": to_id},
    "order_refund_info": {"order_id": to_id, "refund_amount": money},
}


def behaviour(changes: DataFrame, table: str) -> DataFrame:
    """Inserts of a behaviour table (carts, favourites, refunds, comments) with ``user_id``,
    ``sku_id``, ``create_ts`` and the table's own columns."""
    spec = {"user_id": to_id, "sku_id": to_id, "create_time": None, **BEHAVIOURS[table]}
    return inserted_rows(changes, table, spec).withColumn("create_ts", parse_time("create_time"))


def enrich_lines(lines: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Lines with flattened SKU attributes; lines with an unknown SKU are dropped.
    The line keeps its own ``sku_name``."""
    s = flat_sku.select(F.col("id").alias("_sku"), "spu_id", "spu_name", "tm_id", "tm_name",
                        "category3_id", "category3_name")
    return (lines.join(s, F.col("sku_id") == F.col("_sku"), "inner")
            .select("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num",
                    "split_total_amount", "spu_id", "spu_name", "tm_id", "tm_name",
                    "category3_id", "category3_name"))


def enrich_orders(orders: DataFrame, provinces: DataFrame, users: DataFrame,
                  as_of: str) -> DataFrame:
    """Orders with province codes, age band and gender, by inner lookups."""
    prov = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"),
                                        "area_code", "iso_code", "iso_3166_2")
    prof = user_profile(users, as_of)
    return (orders.join(prov, F.col("province_id") == F.col("_pid"), "inner")
            .join(prof.withColumnRenamed("user_id", "_uid"), F.col("user_id") == F.col("_uid"), "inner")
            .select("id", "user_id", "province_id", "province_name", "area_code", "iso_code",
                    "iso_3166_2", "user_age", "age_band", "user_gender"))


def join_order_lines(orders: DataFrame, lines: DataFrame, within_seconds: int = 5) -> DataFrame:
    """Lines joined to their order when the line's time lies within ``within`` of the
    order's time, bounds included. Equi-join on the order id with a range filter."""
    o = orders.select(F.col("id").alias("_oid"), "user_id", "province_id", "total_amount",
                      "original_total_amount", F.col("create_time").alias("_o_create_time"),
                      "create_ts", "create_date", "create_hour",
                      F.col("arrival").alias("order_arrival"))
    span = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((F.col("order_id") == F.col("_oid"))
            & (F.col("line_ts") >= F.col("create_ts") - span)
            & (F.col("line_ts") <= F.col("create_ts") + span))
    return lines.join(o, cond, "inner")


def order_wide(orders: DataFrame, lines: DataFrame, users: DataFrame, provinces: DataFrame,
               flat_sku: DataFrame, as_of: str, within_seconds: int = 5) -> DataFrame:
    """Order lines joined to orders within ``within`` seconds and enriched with user,
    province and product attributes; misses keep the line with nulls. A SKU hit
    replaces the line's ``sku_name``. Keeps ``create_ts`` and ``arrival`` columns
    for downstream rollups."""
    j = join_order_lines(orders, lines, within_seconds)
    prof = user_profile(users, as_of).select(F.col("user_id").alias("_uid"), "user_age", "user_gender")
    prov = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"),
                                        F.col("area_code").alias("province_area_code"))
    sku = flat_sku.select(F.col("id").alias("_sku"), F.col("sku_name").alias("_sku_name"),
                          "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")
    w = (j.join(prof, F.col("user_id") == F.col("_uid"), "left")
         .join(prov, F.col("province_id") == F.col("_pid"), "left")
         .join(sku, F.col("sku_id") == F.col("_sku"), "left"))
    return w.select(
        F.col("id").alias("detail_id"), "order_id", "user_id", "province_id", "sku_id",
        F.when(F.col("_sku").isNotNull(), F.col("_sku_name")).otherwise(F.col("sku_name")).alias("sku_name"),
        "order_price", "sku_num", "split_total_amount", "split_activity_amount",
        "split_coupon_amount", "original_total_amount", "total_amount",
        F.col("_o_create_time").alias("create_time"), "create_date", "create_hour",
        "province_name", "province_area_code", "user_age", "user_gender", "spu_id", "spu_name",
        "tm_id", "tm_name", "category3_id", "category3_name", "create_ts",
        F.col("arrival").alias("line_arrival"), "order_arrival")


ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "order_price",
    "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount",
    "original_total_amount", "total_amount", "create_time", "create_date", "create_hour",
    "province_name", "province_area_code", "user_age", "user_gender", "spu_id", "spu_name",
    "tm_id", "tm_name", "category3_id", "category3_name"]


def sold_lines(joined: DataFrame, flat_sku: DataFrame) -> DataFrame:
    """Lines joined to their orders, with the product keys: what ``payment_wide`` reads of
    order-wide rows, without the user and province joins."""
    sku = flat_sku.select(F.col("id").alias("_sku"), "spu_id", "tm_id", "category3_id")
    return joined.join(sku, F.col("sku_id") == F.col("_sku"), "left").select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "split_total_amount", "province_id",
        F.col("_o_create_time").alias("create_time"), "create_ts", "spu_id", "tm_id", "category3_id")


def payment_wide(pays: DataFrame, wide: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Payments joined to the lines (``sold_lines`` or ``order_wide``) of orders created between
    ``within`` before the payment and the payment itself (bounds included). The payment's
    ``user_id`` and ``total_amount`` take precedence. Keeps ``pay_ts``."""
    p = pays.select(F.col("id").alias("payment_id"), F.col("order_id").alias("_poid"),
                    F.col("user_id").alias("_pay_user"), F.col("total_amount").alias("_pay_total"),
                    "payment_type", F.col("create_time").alias("payment_create_time"), "pay_ts")
    span = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((F.col("_poid") == F.col("order_id"))
            & (F.col("create_ts") >= F.col("pay_ts") - span)
            & (F.col("create_ts") <= F.col("pay_ts")))
    j = p.join(wide, cond, "inner")
    return j.select("payment_id", "detail_id", "order_id", F.col("_pay_user").alias("user_id"),
                    F.col("_pay_total").alias("total_amount"), "payment_type",
                    "payment_create_time", F.col("create_time").alias("order_create_time"),
                    "sku_id", "split_total_amount", "province_id", "spu_id", "tm_id",
                    "category3_id", "pay_ts")


def earliest_orders(orders: DataFrame, user_status: DataFrame) -> DataFrame:
    """The earliest order by (create_ts, id) of each user without a status row. A grouped
    ``min``, so partial aggregation keeps a hot buyer cheap."""
    known = user_status.select(F.col("user_id").alias("_known")).distinct()
    return (orders.where(F.col("user_id").isNotNull())
            .join(known, F.col("user_id") == F.col("_known"), "left_anti")
            .groupBy("user_id").agg(F.min(F.struct("create_ts", "id")).alias("_f"))
            .select("user_id", "_f.create_ts", "_f.id"))


def flag_first_orders(orders: DataFrame, earliest: DataFrame) -> DataFrame:
    """Orders with ``is_first_order``, true for those in ``earliest``."""
    return (orders.join(earliest.select(F.col("id").alias("_first_id")), F.col("id") == F.col("_first_id"), "left")
            .select("id", "user_id", "create_ts",
                    F.col("_first_id").isNotNull().alias("is_first_order")))


def first_orders(orders: DataFrame, user_status: DataFrame) -> DataFrame:
    """Flag each unknown user's earliest order. Known users (any status row) and null users
    are never first."""
    return flag_first_orders(orders, earliest_orders(orders, user_status))


def sliding_window_order_join(orders: DataFrame, lines: DataFrame, batch_seconds: int = 10,
                              max_batch_gap: int = 5) -> DataFrame:
    """Pairs of an order and its line whose arrival batches (``floor(epoch /
    batch)``) differ by at most ``max_batch_gap``: they share a 60-second window
    sliding every 10 seconds. Each pair once."""
    o = orders.select(F.col("id").alias("order_id_"), F.col("arrival").alias("order_arrival"))
    ln = lines.select(F.col("id").alias("detail_id"), "order_id", F.col("arrival").alias("line_arrival"))
    ob = F.floor(F.unix_seconds("order_arrival") / batch_seconds)
    lb = F.floor(F.unix_seconds("line_arrival") / batch_seconds)
    cond = (F.col("order_id") == F.col("order_id_")) & (F.abs(ob - lb) <= max_batch_gap)
    return ln.join(o, cond, "inner").select("order_id", "detail_id", "order_arrival", "line_arrival")


def buffered_order_join(orders: DataFrame, lines: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Orders and lines whose arrivals differ by at most ``ttl`` seconds, in either
    order. Only matches are output."""
    o = orders.select(F.col("id").alias("order_id_"), F.col("arrival").alias("order_arrival"))
    ln = lines.select(F.col("id").alias("detail_id"), "order_id", "sku_id", "order_price", "sku_num",
                      F.col("arrival").alias("line_arrival"))
    gap = F.abs(F.unix_micros("order_arrival") - F.unix_micros("line_arrival"))
    cond = (F.col("order_id") == F.col("order_id_")) & (gap <= F.lit(ttl_seconds * 1_000_000))
    return ln.join(o, cond, "inner").drop("order_id_")


LINE_ARRIVAL = ["kafka_partition", "kafka_offset", "order_id", "detail_id", "arrival"]


def line_arrivals(changes: DataFrame) -> DataFrame:
    """Every arrival of an order line's insert, repeats included; ``arrival`` is ``kafka_ts``.
    Rows without a readable order or line id are left out."""
    lines = changes.where((F.col("table") == "order_detail") & (F.col("op") == "insert"))
    return lines.select("kafka_partition", "kafka_offset", to_id(F.col("data")["order_id"]).alias("order_id"),
                        to_id(F.col("data")["id"]).alias("detail_id"), F.col("kafka_ts").alias("arrival")).dropna()


def first_of_each_burst(rows: DataFrame, quiet_seconds: int = 180) -> DataFrame:
    """The first arrival of each line in each burst of its order.

    A burst ends when an order's next row comes ``quiet_seconds`` or more after the one before.
    ``last_arrival`` is that of any row in the burst, and ``is_last`` marks the order's last
    burst. Other columns are those of the first arrival. Rows are ordered by arrival, then
    partition and offset. An order with very many rows is spread over its hours.
    """
    hour, gap = time_bucket("arrival", 3600), F.lit(quiet_seconds * 1_000_000)
    rows = rows.withColumn("at", F.struct("arrival", "kafka_partition", "kafka_offset"))
    rows = with_neighbour(rows, ["order_id"], "at", hour, "arrival", "previous")
    quiet = F.unix_micros("arrival") - F.unix_micros("previous") >= gap
    rows = rows.withColumn("start", F.when(F.col("previous").isNull() | quiet, F.col("at")))
    bursts = running_totals(rows, ["order_id"], "at", hour, maxes=["start"]).withColumnRenamed("run_max_start", "burst")
    ends = bursts.groupBy("order_id", "burst").agg(F.max("arrival").alias("last_arrival"))
    latest = bursts.groupBy("order_id").agg(F.max("burst").alias("latest"))
    kept = [c for c in rows.columns if c not in ("at", "previous", "start", "order_id", "detail_id")]
    first = bursts.groupBy("order_id", "burst", "detail_id").agg(
        F.min_by(F.struct(*kept), "at").alias("first")).select("order_id", "burst", "detail_id", "first.*")
    return (first.join(ends, ["order_id", "burst"]).join(latest, "order_id")
            .withColumn("is_last", F.col("burst") == F.col("latest")).drop("burst", "latest"))


def with_current_user(pays: DataFrame, users: DataFrame) -> DataFrame:
    """Payments with their user's row in ``users``; a payment without one is kept."""
    users = users.select(F.col("id").alias("_uid"), "login_name", "user_level", "gender", "birthday")
    return (pays.join(users, F.col("user_id") == F.col("_uid"), "left")
            .select(F.col("id").alias("payment_id"), "order_id", "user_id", "total_amount",
                    F.col("create_time").alias("payment_create_time"), "login_name", "user_level",
                    "gender", "birthday"))


def order_and_line_arrivals(changes: DataFrame) -> DataFrame:
    """Inserted orders and lines, one per id, as rows (``order_id``, ``kind``, ``id``, ``arrival``)."""
    orders = inserted_rows(changes, "order_info", {}).select(
        F.col("id").alias("order_id"), F.lit("order").alias("kind"), "id", "arrival")
    lines = inserted_rows(changes, "order_detail", {"order_id": to_id}).select(
        "order_id", F.lit("line").alias("kind"), "id", "arrival")
    return orders.unionByName(lines.where(F.col("order_id").isNotNull()))


def match_arrivals(rows: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Pairs as in ``buffered_order_join``, from rows of both kinds, of which at least one
    ``is_new``."""
    orders = rows.where(F.col("kind") == "order").select(
        "order_id", F.col("arrival").alias("order_arrival"), F.col("is_new").alias("_new_order"))
    lines = rows.where(F.col("kind") == "line").select(
        "order_id", F.col("id").alias("detail_id"), F.col("arrival").alias("line_arrival"), "is_new")
    gap = F.abs(F.unix_micros("order_arrival") - F.unix_micros("line_arrival"))
    return (lines.join(orders, "order_id").where((gap <= ttl_seconds * 1_000_000) & (F.col("is_new") | F.col("_new_order")))
            .select("order_id", "detail_id", "order_arrival", "line_arrival"))


def _half_up_div(num: str, den: str) -> Column:
    """Integer ``num / den`` rounded half away from zero, on DECIMAL(38,0) values."""
    return F.expr(f"sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) div (2 * abs({den})))")


def allocate_payment(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each order's ``total_amount`` over its lines in proportion to
    ``order_price * sku_num``, rounded half-up to cents. The line at which the
    running line sum first equals ``original_total_amount`` takes the remainder,
    so complete orders add up exactly. A zero or null original total puts the whole
    amount on the first line. Lines go in ascending ``detail_id``.

    The per-order window is bounded by the lines of one order. Cents are computed in
    integer arithmetic, so no intermediate rounding can move a half cent.
    """
    o = orders.select(F.col("id").alias("_oid"), "original_total_amount", "total_amount")
    j = pairs.join(o, F.col("order_id") == F.col("_oid"), "inner").drop("_oid")
    j = j.withColumn("line_amount", (F.col("order_price") * F.col("sku_num")).cast("decimal(18,2)"))
    w = Window.partitionBy("order_id").orderBy("detail_id")
    running = F.sum("line_amount").over(w.rowsBetween(Window.unboundedPreceding, 0))
    j = j.withColumn("_running", running)
    j = j.withColumn("_hit", F.min(F.when(F.col("_running") == F.col("original_total_amount"),
                                          F.col("detail_id"))).over(Window.partitionBy("order_id")))
    cents = {"_lc": "line_amount", "_tc": "total_amount", "_oc": "original_total_amount"}
    for alias, c in cents.items():
        j = j.withColumn(alias, (F.col(c) * 100).cast("decimal(38,0)"))
    j = j.withColumn("_num", (F.col("_lc") * F.col("_tc")).cast("decimal(38,0)"))
    share = F.when(F.col("_oc") != 0, (_half_up_div("_num", "_oc").cast("decimal(38,0)")
                                        / F.lit(100)).cast("decimal(18,2)"))
    j = j.withColumn("_share", share)
    earlier = F.coalesce(F.sum("_share").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0).cast("decimal(18,2)"))
    first_line = F.row_number().over(w) == 1
    zero_orig = F.col("original_total_amount").isNull() | (F.col("original_total_amount") == 0)
    final = (F.when(zero_orig, F.when(first_line, F.col("total_amount"))
                    .otherwise(F.lit(0).cast("decimal(18,2)")))
             .when(F.col("detail_id") == F.col("_hit"), F.col("total_amount") - earlier)
             .otherwise(F.col("_share")))
    return j.select("detail_id", "order_id", "sku_id", "line_amount", "original_total_amount",
                    "total_amount", final.cast("decimal(18,2)").alias("final_detail_amount"),
                    "order_arrival", "line_arrival")


def order_differences(orders: DataFrame, lines: DataFrame, pays: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders whose lines, payments or refunds don't add up with the order's totals, and ids that
    only those carry. Each feed is summed by order in one aggregate."""
    amount = {"line_amount": (lines, F.col("order_price") * F.col("sku_num")),
              "paid_amount": (pays, F.col("total_amount")), "refund_amount": (refunds, F.col("refund_amount"))}
    feeds = [rows.select("order_id", value.cast("decimal(18,2)").alias(name), F.lit(name).alias("kind"))
             for name, (rows, value) in amount.items()]
    feeds.append(orders.select(F.col("id").alias("order_id"), "original_total_amount", "total_amount",
                               F.lit("order").alias("kind")))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)
    sums = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("original_total_amount").alias("original_total_amount"), F.max("total_amount").alias("total_amount"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(18,2)").alias(name) for name in amount),
        (F.count_if(F.col("kind") == "order") == 0).alias("order_missing"),
        (F.count_if(F.col("kind") == "paid_amount") > 0).alias("is_paid"))
    flagged = sums.select(
        "order_id", "original_total_amount", "line_amount", "total_amount", "paid_amount", "refund_amount",
        "order_missing", (~F.col("line_amount").eqNullSafe(F.col("original_total_amount"))).alias("lines_differ"),
        (F.col("is_paid") & ~F.col("paid_amount").eqNullSafe(F.col("total_amount"))).alias("payment_differs"),
        (F.col("refund_amount") > F.col("paid_amount")).alias("refund_exceeds"))
    return flagged.where("order_missing or lines_differ or payment_differs or refund_exceeds")


def orders_soon_after_signup(orders: DataFrame, registrations: DataFrame,
                             within_seconds: int = 300) -> DataFrame:
    """Orders placed within ``within`` after the user registered, both ends included."""
    r = registrations.select(F.col("id").alias("_uid"), "registered_at")
    span = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    cond = ((F.col("user_id") == F.col("_uid")) & (F.col("create_ts") >= F.col("registered_at"))
            & (F.col("create_ts") <= F.col("registered_at") + span))
    return (orders.join(r, cond, "inner")
            .select("user_id", F.col("id").alias("order_id"), "registered_at",
                    F.col("create_ts").alias("order_ts"), "total_amount"))


def registrations(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Registration time per user: the snapshot's ``create_time``, else that of the
    user's first insert change."""
    snap = users.select("id", "create_time", F.lit(0).alias("_pri"))
    ins = first_insert_per_id(changes, "user_info").select(
        "id", F.col("data")["create_time"].alias("create_time"), F.lit(1).alias("_pri"))
    both = snap.unionByName(ins)
    pick = F.min_by("create_time", "_pri")
    return (both.groupBy("id").agg(pick.alias("create_time"))
            .select("id", parse_time("create_time").alias("registered_at")))


def sku_price_as_of(lines: DataFrame, skus: DataFrame, changes: DataFrame) -> DataFrame:
    """Each line with the SKU price in force at its time (as-of join).

    Versions are the snapshot price (in force from the beginning, ``version_ts``
    null) and each ``sku_info`` update (from its ``ts``). Each version gets its
    validity interval from a window over the versions of one SKU (a small table),
    and lines join the one interval that holds their time: one output row per line,
    never a pair per version. Lines whose SKU has no version are dropped.
    """
    from martflow.operators.changes import table_changes

    snap = skus.select(F.col("id").alias("v_sku"), money("price").alias("price"),
                       F.lit(None).cast("timestamp").alias("version_ts"),
                       F.lit(None).cast("bigint").alias("_xid"), F.lit(None).cast("bigint").alias("_off"))
    upd = (table_changes(changes, "sku_info").where(F.col("op") == "update")
           .select(F.col("id").alias("v_sku"), money(F.col("data")["price"]).alias("price"),
                   F.col("ts").alias("version_ts"), F.col("xid").alias("_xid"),
                   F.col("kafka_offset").alias("_off")))
    versions = snap.unionByName(upd)
    vw = Window.partitionBy("v_sku").orderBy(F.col("version_ts").asc_nulls_first(), "_xid", "_off")
    versions = versions.withColumn("_until", F.lead("version_ts").over(vw))
    ln = lines.select(F.col("id").alias("detail_id"), "sku_id", F.col("line_ts"), "order_price")
    starts = F.col("version_ts").isNull() | (F.col("version_ts") <= F.col("line_ts"))
    ends = F.col("_until").isNull() | (F.col("line_ts") < F.col("_until"))
    j = ln.join(versions, (F.col("sku_id") == F.col("v_sku")) & starts & ends, "inner")
    return j.select("detail_id", "sku_id", "line_ts", "order_price",
                    F.col("price").alias("price_at_time"), "version_ts")
