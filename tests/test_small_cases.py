"""Boundary cases and business decisions, on small tables built by each test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators import applog, changes, commerce, reports, txns

T0 = dt.datetime(2026, 3, 2, 9, 59, 50)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_order_line_join_bounds(spark):
    orders = spark.createDataFrame(
        [(1, 7, 3, Decimal("10.00"), Decimal("10.00"), "2026-03-02 09:59:50", ts(0), "2026-03-02", "09", ts(0))],
        "id long, user_id long, province_id long, total_amount decimal(18,2), "
        "original_total_amount decimal(18,2), create_time string, create_ts timestamp, "
        "create_date string, create_hour string, arrival timestamp")
    lines = spark.createDataFrame([(10 + i, 1, ts(s)) for i, s in enumerate([-6, -5, 0, 5, 6])],
                                  "id long, order_id long, line_ts timestamp")
    got = sorted(r.id for r in commerce.join_order_lines(orders, lines).collect())
    assert got == [11, 12, 13]


def test_payment_join_bounds(spark):
    wide = spark.createDataFrame(
        [(1, 5, "2026-03-02 09:59:50", ts(0), 9, Decimal("1.00"), 3, 4, 5, 6)],
        "order_id long, detail_id long, create_time string, create_ts timestamp, sku_id long, "
        "split_total_amount decimal(18,2), province_id long, spu_id long, tm_id long, category3_id long")
    pays = spark.createDataFrame(
        [(100 + i, 1, 7, Decimal("1.00"), "1101", "x", ts(s)) for i, s in enumerate([-1, 0, 1800, 1801])],
        "id long, order_id long, user_id long, total_amount decimal(18,2), payment_type string, "
        "create_time string, pay_ts timestamp")
    got = sorted(r.payment_id for r in commerce.payment_wide(pays, wide).collect())
    assert got == [101, 102]


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset long, mid string, ts timestamp, is_new string, "
              "kind string, last_page_id string, page_id string, uid string, ar string, ch string, "
              "vc string")


def test_fix_new_flag_keeps_only_first_flagged_day(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12)
    ev = _events(spark, [(0, 1, "m", day(2), "0", "page", "x", "p", None, "a", "c", "v"),
                         (0, 2, "m", day(3), "1", "page", "x", "p", None, "a", "c", "v"),
                         (0, 3, "m", day(3), "1", "page", "x", "p", None, "a", "c", "v"),
                         (0, 4, "m", day(4), "1", "page", "x", "p", None, "a", "c", "v")])
    got = [r.is_new for r in applog.fix_new_flag(ev).orderBy("kafka_offset").collect()]
    assert got == ["0", "1", "1", "0"]


def test_unique_visit_and_active_device_pick_different_rows(spark):
    ev = _events(spark, [(0, 1, "m", ts(0), "0", "page", "home", "p1", None, "a", "c", "v"),
                         (0, 2, "m", ts(5), "0", "page", None, "p2", None, "a", "c", "v"),
                         (0, 3, "m", ts(9), "0", "page", "", "p3", None, "a", "c", "v")])
    assert [r.page_id for r in applog.daily_unique_visits(ev).collect()] == ["p2"]
    assert [r.ts for r in applog.daily_active_devices(ev).collect()] == [ts(0)]


def test_bounce_timeouts_including_bucket_edges(spark):
    rows = []
    off = iter(range(1000))

    def page(mid, seconds, last):
        rows.append((0, next(off), mid, ts(seconds), "0", "page", last, "p", None, "a", "c", "v"))

    page("a", 0, None)
    page("a", 9.999, "p")
    page("b", 0, None)
    page("b", 10, "p")
    page("c", 0, None)
    page("d", 0, None)
    page("d", 3, None)
    # T0 + 10 s is 10:00:00, a bucket edge: the next page lies in the next bucket.
    page("e", 5, None)
    page("e", 12, "p")
    page("f", 9, None)
    page("f", 19, "p")
    ev = _events(spark, rows)
    got = sorted((r.mid, r.ts) for r in applog.bounce_entries(ev, 10, 600).collect())
    assert got == [("b", ts(0)), ("c", ts(0)), ("d", ts(3)), ("f", ts(9))]


def test_first_order_is_earliest_even_if_listed_last(spark):
    orders = spark.createDataFrame([(2, 5, ts(100)), (1, 5, ts(50)), (3, 6, ts(1)), (4, None, ts(0))],
                                   "id long, user_id long, create_ts timestamp")
    status = spark.createDataFrame([(6, True)], "user_id long, is_consumed boolean")
    got = {r.id: r.is_first_order for r in commerce.first_orders(orders, status).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_allocation_shares_add_up(spark):
    orders = spark.createDataFrame([(1, Decimal("30.00"), Decimal("20.00")),
                                    (2, Decimal("0.00"), Decimal("5.00"))],
                                   "id long, original_total_amount decimal(18,2), total_amount decimal(18,2)")
    pairs = spark.createDataFrame(
        [(11, 1, 7, Decimal("10.00"), 1, ts(0), ts(0)), (12, 1, 7, Decimal("10.00"), 1, ts(0), ts(0)),
         (13, 1, 7, Decimal("10.00"), 1, ts(0), ts(0)), (21, 2, 7, Decimal("1.00"), 1, ts(0), ts(0)),
         (22, 2, 7, Decimal("1.00"), 1, ts(0), ts(0))],
        "detail_id long, order_id long, sku_id long, order_price decimal(18,2), sku_num long, "
        "order_arrival timestamp, line_arrival timestamp")
    got = {r.detail_id: r.final_detail_amount for r in commerce.allocate_payment(pairs, orders).collect()}
    assert got == {11: Decimal("6.67"), 12: Decimal("6.67"), 13: Decimal("6.66"),
                   21: Decimal("5.00"), 22: Decimal("0.00")}


def _txns(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, account_id long, amount double, "
                                       "transaction_time timestamp, channel string")


def test_fraud_alerts_strict_bounds_and_bucket_edge(spark):
    rows = [(1, 1, 0.99, ts(0), None), (2, 1, 500.01, ts(30), None),
            (3, 2, 1.00, ts(0), None), (4, 2, 600.0, ts(1), None),
            (5, 3, 0.50, ts(0), None), (6, 3, 500.0, ts(1), None),
            (7, 4, 0.50, ts(0), None), (8, 4, 20.0, ts(1), None), (9, 4, 600.0, ts(2), None),
            (10, 5, 0.50, ts(0), None), (11, 5, 600.0, ts(61), None),
            (12, 1, 0.10, ts(40), None), (12, 1, 0.10, ts(40), None)]
    got = sorted((r.txn_id, r.small_txn_id) for r in txns.fraud_alerts(_txns(spark, rows)).collect())
    assert got == [(2, 1)]
    # The small charge is 5 s before a bucket edge (10:00:00), the large one 5 s after it.
    edge = [(1, 9, 0.5, ts(5), None), (2, 9, 900.0, ts(15), None)]
    got = [r.txn_id for r in txns.fraud_alerts(_txns(spark, edge), bucket_seconds=600).collect()]
    assert got == [2]


def test_count_window_average_drops_trailing_charge(spark):
    rows = [(i, 1, float(a), ts(i), None) for i, a in enumerate([3, 5, 7, 4, 2], start=1)]
    got = [(r.pair_no, r.avg_amount, r.last_txn_id)
           for r in txns.count_window_average(_txns(spark, rows)).orderBy("pair_no").collect()]
    assert got == [(1, 4, 2), (2, 5, 4)]


def test_prune_payload_matches_whole_names(spark):
    df = spark.createDataFrame([({"id": "1", "user_id": "2", "name": "n"}, "user_id, name"),
                                ({"id": "1"}, ""), ({"id": "1"}, None)],
                               "data map<string,string>, cols string")
    got = [r.p for r in df.select(changes.prune_payload(F.col("data"), F.col("cols")).alias("p")).collect()]
    assert got == [{"user_id": "2", "name": "n"}, {"id": "1"}, {"id": "1"}]


def test_empty_rule_table_is_an_error(spark):
    import pytest

    rules = spark.createDataFrame([], "source_table string, operate_type string, sink_type string, "
                                      "sink_table string, sink_columns string, sink_pk string")
    ch = spark.createDataFrame([], "table string, op string")
    with pytest.raises(ValueError):
        changes.route_by_rules(ch, rules)


def test_visitor_ratios_round_half_up(spark):
    by_flag = spark.createDataFrame([("1", 2, 10, 3, 1, 10000), ("0", 0, 4, 0, 0, 0)],
                                    "is_new string, uv_ct long, pv_ct long, sv_ct long, uj_ct long, dur_sum long")
    got = {r.is_new: (r.bounce_rate, r.depth, r.avg_session_sec)
           for r in reports.visitor_ratios(by_flag).collect()}
    assert got == {"1": (Decimal("33.33"), Decimal("3.33"), Decimal("3.3")),
                   "0": (Decimal("0.00"), Decimal("0.00"), Decimal("0.0"))}
    comp = {r.metric: (r.new_value, r.old_value) for r in reports.visitor_comparison(by_flag).collect()}
    assert comp["uv"] == (Decimal("2.00"), Decimal("0.00"))
    assert comp["bounce_rate"] == (Decimal("33.33"), Decimal("0.00"))
    assert len(comp) == 5


def test_top_keywords_rank_by_raw_count(spark):
    ks = spark.createDataFrame([("2026-03-05 10:00:00", "a", "SEARCH", 2),
                                ("2026-03-05 10:00:10", "b", "CLICK", 5)],
                               "stt string, keyword string, source string, ct long")
    got = [(r.keyword, r.ct, r.score, r.rank) for r in reports.top_keywords(ks, "2026-03-05").collect()]
    assert got == [("b", 5, 5, 1), ("a", 2, 20, 2)]


def test_retraction_sum_and_changelog(spark):
    log = spark.createDataFrame([("+I", "Alice", 12), ("+I", "Bob", 5), ("-U", "Alice", 12),
                                 ("+U", "Alice", 100)], "row_kind string, name string, score long")
    got = {r.name: r.score for r in changes.aggregate_retractions(log, ["name"], "score").collect()}
    assert got == {"Alice": 100, "Bob": 5}
    pays = spark.createDataFrame([("alice", 1, Decimal("12")), ("bob", 2, Decimal("10")),
                                  ("alice", 3, Decimal("100"))], "name string, t long, v decimal(18,2)")
    out = changes.running_changelog(pays, ["name"], ["t"], "v", F.lit(0))
    got = sorted((r.name, r.seq, r.row_kind, r.total) for r in out.collect())
    assert got == [("alice", 1, "+I", Decimal("12.00")), ("alice", 2, "-U", Decimal("12.00")),
                   ("alice", 3, "+U", Decimal("112.00")), ("bob", 1, "+I", Decimal("10.00"))]


def test_last_write_per_column_keeps_explicit_nulls(spark):
    snap = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, level string")
    ch = spark.createDataFrame(
        [(1, "update", {"id": "1", "name": "a2"}, ts(1), 5, 10),
         (1, "update", {"id": "1", "level": None}, ts(2), 6, 11),
         (2, "delete", {"id": "2", "name": "b"}, ts(3), 7, 12),
         (3, "insert", {"id": "3", "name": "c"}, ts(4), 8, 13)],
        "id long, op string, data map<string,string>, ts timestamp, xid long, kafka_offset long")
    out = changes.apply_changes(snap, ch, {"name": lambda c: c, "level": lambda c: c})
    got = {r.id: (r.name, r.level, r.deleted) for r in out.collect()}
    assert got == {1: ("a2", None, False), 2: ("b", "y", True), 3: ("c", None, False)}


def test_sku_price_as_of_applies_change_at_exact_time(spark):
    skus = spark.createDataFrame([(1, Decimal("5.00"))], "id long, price decimal(10,2)")
    ch = spark.createDataFrame(
        [("sku_info", "update", {"id": "1", "price": "7.50"}, ts(10), 1, 1)],
        "table string, op string, data map<string,string>, ts timestamp, xid long, kafka_offset long")
    lines = spark.createDataFrame([(1, 1, ts(9), Decimal("5.00")), (2, 1, ts(10), Decimal("7.50")),
                                   (3, 2, ts(10), Decimal("1.00"))],
                                  "id long, sku_id long, line_ts timestamp, order_price decimal(18,2)")
    got = {r.detail_id: (r.price_at_time, r.version_ts)
           for r in commerce.sku_price_as_of(lines, skus, ch).collect()}
    assert got == {1: (Decimal("5.00"), None), 2: (Decimal("7.50"), ts(10))}
