"""Streaming forms equal their batch forms, including after a restart.

The app log of sf0.001 is replayed as four files in arrival order. The first query
run sees half of them; a restart from the same checkpoint sees the rest.
"""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow.operators import applog, commerce, rollups
from martflow.plans import accounts, orders, traffic
from martflow.plans.inputs import Layers
from martflow.sources import sinks, tables, versions
from martflow.streaming import jobs, refresh, sources


@pytest.fixture(scope="module")
def replay(data_root):
    src = os.path.join(data_root, "sf0.001")
    t = pq.read_table(tables.table_path(src, "log_lines")).sort_by([("kafka_ts", "ascending")])
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    n = t.num_rows
    parts = [t.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    return root, src, parts


def _land(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, p in parts:
        pq.write_table(p, os.path.join(folder, f"part-{i:03d}.parquet"))


def _run_twice(spark, root, parts, make_query):
    """Runs a query over the first half of the files, then restarts it from its
    checkpoint after the rest have landed."""
    inbox = os.path.join(root, "inbox")
    indexed = list(enumerate(parts))
    _land(inbox, indexed[:2])
    make_query(sources.message_files_stream(spark, inbox, sources.LOG_LINE_SCHEMA, 1)).awaitTermination()
    _land(inbox, indexed[2:])
    make_query(sources.message_files_stream(spark, inbox, sources.LOG_LINE_SCHEMA, 1)).awaitTermination()


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_traffic_tables_equal_batch_after_restart(spark, replay):
    """Default settings; the files arrive out of order, so many lines are days late."""
    root, src, parts = replay
    work = tempfile.mkdtemp(prefix="traffic-", dir=root)
    words = tables.read_table(spark, src, "keyword_dict")
    _run_twice(spark, work, [parts[1], parts[0], parts[3], parts[2]],
               lambda s: refresh.refresh_traffic(s, words, f"{work}/out", f"{work}/ck"))
    for name, job in {"start_log": traffic.split_start_log, "page_log": traffic.split_page_log,
                      "display_log": traffic.split_display_log, "unique_visits": traffic.daily_unique_visits,
                      "bounces": traffic.bounce_entries, "active_devices": traffic.daily_active_devices,
                      "hourly_pv_uv": traffic.hourly_pv_uv, "visitor_stats": traffic.visitor_stats,
                      "keyword_stats": traffic.keyword_stats}.items():
        want = job(spark, src)
        got = versions.current(spark, f"{work}/out/{name}", "day")
        assert _rows(got, want.columns) == _rows(want, want.columns), name
    L = Layers(spark, src)
    want = rollups.product_traffic(applog.product_impressions(applog.split_display_log(L.events)),
                                   applog.product_clicks(L.events))
    got = versions.current(spark, f"{work}/out/product_traffic", "day")
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_archive_survives_restart(spark, replay):
    root, src, parts = replay
    work = tempfile.mkdtemp(prefix="archive-", dir=root)
    _run_twice(spark, work, parts, lambda s: jobs.archive_logs(s, f"{work}/out", f"{work}/ck"))
    got = spark.read.text(f"{work}/out").select(F.col("dt").cast("string"), "value")
    want = traffic.archive_raw_logs(spark, src).where(F.col("line").isNotNull())
    assert _rows(got, ["dt", "value"]) == _rows(want, ["dt", "line"])


def _land_changes(spark, src, inbox, late):
    """Lands the change messages with odd offsets (``late``) or those with even ones."""
    half = F.col("kafka_offset") % 2 == int(late)
    (spark.read.parquet(tables.table_path(src, "db_messages")).where(half)
     .coalesce(1).write.mode("append").parquet(inbox))


def test_order_tables_equal_batch_after_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    L = Layers(spark, src)
    for late in (True, False):
        _land_changes(spark, src, f"{work}/inbox", late)
        messages = sources.message_files_stream(spark, f"{work}/inbox", sources.DB_MESSAGE_SCHEMA, 1)
        refresh.refresh_orders(messages, L.current_users, L.provinces, L.flat_sku, L.as_of,
                               f"{work}/out", f"{work}/ck").awaitTermination()
    for name, job in {"order_wide": orders.order_wide, "payment_wide": orders.payment_wide,
                      "province_stats": orders.province_stats,
                      "allocated_payments": orders.allocate_payment}.items():
        want = job(spark, src)
        got = versions.current(spark, f"{work}/out/{name}", "day")
        assert _rows(got, want.columns) == _rows(want, want.columns), name
    want = orders.brand_revenue(spark, src)
    got = rollups.whole_batches(versions.current(spark, f"{work}/out/brand_revenue", "day"))
    assert want.count() > 0 and _rows(got, want.columns) == _rows(want, want.columns)
    seen = rollups.product_traffic(applog.product_impressions(applog.split_display_log(L.events)),
                                   applog.product_clicks(L.events))
    sales = versions.current(spark, f"{work}/out/product_sales", "day").drop("day")
    got = rollups.product_stats(seen, sales, L.flat_sku)
    want = orders.product_stats(spark, src)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_edited_rules_apply_to_later_batches(spark, tmp_path):
    # The messages and rules are made up for the test.
    def land(n, ts, price):
        text = f'{{"table":"sku_info","type":"update","ts":{ts},"data":{{"id":1,"price":{price}}}}}'
        spark.createDataFrame([("t", 0, n, dt.datetime(2026, 3, 2), text)],
                              sources.DB_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run(rules_path, sink_type):
        spark.createDataFrame([("sku_info", "update", sink_type, "dim_sku", "", "id", None)],
                              "source_table string, operate_type string, sink_type string, sink_table string,"
                              " sink_columns string, sink_pk string, sink_extend string").write.parquet(rules_path)
        s = sources.message_files_stream(spark, f"{tmp_path}/in", sources.DB_MESSAGE_SCHEMA, 1)
        jobs.route_changes(s, rules_path, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()

    land(0, 200, "2.50")
    land(1, 100, "9.99")  # older than the row it follows
    run(f"{tmp_path}/rules1", "hbase")
    rows = jobs.routed_dimensions(spark, f"{tmp_path}/out").collect()
    assert [r.data for r in rows] == [{"id": "1", "price": "2.50"}]
    land(2, 300, "3.10")
    run(f"{tmp_path}/rules2", "kafka")
    rows = versions.current(spark, f"{tmp_path}/out/facts", "batch").collect()
    assert [(r.sink_table, r.data["price"]) for r in rows] == [("dim_sku", "3.10")]


def test_upsert_rewrites_only_touched_buckets_and_replays(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, v string, at int"
    versions.upsert(spark.createDataFrame([(i, "a", 1) for i in range(50)], schema), path, ["k"], ["at"], 0, 8)
    for _ in range(2):  # the second run repeats the version
        versions.upsert(spark.createDataFrame([(7, "b", 2), (8, "old", 0)], schema), path, ["k"], ["at"], 1, 8)
    rows = versions.current(spark, path, "bucket").collect()
    assert sorted((r.k, r.v) for r in rows) == [(i, "b" if i == 7 else "a") for i in range(50)]
    written = sorted(len(list(attempt.glob("bucket=*"))) for attempt in (tmp_path / "t" / "data").iterdir())
    assert written[0] == written[1] <= 2 and written[2] == 8


def test_batch_once_writer_replays_without_duplicates(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = str(tmp_path / "once")
    sinks.write_batch_once(df, 7, path)
    sinks.write_batch_once(df, 7, path)
    sinks.write_batch_once(df.limit(1), 8, path)
    assert spark.read.parquet(path).count() == 3


def test_account_tables_count_late_payments(spark, data_root, tmp_path):
    """The later half of the payments arrives first."""
    src = os.path.join(data_root, "sf0.01")
    t = pq.read_table(tables.table_path(src, "account_txns")).sort_by([("transaction_time", "ascending")])
    schema = spark.read.parquet(tables.table_path(src, "account_txns")).schema
    n = t.num_rows // 2
    for i, part in enumerate([t.slice(n), t.slice(0, n)]):
        _land(tmp_path / "in", [(i, part)])
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        refresh.refresh_accounts(stream, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    for name, job in {"fraud_alerts": accounts.fraud_alerts, "spend_report": accounts.spend_report}.items():
        want = job(spark, src).withColumn("amount", F.round("amount", 2))
        got = versions.current(spark, f"{tmp_path}/out/{name}", "day").withColumn("amount", F.round("amount", 2))
        assert want.count() > 0 and _rows(got, want.columns) == _rows(want, want.columns), name


def test_first_orders_count_late_orders(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01")
    status = tables.read_table(spark, src, "user_status")
    for late in (True, False):
        _land_changes(spark, src, f"{tmp_path}/in", late)
        messages = sources.message_files_stream(spark, f"{tmp_path}/in", sources.DB_MESSAGE_SCHEMA, 1)
        refresh.keep_first_orders(messages, status, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    want = orders.first_orders(spark, src)
    got = commerce.flag_first_orders(Layers(spark, src).orders, versions.current(spark, f"{tmp_path}/out", "bucket"))
    assert _rows(got, want.columns) == _rows(want, want.columns)
