"""Continuous jobs over messages that arrive in several runs. All messages are made up."""

import datetime as dt
import json

import pytest
from martflow.operators import changes, commerce
from martflow.sources import versions
from martflow.streaming import jobs, refresh, sources

START = dt.datetime(2026, 3, 2, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Lands messages (seconds after the start, table, type, data, more fields) as one file, then
    runs a job until it has read all files."""
    offsets = iter(range(1000))

    def land_and_run(rows, job):
        out = []
        for seconds, table, kind, data, *more in rows:
            text = json.dumps({"database": "shop", "table": table, "type": kind, "ts": 1772452800 + seconds,
                               "xid": 1, "data": data, **(more[0] if more else {})})
            out.append(("t", 0, next(offsets), START + dt.timedelta(seconds=seconds), text))
        (spark.createDataFrame(out, sources.DB_MESSAGE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/in"))
        job(sources.message_files_stream(spark, f"{tmp_path}/in", sources.DB_MESSAGE_SCHEMA, 1)).awaitTermination()
    return land_and_run


def test_dimensions_keep_columns_that_a_change_lacks(spark, run, tmp_path):
    rules = spark.createDataFrame(
        [("sku_info", "insert", "hbase", "dim_sku", "id,sku_name,price", "id"),
         ("sku_info", "update", "hbase", "dim_sku", "id,price", None)],
        "source_table string, operate_type string, sink_type string, sink_table string, "
        "sink_columns string, sink_pk string")
    rules.write.parquet(f"{tmp_path}/rules")

    def job(messages):
        return jobs.route_changes(messages, f"{tmp_path}/rules", f"{tmp_path}/out", f"{tmp_path}/ck")
    run([(0, "sku_info", "insert", {"id": 1, "sku_name": "tea", "price": "2.50"}),
         (0, "sku_info", "insert", {"id": 2, "sku_name": "jam", "price": "4.00"})], job)
    run([(20, "sku_info", "update", {"id": 1, "sku_name": "green tea", "price": None})], job)
    run([(10, "sku_info", "update", {"id": 1, "price": "9.99"})], job)  # older than the change before
    got = {r.pk: r.data for r in jobs.routed_dimensions(spark, f"{tmp_path}/out").collect()}
    assert got == {"1": {"id": "1", "sku_name": "tea", "price": None},
                   "2": {"id": "2", "sku_name": "jam", "price": "4.00"}}
    messages = spark.read.parquet(f"{tmp_path}/in")
    want = changes.routed_dimensions(changes.normalize_changes(messages), rules)
    assert got == {r.pk: r.data for r in want.collect()}


def test_a_repeated_message_lands_once(spark, run, tmp_path):
    def job(messages):
        return jobs.land_changes_hourly(messages, f"{tmp_path}/out", f"{tmp_path}/ck")
    first, second = (0, "cart_info", "insert", {"id": 1}), (0, "cart_info", "insert", {"id": 2})
    run([first, first, second], job)
    run([second, (4000, "cart_info", "insert", {"id": 1})], job)
    rows = versions.current(spark, f"{tmp_path}/out", "batch").select("hr", "data").collect()
    assert sorted((int(r.hr), r.data["id"]) for r in rows) == [(12, "1"), (12, "2"), (13, "1")]


def line(seconds, order, detail):
    return seconds, "order_detail", "insert", {"id": detail, "order_id": str(order)}


def test_lines_are_passed_on_again_after_a_quiet_time(spark, run, tmp_path):
    def job(messages):
        return jobs.dedupe_order_lines(messages, f"{tmp_path}/out", f"{tmp_path}/ck")
    run([line(0, 1, 10), line(5, 1, 10), line(6, 2, 20)], job)
    run([line(180, 1, 10), line(186, 2, 20), line(190, 3, 30)], job)  # 175 and 180 seconds later
    run([line(359, 1, 10), line(360, 1, 11), line(700, 1, 10)], job)
    columns = ["order_id", "detail_id", "arrival"]
    got = sorted(map(tuple, versions.current(spark, f"{tmp_path}/out/lines", "batch").select(*columns).collect()))
    assert [(o, d, int((at - START).total_seconds())) for o, d, at in got] == [
        (1, 10, 0), (1, 10, 700), (1, 11, 360), (2, 20, 6), (2, 20, 186), (3, 30, 190)]
    arrivals = commerce.line_arrivals(changes.maxwell_changes(spark.read.parquet(f"{tmp_path}/in")))
    assert got == sorted(map(tuple, commerce.first_of_each_burst(arrivals).select(*columns).collect()))
    kept = versions.current(spark, f"{tmp_path}/out/remembered", "bucket")
    assert kept.where("order_id = 1").count() == 1  # the burst before is forgotten


def test_payments_get_the_user_of_their_batch(spark, run, tmp_path):
    def job(name):
        users = "id long, login_name string, user_level string, gender string, birthday string"
        return lambda messages: jobs.enrich_payments(
            messages, lambda s: s.createDataFrame([(7, name, "1", "F", None)], users), f"{tmp_path}/out", f"{tmp_path}/ck")
    run([(0, "payment_info", "insert", {"id": 1, "user_id": 7, "total_amount": "5"})], job("old"))
    run([(9, "payment_info", "insert", {"id": 2, "user_id": 7}),
         (9, "payment_info", "insert", {"id": 3, "user_id": 8})], job("new"))
    rows = versions.current(spark, f"{tmp_path}/out", "batch").collect()
    assert sorted((r.payment_id, r.login_name) for r in rows) == [(1, "old"), (2, "new"), (3, None)]


def test_business_tables_go_to_their_topics(spark, run, tmp_path):
    run([(0, "order_info", "insert", {"id": 1, "x": None}), (1, "order_info", "update", {"id": 1}),
         (2, "user_info", "update", {"id": 4}), (3, "cart_info", "insert", {"id": 1})],
        lambda messages: jobs.publish_tables(messages, f"{tmp_path}/out", f"{tmp_path}/ck"))
    rows = spark.read.text(f"{tmp_path}/out").collect()
    assert sorted((r.topic, r.value.split('"data":')[1]) for r in rows) == [
        ("ods_order_info", '{"id":"1","x":null}}'), ("ods_user_info", '{"id":"4"}}')]


def test_only_touched_skus_are_written_again(spark, tmp_path):
    def refresh_with(skus, brands, version):
        jobs.refresh_sku_dimension(
            spark.createDataFrame(skus, "id long, spu_id long, price decimal(10,2), sku_name string, tm_id long, category3_id long"),
            spark.createDataFrame([(1, "family")], "id long, spu_name string"),
            spark.createDataFrame(brands, "id long, tm_name string"),
            spark.createDataFrame([(1, "food")], "id long, name string"), f"{tmp_path}/skus", version)
        rows = versions.current(spark, f"{tmp_path}/skus", "bucket").collect()
        return sorted((r.id, r.sku_name, r.tm_name, r.version) for r in rows)
    skus = [(1, 1, None, "tea", 5, None), (2, None, None, "jam", 6, 1), (3, 1, None, "rice", None, 1)]
    refresh_with(skus, [(5, "A"), (6, "B")], 0)
    changed = [skus[0], skus[1], (3, 1, None, "red rice", None, 1)]
    want = [(1, "tea", "A2", 1), (2, "jam", "B", 0), (3, "red rice", None, 1)]
    assert refresh_with(changed, [(5, "A2"), (6, "B")], 1) == want
    assert refresh_with(changed, [(5, "A2"), (6, "B")], 2) == want  # nothing changed


def test_archived_files_count_once_in_their_hour(spark, tmp_path):
    def event(mid, hour, **part):
        return json.dumps({"common": {"mid": mid}, "ts": 1772409600000 + hour * 3_600_000, **part})
    launch, page = event("a", 1, start={}), event("a", 1, page={"page_id": "home", "during_time": 300})
    late = event("b", 1, page={"page_id": "home"})

    def drop(name, *lines):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
        refresh.backfill_traffic(sources.watch_text(spark, f"{tmp_path}/in", 1), f"{tmp_path}/out",
                                 f"{tmp_path}/ck").awaitTermination()
        rows = versions.current(spark, f"{tmp_path}/out/hourly_traffic", "day").drop("day").collect()
        return sorted((r.hour, r.launches, r.pages, r.devices, r.duration_ms) for r in rows)
    assert drop("1.log", launch, page, page, '{"broken') == [("01", 1, 1, 1, 300)]
    assert drop("2.log", page, late, event("a", 2, start={})) == [("01", 1, 2, 2, 300), ("02", 1, 0, 1, 0)]


def test_an_archived_file_reads_back_only_rows_of_other_files(spark, tmp_path, monkeypatch):
    """Neither its own rows nor other days nor unused fields. The events are made up for the test."""
    def event(mid, hour):
        return json.dumps({"common": {"mid": mid}, "ts": 1772409600000 + hour * 3_600_000, "start": {}, "err": {"code": 1}})

    def drop(name, *lines):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
        refresh.backfill_traffic(sources.watch_text(spark, f"{tmp_path}/in", 1), f"{tmp_path}/out",
                                 f"{tmp_path}/ck").awaitTermination()
    drop("1.log", event("a", 1), event("a", 25))
    current = versions.current
    with monkeypatch.context() as patch:
        patch.setattr(versions, "current", lambda *a, **k: current(*a, **k).where("batch = 0"))
        drop("2.log", event("b", 1), event("a", 1), event("b", 49))
    rows = current(spark, f"{tmp_path}/out/hourly_traffic", "day").collect()
    assert sorted((str(r.dt), r.hour, r.launches, r.devices) for r in rows) == [
        ("2026-03-02", "01", 2, 2), ("2026-03-03", "01", 1, 1), ("2026-03-04", "01", 1, 1)]
    assert not {"displays", "has_err", "page_id"} & {*current(spark, f"{tmp_path}/out/received", "batch").columns}


def test_orders_and_lines_meet_within_ten_minutes(spark, run, tmp_path):
    def job(messages):
        return jobs.match_order_lines(messages, f"{tmp_path}/out", f"{tmp_path}/ck")

    def order(seconds, number):
        return seconds, "order_info", "insert", {"id": number}
    run([order(0, 1), line(5, 1, 10), line(6, 2, 20), line(7, 3, 30)], job)
    run([order(606, 2), order(608, 3), line(600, 1, 11), line(601, 1, 12)], job)  # the last two pairs are late
    run([order(700, 1), line(701, 1, 10), line(702, 1, 12), line(5000, 1, 13)], job)  # repeats change nothing
    columns = ["order_id", "detail_id", "order_arrival", "line_arrival"]
    got = sorted(map(tuple, versions.current(spark, f"{tmp_path}/out/pairs", "batch").select(*columns).collect()))
    assert [row[:2] for row in got] == [(1, 10), (1, 11), (2, 20)]
    log = changes.normalize_changes(spark.read.parquet(f"{tmp_path}/in"))
    want = commerce.buffered_order_join(commerce.order_facts(log), commerce.order_lines(log))
    assert got == sorted(map(tuple, want.select(*columns).collect()))
    waiting = versions.current(spark, f"{tmp_path}/out/waiting", "bucket").where("order_id = 1")
    assert [r.id for r in waiting.collect()] == [13]


def test_active_devices_are_documents_of_their_day(spark, tmp_path):
    event = json.dumps({"common": {"mid": "a"}, "ts": 1772409600000, "start": {}})
    lines = spark.createDataFrame([("t", 0, 0, START, event)], sources.LOG_LINE_SCHEMA)
    for _ in range(2):  # the second run replaces the day
        jobs.write_active_devices(lines, f"{tmp_path}/out")
    (row,) = spark.read.json(f"{tmp_path}/out").collect()
    assert (row.mid, row.kind, str(row.dt)) == ("a", "start", "2026-03-02")
