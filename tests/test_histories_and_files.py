"""Visits, user versions and file tables on small rows made up for the tests."""

import datetime as dt

from martflow.operators import changes, dims, journeys, relational
from martflow.sources import sinks, tables

DAY = dt.datetime(2026, 3, 2)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def test_visits_last_until_the_next_entry(spark):
    pages = [("a", 5, "detail", "home", 7), ("a", 100, "home", None, None), ("a", 90_000, "payment", "home", 3),
             ("a", 90_001, "home", "", 1), ("b", 0, None, "x", None)]
    events = spark.createDataFrame(
        [(0, i, mid, at(s), "page", page, last, took) for i, (mid, s, page, last, took) in enumerate(pages)],
        "kafka_partition int, kafka_offset long, mid string, ts timestamp, kind string, page_id string, "
        "last_page_id string, during_time long")
    got = {r.kafka_offset: r for r in journeys.visit_sessions(events).collect()}
    assert {o: (r.entry_page, r.exit_page, r.page_ct, r.duration_ms, r.reached_payment) for o, r in got.items()} == {
        0: ("detail", "detail", 1, 7, False), 1: ("home", "payment", 2, 3, True),
        3: ("home", "home", 1, 1, False), 4: (None, None, 1, 0, False)}
    assert got[1].end_ts == at(90_000)


def test_user_versions(spark):
    names = dims.USER_TEXT_COLUMNS
    users = spark.createDataFrame([(1, "ann", "n", "1", None, "F", "t", None)],
                                  "id long, " + ", ".join(f"{c} string" for c in names))
    rows = [(1, 10, "update", {"id": "1", "user_level": "2"}), (1, 10, "update", {"id": "1", "user_level": "3"}),
            (1, 200_000, "update", {"id": "1", "user_level": "3"}),  # changes nothing
            (1, 300_000, "delete", {"id": "1", "nick_name": None}), (2, 50, "insert", {"id": "2", "login_name": "bob"})]
    log = spark.createDataFrame([("user_info", op, at(s), n, n, data) for n, (_, s, op, data) in enumerate(rows)],
                                "table string, op string, ts timestamp, xid long, kafka_offset long, data map<string,string>")
    got = sorted((r.id, r.valid_from or DAY, r.valid_to, r.login_name, r.nick_name, r.user_level, r.deleted)
                 for r in dims.user_history(users, log).collect())
    assert got == [(1, DAY, at(10), "ann", "n", "1", False), (1, at(10), at(300_000), "ann", "n", "3", False),
                   (1, at(300_000), None, "ann", None, "3", True), (2, at(50), None, "bob", None, None, False)]


def test_wide_rows_are_filled_and_filtered(spark):
    left = spark.createDataFrame([(1, None, "x"), (2, "b", "y")], "id int, name string, own string")
    right = spark.createDataFrame([(1, "a", 5), (2, "z", 6)], "id int, name string, extra int")
    rows = relational.merge_wide_rows(left, right, "id").collect()
    assert sorted(map(tuple, rows)) == [(1, "a", "x", 5), (2, "b", "y", 6)]
    tagged = spark.createDataFrame([(1, ["red", "new"]), (2, ["old"]), (3, None)], "id int, tags array<string>")
    assert [r.id for r in relational.filter_by_tag(tagged, "tags", "new").collect()] == [1]


def test_typed_changes(spark):
    log = spark.createDataFrame([("update", DAY, {"id": "7", "price": "2.50"}), ("insert", DAY, {"id": "x"})],
                                "op string, ts timestamp, data map<string,string>")
    rows = changes.typed_changes(log, {"id": dims.to_id, "price": dims.money}).collect()
    assert [(r.op, r.id, r.price and float(r.price)) for r in rows] == [("update", 7, 2.5), ("insert", None, None)]


def test_file_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a|b", "d1"), (2, None, "d2")], "id int, name string, dt string")
    tables.write_csv_table(rows, f"{tmp_path}/csv", sep=";")
    assert sorted(map(tuple, tables.read_csv_table(
        spark, f"{tmp_path}/csv", "id int, name string, dt string", sep=";").collect())) == [(1, "a|b", "d1"), (2, None, "d2")]
    for _ in range(2):  # a day that is written again is replaced
        sinks.write_daily_documents(rows, f"{tmp_path}/docs")
    assert sorted((r.id, r.dt) for r in spark.read.json(f"{tmp_path}/docs").collect()) == [(1, "d1"), (2, "d2")]
    sinks.write_topic(rows, path=f"{tmp_path}/topics", topic_col="dt")
    assert sorted((r.topic, r.value) for r in spark.read.text(f"{tmp_path}/topics").collect()) == [
        ("d1", '{"id":1,"name":"a|b"}'), ("d2", '{"id":2}')]
