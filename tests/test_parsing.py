"""Parsing of raw app-log lines and change messages, including damaged input.

The message texts below are made up for the tests.
"""

import datetime as dt
import json

from martflow.operators import applog, changes
from martflow.plans import traffic

GOOD = ('{"common":{"mid":"m1","is_new":"1","ch":"web"},"page":{"page_id":"home","during_time":5},'
        '"displays":[{"item":"3","item_type":"sku_id","order":1,"pos_id":"2"},7,null,'
        '{"item":"4","item_type":"keyword"}],"err":{"code":1},"ts":1772409600000}')
START = '{"common":{"mid":"m2"},"start":{"entry":"icon","loading_time":120},"ts":1772409601000}'


def _lines(spark, texts):
    rows = [(0, i, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, line string")


def test_parse_app_log_validity_and_fields(spark):
    lines = _lines(spark, [GOOD, START, GOOD, '{"common":{"mid":""},"ts":1}', '{"common":{"mid":"x"},"ts":1.5}',
                           '{"common":{"mid":"x"},"ts":"1"}', '[1,2]', '{"trunc', '', None, 'null'])
    ev = {r.kafka_offset: r for r in applog.parse_events(lines).collect()}
    assert sorted(ev) == [0, 1]
    g = ev[0]
    assert (g.kind, g.page_id, g.during_time, g.display_count, g.has_err, g.ch) == ("page", "home", 5, 4, True, "web")
    assert g.ts == dt.datetime(2026, 3, 2, 0, 0)
    s = ev[1]
    assert (s.kind, s.entry, s.loading_time) == ("start", "icon", 120)
    bad = sorted(r.kafka_offset for r in applog.quarantined_lines(lines).collect())
    assert bad == [3, 4, 5, 6, 7, 8, 9, 10]


def test_only_whole_objects_with_a_text_device_id_are_events(spark):
    good = '{"common":{"mid":"m"},"ts":1}'
    lines = _lines(spark, [good, good + " junk", good + "]", good + "," + good, good.replace('"', "'"),
                           '{"common":{"mid":123},"ts":1}', '{"common":{"mid":"123"},"ts":1}'])
    assert sorted(r.kafka_offset for r in applog.parse_events(lines).collect()) == [0, 6]
    assert sorted(r.kafka_offset for r in applog.quarantined_lines(lines).collect()) == [1, 2, 3, 4, 5]


def test_each_message_is_parsed_once(spark):
    def parses(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("from_json") + plan.count("JsonToStructs")
    assert parses(applog.parse_app_log(_lines(spark, [GOOD]))) == 1
    assert parses(changes.normalize_changes(_msgs(spark, ["{}"]))) == 1


def test_numbers_keep_their_spelling(spark):
    text = ('{"table":"t","type":"insert","ts":1772409600,"xid":3,"data":{"a":5.10,"b":10000000.5,'
            '"c":123456789012345678901234567890.12,"d":"x:5, \\"y\\":6","e":[1,2],"f":-1e5, "g" : 7 }}')
    row = changes.normalize_changes(_msgs(spark, [text, text + "}"])).collect()
    assert len(row) == 1 and row[0].xid == 3 and row[0].ts == dt.datetime(2026, 3, 2)
    assert row[0].data == {"a": "5.10", "b": "10000000.5", "c": "123456789012345678901234567890.12",
                           "d": 'x:5, "y":6', "e": "[1,2]", "f": "-1e5", "g": "7"}


def test_display_positions_skip_non_objects(spark):
    ev = applog.parse_events(_lines(spark, [GOOD]))
    got = [(r.position, r.item, r.item_type, r.display_order, r.pos_id)
           for r in applog.split_display_log(ev).orderBy("position").collect()]
    assert got == [(1, "3", "sku_id", 1, 2), (4, "4", "keyword", None, None)]
    outer = applog.pages_with_displays_outer(applog.parse_events(_lines(spark, [
        '{"common":{"mid":"m"},"page":{"page_id":"p"},"ts":1}'])))
    assert [(r.position, r.item) for r in outer.collect()] == [(None, None)]


def _msgs(spark, texts):
    rows = [(0, i, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")


def test_normalize_changes(spark):
    ins = '{"database":"shop","table":"t","type":"bootstrap-insert","ts":1772409600,"xid":3,"data":{"id":1,"a":0.0,"b":"2.50","c":null}}'
    upd = '{"table":"t","type":"UPDATE","ts":1772409601,"data":{"id":1,"a":1.5},"old":{"a":0.0}}'
    msgs = _msgs(spark, [ins, ins, upd,
                         '{"table":"t","type":"bootstrap-start","data":{}}',
                         '{"table":"","type":"insert","data":{"id":1}}',
                         '{"table":"t","type":"insert","data":null}', '{"table":"t"', ''])
    out = {r.kafka_offset: r for r in changes.normalize_changes(msgs).collect()}
    assert sorted(out) == [0, 2]
    a = out[0]
    assert (a.op, a.database, a.xid, a.ts) == ("insert", "shop", 3, dt.datetime(2026, 3, 2))
    assert a.data == {"id": "1", "a": "0.0", "b": "2.50", "c": None}
    assert a.old == {}
    b = out[2]
    assert (b.op, b.old) == ("update", {"a": "0.0"})
    bad = sorted(r.kafka_offset for r in changes.quarantined_changes(msgs).collect())
    assert bad == [3, 4, 5, 6, 7]


def test_event_messages_of_odd_lines(spark, tmp_path):
    """Repeats count once, only pages show displays, and only a later day's flag is taken back."""
    def at(day, flag, rest):
        ms = 1772409600000 + day * 86_400_000
        return '{"common":{"mid":"m","is_new":%s},"ts":%d,%s}' % (flag, ms, rest)

    page = '"page":{"page_id":"home"},"displays":[7,{"item":"3"},null]'
    texts = [at(0, '"1"', page), at(1, '"1"', page), at(1, '"1"', page), at(1, 'null', '"start":{},"displays":[{"item":"4"}]'),
             None, '', '{"trunc']
    _lines(spark, texts).write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {(r.kafka_offset, r.position): (r.topic, r.is_new, json.loads(r.value))
           for r in traffic.event_messages(spark, str(tmp_path)).collect()}
    assert sorted(got) == [(0, 0), (0, 2), (1, 0), (1, 2), (3, 0)]
    assert [got[k][:2] for k in sorted(got)] == [
        ("dwd_page_log", "1"), ("dwd_display_log", "1"), ("dwd_page_log", "0"), ("dwd_display_log", "0"),
        ("dwd_start_log", None)]
    assert got[0, 0][2] == json.loads(texts[0])
    assert got[1, 2][2] == {"item": "3", "page_id": "home", "common": {"mid": "m", "is_new": "0"},
                            "ts": 1772496000000}
    assert got[3, 0][2] == json.loads(texts[3])
