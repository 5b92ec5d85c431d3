"""Keyword extraction on the sf0.01 app log against a brute-force Python segmenter."""

import collections
import datetime as dt
import os
import unicodedata

import regex

from martflow.plans import orders, reference_sql, traffic
from tests.compare import duck

RUNS = regex.compile(r"[a-z0-9]+|\p{Han}+")


def segment(phrase, words, longest):
    p = unicodedata.normalize("NFKC", phrase).lower()
    out = []
    for run in RUNS.findall(p):
        if run[0].isascii():
            out.append(run)
            continue
        i = 0
        while i < len(run):
            step = next((n for n in range(min(longest, len(run) - i), 1, -1) if run[i:i + n] in words), 1)
            out.append(run[i:i + step])
            i += step
    return out


def dictionary(con):
    words = {unicodedata.normalize("NFKC", w).lower() for (w,) in con.execute("SELECT word FROM keyword_dict").fetchall()}
    return words, max(len(w) for w in words)


def test_keywords_and_top_keywords_match_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    con = duck(sf)
    phrases = con.execute("WITH " + reference_sql.EVENTS_CTE.strip() + """
        SELECT kafka_partition, kafka_offset, ts, item FROM events
        WHERE kind = 'page' AND page_id = 'good_list' AND item IS NOT NULL""").fetchall()
    words, longest = dictionary(con)
    want = []
    for kp, ko, ts, item in phrases:
        for pos, tok in enumerate(segment(item, words, longest), start=1):
            want.append((kp, ko, pos, tok))
    got = [(r.kafka_partition, r.kafka_offset, r.position, r.keyword)
           for r in traffic.extract_keywords(spark, sf).collect()]
    assert sorted(got) == sorted(want)
    day = dt.date(2026, 3, 5)
    counts = collections.Counter()
    for kp, ko, ts, item in phrases:
        if ts.date() == day:
            counts.update(segment(item, words, longest))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    top = [(r.keyword, r.ct, r.score, r.rank) for r in traffic.top_keywords(spark, sf).orderBy("rank").collect()]
    assert top == [(k, c, 10 * c, i) for i, (k, c) in enumerate(ranked, start=1)]


def test_product_keywords_match_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    con = duck(sf)
    created = "TRY_STRPTIME(json_extract_string(data, '$.create_time'), '%Y-%m-%d %H:%M:%S')"
    inserts = """SELECT {source}, arg_min({created}, (kafka_partition, kafka_offset)),
            arg_min(json_extract_string(data, '$.sku_name'), (kafka_partition, kafka_offset))
        FROM changes WHERE tbl = '{table}' AND op = 'insert' GROUP BY json_extract_string(data, '$.id')"""
    names = con.execute("WITH " + reference_sql.CHANGES_CTE.strip().rstrip(",")
                        + inserts.format(source="'ORDER'", table="order_detail", created=created)
                        + " UNION ALL " + inserts.format(source="'CART'", table="cart_info", created=created)).fetchall()
    names += con.execute("WITH " + reference_sql.EVENTS_CTE.strip() + """
        SELECT 'CLICK', e.ts, s.sku_name FROM events e JOIN sku_info s ON s.id = TRY_CAST(e.item AS BIGINT)
        WHERE kind = 'page' AND page_id = 'good_detail'""").fetchall()
    words, longest = dictionary(con)
    want = collections.Counter()
    for source, ts, name in names:
        if ts is not None and name is not None:
            start = ts.replace(second=ts.second // 10 * 10, microsecond=0)
            want.update((str(start), source, token) for token in segment(name, words, longest))
    got = {(r.stt, r.source, r.keyword): r.ct for r in orders.product_keyword_stats(spark, sf).collect()}
    assert got == want and {source for _, source, _ in got} == {"ORDER", "CART", "CLICK"}
