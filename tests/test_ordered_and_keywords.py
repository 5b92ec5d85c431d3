"""Bucketed ordered computations and keyword extraction against brute-force Python."""

import datetime as dt
import random
import re
import unicodedata

from martflow.operators import keywords, ordered, txns
from pyspark.sql import functions as F

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def _random_txns(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Account 1 is hot; times cluster near bucket edges and repeat exactly.
        acct = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)
        sec = rnd.choice([rnd.randint(0, 7200), 595 + rnd.randint(0, 10), 3595 + rnd.randint(0, 10)])
        rows.append((i, acct, round(rnd.uniform(0.01, 900), 2), BASE + dt.timedelta(seconds=sec), None))
    rows += rows[:20]
    return rows


def _by_account(rows):
    uniq = {r[0]: r for r in rows}
    out = {}
    for r in sorted(uniq.values(), key=lambda r: (r[3], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, account_id long, amount double, "
                                       "transaction_time timestamp, channel string")


def close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def test_running_and_trailing_frames_match_brute_force(spark):
    rows = _random_txns()
    df = _frame(spark, rows)
    acc = _by_account(rows)
    want_run, want_trail, want_ten, want_cum, want_near, want_dist = {}, {}, {}, {}, {}, {}
    for a, rs in acc.items():
        for i, r in enumerate(rs):
            upto = [x for x in rs if x[3] <= r[3]]
            want_run[r[0]] = (sum(x[2] for x in upto) / len(upto), max(x[2] for x in upto),
                              min(x[2] for x in upto))
            want_dist[r[0]] = sum(set(x[2] for x in upto)) / len(set(x[2] for x in upto))
            span = [x for x in rs if r[3] - dt.timedelta(seconds=60) <= x[3] <= r[3]]
            want_trail[r[0]] = (sum(x[2] for x in span), len(span))
            ten = rs[max(0, i - 10): i + 1]
            want_ten[r[0]] = (sum(x[2] for x in ten), len(ten))
            want_cum[r[0]] = sum(x[2] for x in rs[: i + 1])
            want_near[r[0]] = sum(x[2] for x in rs[max(0, i - 1): i + 3])
    run = {r.txn_id: (r.run_avg, r.run_max, r.run_min)
           for r in txns.running_account_stats(df, bucket_seconds=600).collect()}
    assert run.keys() == want_run.keys()
    assert all(all(close(x, y) for x, y in zip(run[k], want_run[k])) for k in run)
    dist = {r.txn_id: r.run_distinct_avg for r in txns.running_distinct_avg(df, bucket_seconds=600).collect()}
    assert all(close(dist[k], want_dist[k]) for k in want_dist)
    trail = {r.txn_id: (r.amount_1m, r.count_1m)
             for r in txns.trailing_minute_spend(df, bucket_seconds=300).collect()}
    assert all(close(trail[k][0], want_trail[k][0]) and trail[k][1] == want_trail[k][1] for k in want_trail)
    ten = {r.txn_id: (r.sum_11, r.count_11) for r in txns.trailing_ten_txns(df).collect()}
    assert all(close(ten[k][0], want_ten[k][0]) and ten[k][1] == want_ten[k][1] for k in want_ten)
    frames = {r.txn_id: (r.cum_sum, r.near_sum) for r in txns.row_frame_sums(df, block_rows=7).collect()}
    assert all(close(frames[k][0], want_cum[k]) and close(frames[k][1], want_near[k]) for k in want_cum)


def test_sequence_numbers_are_dense_per_account(spark):
    rows = _random_txns(seed=3)
    seq = {r.txn_id: r.seq for r in txns.numbered_txns(_frame(spark, rows), bucket_seconds=300).collect()}
    for a, rs in _by_account(rows).items():
        assert [seq[r[0]] for r in rs] == list(range(1, len(rs) + 1))


def _brute_tokens(phrase, words):
    p = unicodedata.normalize("NFKC", phrase).lower()
    words = {unicodedata.normalize("NFKC", w).lower() for w in words}
    longest = max(len(w) for w in words)
    out = []
    for run in re.findall(r"[a-z0-9]+|[一-鿿]+", p):
        if re.match(r"[a-z0-9]", run):
            out.append(run)
            continue
        i = 0
        while i < len(run):
            step = 1
            for n in range(min(longest, len(run) - i), 0, -1):
                if run[i:i + n] in words:
                    step = n
                    break
            out.append(run[i:i + step])
            i += step
    return out


def test_extract_keywords_matches_greedy_longest_match(spark):
    # Made-up search phrases: full-width letters, mixed case, punctuation, Han runs.
    phrases = ["ＰＨＯＮＥ 手机壳 Red-256GB", "智能手机 冰箱", "白色白色！运动鞋abc9", "…", "手机手表", ""]
    words = ["手机", "手机壳", "智能", "智能手机", "冰箱", "白色", "运动", "运动鞋", "手表"]
    ph = spark.createDataFrame([(0, i, BASE, p) for i, p in enumerate(phrases)],
                               "kafka_partition int, kafka_offset long, ts timestamp, item string")
    dic = spark.createDataFrame([(w, 1) for w in words], "word string, weight int")
    got = {}
    for r in keywords.extract_keywords(ph, dic).orderBy("kafka_offset", "position").collect():
        got.setdefault(r.kafka_offset, []).append(r.keyword)
    want = {i: _brute_tokens(p, words) for i, p in enumerate(phrases) if _brute_tokens(p, words)}
    assert got == want
    assert got[0] == ["phone", "手机壳", "red", "256gb"]
    assert got[4] == ["手机", "手表"]


def test_search_words_split_on_ascii_space_only(spark):
    ph = spark.createDataFrame([(BASE, "a  b　c a")], "kafka_ts timestamp, item string")
    got = sorted((r.word, r.ct) for r in keywords.search_word_counts(ph).collect())
    assert got == [("a", 2), ("b　c", 1)]


def test_carried_rows_are_not_joined_from_memory(spark):
    rows = [(k, t, (t * 7) % 11 if t % 5 else None) for k in (1, None) for t in range(40)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    bucket = F.floor(F.col("t") / 4)
    found = {
        "sequence": ordered.with_sequence(df, ["k"], ["t"], bucket, "n"),
        "totals": ordered.running_totals(df, ["k"], "t", bucket, ["v"], ["v"], ["v"], "n"),
        "before": ordered.with_neighbour(df, ["k"], "t", bucket, "v", "n"),
        "after": ordered.with_neighbour(df, ["k"], "t", bucket, "v", "n", following=True)}
    results = {name: {(r.k, r.t): tuple(r)[3:] for r in result.collect()} for name, result in found.items()}
    values = {(k, t): v for k, t, v in rows}
    for k, t in values:
        seen = [v for u in range(t + 1) if (v := values[k, u]) is not None]
        assert results["sequence"][k, t] == (t + 1,)
        assert results["totals"][k, t] == ((sum(seen), max(seen), min(seen), t + 1) if seen else (None, None, None, 1))
        assert results["before"][k, t] == (values.get((k, t - 1)),)
        assert results["after"][k, t] == (values.get((k, t + 1)),)
    for name, result in found.items():
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString(), name
