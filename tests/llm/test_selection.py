"""Jobs that judge, group, mix and place documents, on small made-up rows."""

import random
from collections import Counter

import pytest
import numpy as np
from martflow.llm import mixing, quality, sharding, simhash, toxicity
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(2)
    base = [" ".join(rng.choice(["sun", "moon", "river", "stone", "hill"]) + str(rng.randint(0, 99))
                     for _ in range(rng.randint(60, 200))) for _ in range(40)]
    return [None, "", " \n", "too few words", *base, *base[:5], *(b + " end" for b in base[:9])]


def test_quality_measurements(documents, mixed_texts):
    texts = [*mixed_texts, "a b c a b c\nx\n\nx\n x", "## $ <b> LOUD WORDS", "w " * 5000]
    rows = quality.ledger(documents(*texts)).collect()
    for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), texts):
        w = (text or "").split()
        runs = list(zip(w, w[1:], w[2:]))
        counts = Counter(runs)
        again = {i + n for i, r in enumerate(runs) if counts[r] > 1 for n in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        m = row["measured"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines)))
        assert bool(row["failed"] & quality.mask(("few_words",))) == (len(w) < 50)


def test_ablations_and_filter(documents, mixed_texts):
    docs = documents(*mixed_texts)
    by_rule = {r["rule"]: r for r in quality.ablations(quality.ledger(docs), "2").collect()}
    assert by_rule["few_words"]["failed"] == by_rule["few_words"]["only_this"] == 4
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == len(mixed_texts) - 4
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(documents, mixed_texts):
    rows = simhash.near_duplicates(documents(*mixed_texts)).collect()
    prints = {r["doc_id"]: r["fp"] & (2 ** 64 - 1) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest label spreads over all links
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert simhash.near_duplicates(documents("x").limit(0)).count() == 0


def test_one_of_each_group_stays(documents):
    docs = documents("same text here", "same text here", "other words stand there", None, "")
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert kept.columns == docs.columns


def test_repeated_and_missing_ids_neither_keep_copies_nor_lose_texts(spark):
    rows = [(1, "one text here"), (2, "one text here"), (2, "quite another one"), (None, "one text here"),
            (None, "a third text stands"), (None, "a third text stands"), (3, "the fourth"), (3, "the fourth")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (1, "one text here"), (2, "quite another one"), (None, "a third text stands"), (3, "the fourth")]))


@pytest.mark.parametrize("quality", [mixing.LEAST_QUALITY, 0.4, 1.0])
def test_no_key_range_holds_much_of_a_source(spark, quality):
    keys = spark.range(200_000).select(F.col("id").alias("doc_id")).select(
        mixing.sampling_key(1, F.lit(quality)).alias("key"))
    counts = keys.groupBy(mixing.key_range(F.col("key"))).count()
    assert counts.agg(F.max("count")).first()[0] < 200


def test_mix_meets_its_targets(documents, mixed_texts):
    docs = documents(*mixed_texts * 3)
    size = F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long")
    rows = mixing.takes(docs, size, F.lit(1.0)).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    sizes = {s: sum(r["size"] for r in found) for s, found in by_source.items()}
    for source, found in by_source.items():
        taken = sum(r["size"] * r["times"] for r in found)
        assert found[0]["source_size"] == sizes[source] and found[0]["target"] <= 3 * sizes[source]
        assert abs(taken - found[0]["target"]) <= max(r["size"] for r in found)
        assert max(r["times"] for r in found) <= 3
    assert sum(f[0]["target"] for f in by_source.values()) == pytest.approx(sum(sizes.values()))
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packing():
    rng = random.Random(4)
    sizes = [rng.randint(1, 50) for _ in range(3000)] + [90_000]
    bins = sharding.pack_evenly(sizes, 8)
    held = Counter()
    for size, b in zip(sizes, bins):
        held[b] += size
    rest = sorted(held.values())[:-1]
    assert len(held) == 8 and max(held.values()) == 90_000 and max(rest) <= 1.01 * min(rest)
    assert sharding.pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack_evenly([], 3) == [] and sharding.pack_evenly([0, 0], 3)


def test_large_groups_with_one_hash_bucket_are_packed_apart(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS", 4)  # so that large groups must share a bucket
    few = spark.range(3 * 50).select("id", (F.col("id") % 3).alias("group"))
    found = sharding.shard(few, 3, F.lit(10).cast("long"), F.col("group"), F.col("id"))
    assert [r["count"] for r in found.groupBy("shard").count().collect()] == [50] * 3


def test_shards_are_gapless_and_keep_equal_texts_together(documents, mixed_texts):
    docs = documents(*mixed_texts)
    found = sharding.shard_rows(docs, 4)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    slots, owner = {}, {}
    for r in found.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert owner.setdefault(r["text"] or "", r["shard"]) == r["shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(docs.limit(0), 4).count() == 0


def test_toxicity_on_held_out_rows(spark, documents):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(["sun", "moon", "hill", "not", "they", "said"]) for _ in range(40))
    toxic = [i % 4 == 0 for i in range(600)]  # made-up insults mark the toxic rows
    docs = documents(*(f"{prose()}, you {rng.choice(['grobbel', 'snurf'])}. {prose()}" if t else prose()
                       for t in toxic), None, "")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    lexicon, weights = toxicity.learn(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, lexicon, weights).collect()}
    assert all((scores[i] >= 0.5) == t for i, t in enumerate(toxic)) and scores[600] == scores[601] < 0.5
    lexicon, weights = toxicity.learn(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, lexicon, weights).collect()} == {0.5}


def test_the_grammar_weighs_clauses_not_words():
    """Insults are invented words, so that only their place in a clause tells them apart."""
    grammar = toxicity.Grammar({b"gronk$": 6.0, b"blarg$": 3.0})
    direct, denied, reported, threat, mild, none = (grammar.read(t)[0] for t in (
        "you are a gronk", "you are not a gronk", "she said you are a gronk", "I will hurt you",
        "a blarg stands here", "I will hurt nothing. You may go."))
    assert threat == direct > mild > reported > denied > none == 0
    assert grammar.read("not today, you gronk")[0] == direct  # the denial ends with its clause
    assert grammar.read(None) == grammar.read("") == [0, 0]
    assert grammar.read("calm words " * 200_000 + "you gronk")[0] == direct


def test_toxicity_of_odd_rows(spark, documents):
    docs = documents("a gronk", "a gronk", None).withColumnRenamed("shard", "score")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(
        docs, {b"gronk$": 5.0}, np.array([1.0, 0.0, -1.0])).collect()}
    assert scores[0] == scores[1] > 0.5 > scores[2]
    assert toxicity.score(docs.limit(0), {}, np.zeros(3)).count() == 0
