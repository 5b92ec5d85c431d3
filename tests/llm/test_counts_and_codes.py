"""Token counts, vector codes and the filter audit against plain versions of what they compute."""

import re
from itertools import permutations

import numpy as np
import pytest
from martflow.llm import filter_audit, token_counts, vector_codes
from tokenizers import Tokenizer

#: Made-up texts with odd spacing, letters, special tokens and repeats.
TEXTS = [None, "", " ", "word", " word  two\n\n three ", "It's  a don't-care, isn't it? 12345 67", "a\tb \n c",
         "中文 文本 混排 text", "x<|endoftext|> y", "<|endoftext|>", "é ü 　 z", "same text", "same text",
         "emoji 🙂🙂 end ", "A" * 5000, "many words " * 300]


def test_token_counts_equal_the_tokenizers(spark, documents, tokenizer):
    texts = [*TEXTS, "long text with words and 99 numbers, " * 60_000]
    found = token_counts.count_tokens(documents(*texts), tokenizer).collect()
    known = Tokenizer.from_file(tokenizer)
    assert sorted(map(tuple, found)) == [
        (i, len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(texts)]


def test_token_counts_with_another_way_of_cutting(spark, documents, tokenizer):
    path = tokenizer.replace("byte_bpe_50k", "word_bpe_49k")
    found = token_counts.count_tokens(documents(*TEXTS), path).collect()
    known = Tokenizer.from_file(path)
    assert {r.doc_id: r.n_tokens for r in found} == {
        i: len(known.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_token_counts_over_several_blocks(spark, documents, tokenizer, monkeypatch):
    texts = ["one two three", "two three four five"] * 3
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 20)
    rows = token_counts.count_tokens(documents(*texts).coalesce(1), tokenizer).collect()
    assert sorted(r.n_tokens for r in rows) == [3, 3, 3, 4, 4, 4]


def test_counts_keep_missing_and_repeated_ids(spark, tokenizer):
    docs = spark.createDataFrame([(None, "one two", 1), (2, "one", 1), (2, "one", 1), (2, "a b c", 1)],
                                 "doc_id long, text string, n_tokens int")
    rows = token_counts.count_tokens(docs, tokenizer).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (2, 1), (2, 1), (2, 3)]
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def plain_codes(vectors):
    """Lloyd's rounds with every distance computed, on integer vectors in id order."""
    parts = np.split(vectors, vector_codes.PARTS, axis=1)
    out, errors = [], 0
    for part in parts:
        entries = part[:16].copy()
        for _ in range(vector_codes.ROUNDS):
            near = ((part[:, None] - entries) ** 2).sum(2).argmin(1)
            for k in set(near.tolist()):
                entries[k] = part[near == k].sum(0) // (near == k).sum()
        gaps = ((part[:, None] - entries) ** 2).sum(2)
        out.append(gaps.argmin(1))
        errors = errors + gaps.min(1)
    return ["".join(f"{c:02x}" for c in row) for row in np.stack(out, 1)], errors.tolist()


@pytest.mark.parametrize("spread, n", [(1, 700), (0.001, 300), (0, 40), (1, 5)])
def test_vector_codes_equal_exhaustive_ones(spark, spread, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(9, 16))
    vectors = (centres[rng.integers(0, 9, n)] + spread * rng.normal(size=(n, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int, code string")
    rows = vector_codes.encode_vectors(table).orderBy("vec_id").collect()
    codes, errors = plain_codes(np.floor(4096 * vectors.astype(float)).astype(np.int64))
    assert [r.vec_id for r in rows] == list(range(n))
    assert [r.code for r in rows] == codes and [r.error for r in rows] == errors


def test_unusable_vectors_are_left_out(spark):
    good, nan, inf = [1.5] * 8, [float("nan")] * 8, [1.0] * 7 + [float("-inf")]
    table = spark.createDataFrame([(1, None, 1), (2, nan, 1), (3, inf, 1), (4, [None] * 8, 1), (5, good, 1),
                                   (5, good, 1), (None, good, None)],
                                  "vec_id long, embedding array<double>, label int")
    rows = vector_codes.encode_vectors(table).collect()
    assert sorted(r.vec_id or 0 for r in rows) == [0, 5, 5] and {r.error for r in rows} == {0}
    assert vector_codes.encode_vectors(table.where("vec_id < 5")).count() == 0


def test_a_cover_tree_reaches_all_below_a_node():
    points = np.random.default_rng(1).integers(-50, 50, (200, 3))
    tree = vector_codes.cover_tree(points)
    assert (tree["points"][tree["places"]] == points).all() and tree["sizes"][0] == len(tree["points"])
    for node, (size, reach) in enumerate(zip(tree["sizes"], tree["reach"])):
        below = tree["points"][node:node + size]
        assert np.isclose(np.sqrt(((below - below[0]) ** 2).sum(1)).max(), reach)


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}.items() if failed}


def test_the_audit_equals_running_every_order(spark):
    many = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", many, many, many + " $", many.upper(), "short", "short", "word " * 300, "A$ " * 10, many]
    docs = spark.createDataFrame([(i, t, [None, "", "web"][i % 3], 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(11) if i != 5] + [(None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = [("web" if i % 3 == 2 else "", fails(t or "", {u or "" for u in texts[:i]}),
             i != 5 and i % 2 == 1, i != 5 and i % 4 == 0) for i, t in enumerate(texts)]
    expected, totals = {}, {}
    for order in permutations("ABCDE"):
        for part in ("", "web"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = [r for r in rows if r[0] == part and name in r[1]]
                expected[part, "".join(order), step + 1] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in failing),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in found)


def test_the_audit_of_repeated_missing_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (3, "a", None), (3, "b", None), (3, "b", None)],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (4, 1)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
