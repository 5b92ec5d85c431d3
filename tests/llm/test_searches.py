"""Searches over texts, each against a plain calculation on small made-up rows."""

import itertools
import random
import re
import zlib

import numpy as np
from martflow.llm import decontamination, licenses, pages, repeats, tokens
from martflow.llm.license_texts import LICENSES
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages(spark, documents):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["Ab", "cé", "x1", "The", "of-it"]) for _ in range(n))
    items = [(1, prose(30)), (2, prose(10)), (3, "only three words"), (4, None), (5, "..."), (2, "x")]
    texts = [None, "", "only THREE, words", items[0][1][5:], prose(300) + items[1][1] + prose(40)]
    texts += [prose(60) for _ in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(*texts)
    runs = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            runs.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    found = {r["row"]: r for r in decontamination.find_passages(docs, bench).collect()}
    for i, text in enumerate(texts):
        w, hit, owners = words(text), set(), set()
        for run, of in runs.items():
            for at in range(len(w) - len(run) + 1):
                if tuple(w[at:at + len(run)]) == run:
                    hit |= set(range(at, at + len(run)))
                    owners |= of
        assert (found[i]["n_words"], found[i]["hits"], found[i]["items"]) == (
            len(w), sorted(hit), sorted(owners))
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in found if not found[i]["hits"]}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_a_large_benchmark_takes_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_WORDS", 40)
    monkeypatch.setattr(decontamination, "PIECE", 7)
    book = " ".join(f"w{i}" for i in range(100))  # a long item, whose windows take several passes
    bench = spark.createDataFrame([*((i, f"item number {i}") for i in range(12)), (None, "no id"), (99, book)],
                                  "item_id long, text string")
    docs = documents("item number 3, item number 7", "none", "no id", book, book[book.index("w50"):])
    found = {r["row"]: r for r in decontamination.find_passages(docs, bench).collect()}
    assert {i: r["items"] for i, r in found.items()} == {0: ["3", "7"], 1: [], 2: [""], 3: ["99"], 4: ["99"]}
    assert len(found[3]["hits"]) == 100 and len(found[4]["hits"]) == 50
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()] == [1]


def test_license_phrases(documents):
    texts = [None, "", "All rights reserved. CC-BY 4.0", "a cc by cc by", "Lesser General Public License",
             "Released under the MIT License.", "all rights, reserved? all rights"]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(*texts)).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        places = [at for p in licenses.PHRASES.values() for at in range(len(w))
                  if w[at:at + len(p.split())] == p.split()]
        assert (found[i]["n_words"], found[i]["n_base"], found[i]["first_word"], found[i]["last_word"]) == (
            len(w), len(places), min(places, default=None), max(places, default=None))
    assert found[4]["labels"] == "gpl,lgpl" and found[5]["labels"] == "mit" and found[5]["score"] == 1
    assert found[0]["score"] == 0 and found[2]["base_labels"] == "cc-by,reserved"


def test_incomplete_licenses_are_scored(documents):
    mit = next(text for label, phrases, text in LICENSES if label == "mit" and len(text) > 99)
    zlib_text = next(text for label, _, text in LICENSES if label == "zlib")
    texts = ["Distributed under the MIT License", "the MIT License", "released", "mit license " * 3,
             "Licensed under the GNU General Public License, version 3", "No licence: the",
             f"Copyright 2001 A. Writer {mit} The end", mit.replace("\n\n", "\nAs A. Writer says:\n"),
             mit.replace("sublicense", "lend"), zlib_text, zlib_text.replace("origin", "source"),
             mit.split("\n\n")[0], "software copies " * 20_000 + mit]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(*texts)).collect()}
    for i, text in enumerate(texts[:-2]):
        w, labels, best = words(text), set(found[i]["base_labels"].split(",")) - {""}, 0
        for label, phrases, wording in LICENSES:
            if all(f" {p} " in f" {' '.join(w)} " for p in phrases):
                parts = [words(part) for part in re.split(r"\n\s*\n", wording)]
                in_place = sum(max(sum(0 <= s + k < len(w) and w[s + k] == x for k, x in enumerate(n))
                                   for s in range(-len(n), len(w))) for n in parts if n)
                labels.add(label)
                best = max(best, in_place / sum(map(len, parts)))
        assert (found[i]["labels"], found[i]["score"]) == (",".join(sorted(labels)), best), i
    assert found[0]["score"] == 0.8 and found[12]["score"] == 1
    share = len(words(texts[11])) / len(words(mit))  # few other words stand in place by chance
    assert share <= found[11]["score"] < share + 0.05
    assert [found[i]["labels"] for i in (6, 7, 9, 10)] == ["mit", "mit", "zlib", ""]


def test_a_whole_license_text_can_be_added(documents):
    own = "You may sing this song at home.\n\nYou may not sell it to a choir."  # made up for the test
    found = licenses.scan_licenses(documents(f"Song. {own}", "You may sing"), [("song", ("sing this song",), own)])
    assert [(r["labels"], r["score"]) for r in found.orderBy("doc_id").collect()] == [("song", 1), ("", 0)]


def check_repeats(spark, rows):
    places = {}
    for i, text in rows:
        b = (text or "").encode()
        for at in range(len(b) - 199):
            places.setdefault(b[at:at + 200], []).append((i, at))
    gone = {i: set() for i, _ in rows}
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i] |= set(range(at, at + 200))
    for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        b = (dict(rows)[r["doc_id"]] or "").encode()
        assert bytes(r["kept"]) == bytes(x for at, x in enumerate(b) if at not in gone[r["doc_id"]])
        assert r["n_spans"] == sum(at - 1 not in gone[r["doc_id"]] for at in gone[r["doc_id"]])


def test_repeated_strings(spark):
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = [noise(n) for n in (199, 200, 201, 230, 300, 900)]
    check_repeats(spark, [
        (i, "".join(rng.choice([noise(rng.randint(0, 150)), rng.choice(shared),
                                rng.choice(shared)[rng.randint(0, 60):], "a" * rng.randint(1, 450),
                                "ab" * rng.randint(1, 180)]) for _ in range(rng.randint(0, 5))))
        for i in range(80)] + [(100, None), (101, "é" * 150), (102, "")])


def test_unique_text_between_repeated_rows_of_a_list_stays(spark):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    rows = []
    for i in range(0, 120, 2):  # made-up lists whose lines begin alike, and near copies of them
        start = noise(70)
        text = "".join(f"{start}{noise(rng.randint(5, 40))}\n" for _ in range(8))
        at = rng.randint(250, len(text) - 250)
        rows += [(i, text), (i + 1, text[:at] + "X" * rng.choice([1, 1, 30]) + text[at + 1:])]
    check_repeats(spark, rows)


def test_no_task_gathers_all_texts_with_one_passage(spark, documents):
    plan = repeats.remove_repeats(documents("x"))._jdf.queryExecution().toString()
    assert "MapInPandas" in plan and "MapGroupsInPandas" not in plan


def test_token_files_round_trip(spark, documents, tokenizer, tmp_path):
    texts = ["Hello  world", None, "", "it's\n fine ", "日本 x", "same words, same words.", "\r\n\t a\n"]
    folder = str(tmp_path / "ids")
    tokens.write_tokens(documents(*texts, start=-3), folder, tokenizer)
    encode, start = tokens.Encoder(tokenizer).tokenizer.encode, 0
    found = {r["doc_id"]: r for r in tokens.read_digests(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[i - 3])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    block = spark.read.parquet(folder).toPandas().iloc[0]
    assert tokens.look_up(block, np.array([10 ** 12])) == [None]


def test_token_files_with_repeated_and_missing_ids(spark, tokenizer, tmp_path):
    rows = [(None, "no id"), (None, "none here either"), (4, "one"), (4, "one two three"), (5, "last")]
    folder, encode = str(tmp_path / "ids"), tokens.Encoder(tokenizer).tokenizer.encode
    tokens.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), folder, tokenizer)
    found = tokens.read_digests(spark, folder).collect()
    crc = lambda t: zlib.crc32(np.array(encode(t, add_special_tokens=False).ids + [0], "<u4").tobytes())
    assert {(r["doc_id"], r["ids_crc32"]) for r in found} == {(i, crc(t)) for i, t in rows}
    at = 0
    for r in sorted(found, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(5).integers(-2 ** 60, 2 ** 60, 20_000))
    assert sorted(tokens.slots(tokens.build_index(keys), keys)) == list(range(len(keys)))


def test_page_texts(spark):
    menu = "<div>Home News Sport About Contact Help Terms Privacy Login</div>"
    own = lambda i: " ".join(f"word{i}x{n}" for n in range(30))
    rows = [(i, f"http://h.org/{i}", f"{menu}<div>{own(i)}</div>") for i in range(3)]
    rows += [(10, "http://h.org/a", "<nav>menu</nav><article><h1>A &amp; B</h1><p><b>one<br>two<p>three"
              "<aside>x</aside><div class='comments'>no</div></article><footer>f</footer>"),
             (11, None, None), (12, "http://h.org/b", ""), (13, "u", "<script>var a='</p>'</script>5 < 6")]
    found = {r["page_id"]: r["text"] for r in pages.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: own(i) for i in range(3)}, 10: "A & B\none two\nthree", 11: "", 12: "",
                     13: "5 < 6"}


def texts_of(spark, rows):
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r["page_id"]: r["text"].split("\n") for r in found}


def test_articles_lose_what_their_host_repeats(spark):
    # The notice, the quote and the stories are made up for this test.
    notice = "Get our letter every week and never miss a story again"
    quote = "The hill was green and the sheep were many that year"
    story = lambda i: [" ".join(f"s{i}x{n}" for n in range(40)), "References"] + [quote] * (i < 5)
    def page(blocks, at):
        return "<article>" + "".join(f"<p>{b}</p>" for b in [*blocks[:at], notice, *blocks[at:]]) + "</article>"
    rows = [(i, f"http://h.org/{i}", page(story(i), i % 3)) for i in range(10)]
    copies = [(100 + i, f"http://copies.org/{i}", page(story(1), 1)) for i in range(10)]
    found = texts_of(spark, rows + copies)
    assert {i: found[i] for i in range(10)} == {i: story(i) for i in range(10)}
    assert all(found[100 + i] == [story(1)[0], notice, *story(1)[1:]] for i in range(10))


def test_repeated_runs_equal_sorted_suffixes(spark):
    rng = np.random.default_rng(3)
    phrases = [[f"p{i}w{n}" for n in range(rng.integers(3, 14))] for i in range(30)]
    made = {i: [sum((phrases[p] for p in rng.integers(0, 30, 2)), []) + [f"u{i}b{b}n{n}" for n in range(rng.integers(0, 20))]
                for b in range(4)] for i in range(12)}
    streams = {i: sum(found, []) for i, found in made.items()}
    suffixes = sorted((words[at:], i, at) for i, words in streams.items() for at in range(len(words) - 7))
    covered = {i: set() for i in made}
    for _, group in itertools.groupby(suffixes, lambda s: s[0][:8]):
        group = list(group)
        if len({i for _, i, _ in group}) > 1:
            for _, i, at in group:
                covered[i].update(range(at, at + 8))
    expected = {}
    for i, found in made.items():
        ends = list(itertools.accumulate(map(len, found)))
        kept = [b for b, end in zip(found, ends) if 2 * len(covered[i] & set(range(end - len(b), end))) < len(b)]
        expected[i] = [" ".join(b) for b in kept or found]
    assert any(len(e) < 4 for e in expected.values())
    assert texts_of(spark, [(i, f"http://h.org/{i}", "".join(f"<div>{' '.join(b)}</div>" for b in found))
                            for i, found in made.items()]) == expected


def test_articles_inside_named_elements_stay():
    article = "<article><p>The whole story of the hill.</p></article>"
    for page in (f'<body class="single has-sidebar">{article}</body>',
                 f'<html class="search"><head><title>x</title><body id="widget">{article}',
                 f'<div>menu</div><div class="content no-sidebar">{article}</div>',
                 f'<main><h1>Hill</h1><div class="sidebar-layout"><p>x</p>{article}</div></main>',
                 f'<svg width="1"/>{article}<svg><path d="m"/></svg>',
                 f'<div class="ad"/>{article}',
                 f'{article}<div class="related"><article>{"Another story. " * 9}</article></div>'):
        assert pages._best(pages.blocks(page)) == ["The whole story of the hill."], page
    teaser = '<div class="related"><article>Other</article></div>'
    assert pages._best(pages.blocks(f"<div>A long text.</div>{teaser}")) == ["A long text."]
    assert pages._best(pages.blocks('<div class="no-sidebar">Text</div><div class="sidebar">x</div>')) == ["Text"]


def test_an_article_keeps_headings_with_any_id():
    page = ('<article><h2 id="related-work">Related work</h2><section id="search-algorithms"><p class="share">Text.</p>'
            '<div class="share">Share</div></section><div class="related-posts">More</div></article>')
    assert pages._best(pages.blocks(page)) == ["Related work", "Text."]


def test_a_tokenizer_that_cuts_otherwise_encodes_whole_texts(tokenizer):
    path = tokenizer.replace("byte_bpe_50k", "word_bpe_49k")
    words, known = tokens.Encoder(path), Tokenizer.from_file(path)
    for text in ("It's a Word, and 12 more", "plain words here"):
        ids = np.frombuffer(words.encode(text), words.width).tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids
