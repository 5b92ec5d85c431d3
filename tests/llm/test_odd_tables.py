"""Every job on tables with columns named like its own, missing values, or no rows."""

import pytest
from martflow.llm import (decontamination, licenses, mixing, pages, quality, repeats, sharding,
                          simhash, tokens)

#: Names that the jobs use for columns of their own.
NAMES = ["row", "measured", "failed", "times", "size", "key", "range", "target", "part", "fp",
         "component_id", "shard", "slot", "unit", "hits", "items", "n_words", "labels", "kept", "page", "host"]
JOBS = {
    "quality": quality.keep_good,
    "near_copies": simhash.keep_one_of_each,
    "leaks": lambda docs: decontamination.drop_contaminated(
        docs, docs.sparkSession.createDataFrame([(1, "not in there"), (None, None)], "item_id int, text string")),
    "mix": mixing.mix,
    "shards": sharding.shard_rows,
    "licences": licenses.scan_licenses,
    "repeats": repeats.remove_repeats,
}
#: Rows left of the five made-up documents below.
LEFT = {"quality": 2, "near_copies": 3}


@pytest.fixture(scope="module")
def odd(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(i, t, None, s, None, *["x"] * len(NAMES)) for i, (t, s) in enumerate(
        [(None, None), ("", "a"), (text, None), (text, "a"), ("short", "b")])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{n}` string" for n in NAMES))


@pytest.mark.parametrize("name", JOBS)
def test_clashing_names_and_empty_tables(odd, name):
    found = JOBS[name](odd)
    if name in ("quality", "near_copies", "leaks", "mix"):
        assert found.columns == odd.columns
    if name != "mix":
        assert found.count() == LEFT.get(name, 5)
    assert JOBS[name](odd.limit(0)).count() == 0


def test_token_files_of_an_odd_and_an_empty_table(spark, odd, tokenizer, tmp_path):
    for n, docs in enumerate((odd, odd.limit(0))):
        tokens.write_tokens(docs, f"{tmp_path}/{n}", tokenizer)
        assert tokens.read_digests(spark, f"{tmp_path}/{n}").count() == docs.count()


def test_pages_with_clashing_names(odd):
    found = pages.main_texts(odd.selectExpr("doc_id as page_id", "source as url", "text as html", "host", "page", "row"))
    assert found.columns == ["page_id", "url", "text"] and found.count() == 5
