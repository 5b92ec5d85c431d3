"""Token counts of documents, without making token ids.

A tokenizer cuts a text into pre-tokens and no token spans two of them. Documents are held in
blocks: a block lists its distinct pre-tokens, and for each document how often each of them
occurs. Every distinct pre-token of the corpus is tokenised once, its number of tokens is
joined to the blocks that list it, and a document's count is the sum over its frequencies.
A frequent pre-token is thus one row a block, not one a document. Frequencies are held as
compressed differences, as they are most of what the job stores and shuffles.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from martflow.session import fresh_dir

#: Characters after which a block ends; a document is never split.
BLOCK_CHARS = 16 << 20
#: A space next to other white space, and places before a single space between words.
WIDE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s\s))")
WORD_START = re.compile(r"(?<=\S)(?= \S)")

BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
    ("whole", pa.list_(pa.int64())), ("words", pa.list_(pa.string())),
    ("ends", pa.binary()), ("steps", pa.binary()), ("times", pa.binary())])
BLOCK_DDL = ("block long, doc_ids array<long>, n_bytes array<long>, whole array<long>, "
             "words array<string>, ends binary, steps binary, times binary")
COUNTED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


class PreTokenizer:
    """Cuts texts as a tokenizer file does, and counts the tokens of what it cut."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        settings = json.loads(self.tokenizer.to_str())
        cutting = settings["pre_tokenizer"] or {}
        #: Whether a single space between words always starts a pre-token.
        self.spaced = (settings["normalizer"] is None and cutting.get("type") == "ByteLevel"
                       and cutting.get("use_regex", True) and not cutting["add_prefix_space"])

    def words(self, text: str) -> list[str]:
        """Parts of a text that consist of whole pre-tokens; the text itself if in doubt."""
        if not self.spaced:
            return [text]
        if WIDE_SPACE.search(text):
            return WORD_START.split(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def pre_tokens(self, word: str) -> list[str]:
        if self.spaced and word[:1] == " " and word.isascii() and word[1:].isalpha():
            return ["\u0120" + word[1:]]  # how byte-level tokenizers write a space
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        if not self.tokenizer.pre_tokenizer:
            return [word]
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def whole(self, text: str) -> int | None:
        """The token count of a text that holds an added token, which is cut out first."""
        if any(a in text for a in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return None


@cache
def pre_tokenizer(path: str) -> PreTokenizer:
    """One for all tasks of a Python worker."""
    return PreTokenizer(path)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i4").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i4").astype(np.int64)


def _block(cutter: PreTokenizer, number: int, ids: list, texts: list[str]) -> pa.RecordBatch:
    words, pieces = defaultdict(count().__next__), defaultdict(count().__next__)
    held, times, ends = [], [], []
    whole = [cutter.whole(text) for text in texts]
    for text, known in zip(texts, whole):
        if known is None:
            found = Counter(cutter.words(text))
            held.extend(map(words.__getitem__, found))
            times.extend(found.values())
        ends.append(len(held))
    # From frequencies of words to those of pre-tokens.
    cut = [[pieces[p] for p in cutter.pre_tokens(word)] for word in words]
    sizes = np.array([len(c) for c in cut], np.int64)
    flat = np.array([p for c in cut for p in c], np.int64)
    held = np.array(held, np.int64)
    many = sizes[held]
    after = np.concatenate([[0], np.cumsum(many)])
    first = (np.cumsum(sizes) - sizes)[held]
    listed = sorted(pieces)  # neighbours share letters, which compresses well
    rank = np.zeros(len(listed), np.int64)
    rank[[pieces[p] for p in listed]] = np.arange(len(listed))
    places = rank[flat[np.repeat(first - after[:-1], many) + np.arange(after[-1])]]
    ends = after[np.array(ends)]
    order = np.lexsort([places, np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))])
    return pa.RecordBatch.from_pylist([{
        "block": TaskContext.get().partitionId() << 32 | number, "doc_ids": ids,
        "n_bytes": [len(text.encode()) for text in texts], "whole": whole, "words": listed,
        "ends": ends.astype("<i8").tobytes(), "steps": _packed(np.diff(places[order], prepend=0)),
        "times": _packed(np.repeat(np.array(times, np.int64), many)[order])}], schema=BLOCK)


def _blocks(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter, number, ids, texts, held = pre_tokenizer(path), 0, [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(key)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= BLOCK_CHARS:
                yield _block(cutter, number, ids, texts)
                number, ids, texts, held = number + 1, [], [], 0
    if ids:
        yield _block(cutter, number, ids, texts)


def _sizes(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The token count of each row's word; rows are sorted by word, and each is tokenised once."""
    model, last, n = pre_tokenizer(path).tokenizer.model, None, 0
    for batch in batches:
        sizes = []
        for word in batch["word"].to_pylist():
            if word != last:
                last, n = word, len(model.tokenize(word))
            sizes.append(n)
        yield pa.RecordBatch.from_arrays([batch["block"], batch["place"], pa.array(sizes, pa.int64())],
                                         ["block", "place", "n"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            sizes = np.array(block["sizes"] or [], np.int64) & 0xFFFFFFFF
            places, times = np.cumsum(_unpacked(block["steps"])), _unpacked(block["times"])
            sums = np.concatenate([[0], np.cumsum(sizes[places] * times)])
            counts = np.diff(sums[np.frombuffer(block["ends"], "<i8")], prepend=0).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": block["doc_ids"], "n_bytes": block["n_bytes"],
                "n_tokens": [c if w is None else w for c, w in zip(counts, block["whole"])]}, schema=COUNTED)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (``doc_id``, ``n_bytes``, ``n_tokens``), one for each row of ``docs``.

    ``tokenizer`` is a file of the tokenizers library. Counts are those of its ids without
    special tokens at the ends, and without truncation; a special token's string inside a
    text counts as that token. Missing and empty texts have no tokens. Missing and repeated
    ids are kept as they are, and other columns are not read.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "token-counts")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(partial(_blocks, tokenizer), BLOCK_DDL).write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.parquet(folder)
    # Each pre-token is one row for each block that lists it, however often it occurs there.
    sizes = (blocks.select("block", F.posexplode("words").alias("place", "word"))
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(partial(_sizes, tokenizer), "block long, place int, n long"))
    numbered = F.shiftleft(F.col("place").cast("long"), 32) + F.col("n")
    by_block = sizes.groupBy("block").agg(F.sort_array(F.collect_list(numbered)).alias("sizes"))
    return (blocks.drop("words").join(by_block, "block", "left")
            .mapInArrow(_sums, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Every document's size and token count, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is by default the file of 50,257 byte-level ids in the folder which the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
