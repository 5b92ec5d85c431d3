"""Find benchmark passages in documents by multi-pattern search with block shift tables.

The patterns are runs of words: every window of ten consecutive words of a benchmark item, or a
shorter item as a whole. All patterns of one length share a shift table. It holds each block of
up to three words that occurs in a pattern, with the places at which it does, so a document
needs a look only at every eighth word: an occurrence cannot pass between two looks. Blocks are
found by their hashes, and the patterns of a matching block are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from martflow.llm.common import chunks, plain_words, settle

WINDOW = 10
#: Benchmark words searched for at once, which bounds the patterns in memory: about 400 MB to build
#: and 120 MB in every task. A larger benchmark takes more passes over the documents.
PASS_WORDS = 1 << 19
#: Windows of an item that stay together; a longer item is spread over passes.
PIECE = 1 << 12

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _hash_blocks(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(width):
        out = (out + words[starts + i]) * _FACTORS[i]
        out ^= out >> np.uint64(29)
    return out


class ShiftTable:
    """The patterns of one length and their blocks, sorted by hash."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns, self.length = patterns, patterns.shape[1]
        self.block = min(3, self.length)
        self.shift = self.length - self.block + 1
        flat = patterns.ravel()
        first = np.arange(len(patterns)) * self.length
        hashes = np.concatenate([_hash_blocks(flat, first + i, self.block)
                                 for i in range(self.shift)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.place, self.pattern = np.divmod(order, len(patterns))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and pattern of every occurrence in an array of word numbers."""
        looks = np.arange(0, max(0, len(words) - self.block + 1), self.shift)
        hashes = _hash_blocks(words, looks, self.block)
        low = np.searchsorted(self.hashes, hashes, "left")
        found = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
        low, looks = low[found], looks[found]
        counts = np.searchsorted(self.hashes, hashes[found], "right") - low
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        start, pattern = np.repeat(looks, counts) - self.place[entry], self.pattern[entry]
        for i in range(self.length):
            inside = (start >= 0) & (start + self.length <= len(words))
            start, pattern = start[inside], pattern[inside]
            same = words[start + i] == self.patterns[pattern, i]
            start, pattern = start[same], pattern[same]
        return start, pattern


class Patterns:
    """All windows of some benchmark items: word numbers, shift tables, and each window's items."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i:i + window])].add(str(item_id))
        by_length = defaultdict(list)
        for run in owners:
            by_length[len(run)].append(run)
        self.tables = [ShiftTable(np.array(runs, np.uint64)) for runs in by_length.values()]
        self.owners = [[owners[run] for run in runs] for runs in by_length.values()]

    def mark(self, texts: list[str | None]) -> tuple[list[int], list[np.ndarray], list[set[str]]]:
        """Per text: its number of words, the words inside occurrences, and the items found."""
        number, words, ends = self.numbers.get, [], []
        for text in texts:
            words += [number(w, 0) for w in plain_words(text)]
            words.append(0)  # no pattern has a zero, so none matches across texts
            ends.append(len(words))
        array, edges = np.array(words, np.uint64), np.zeros(len(words) + 1, np.int64)
        items: list[set[str]] = [set() for _ in texts]
        for table, owners in zip(self.tables, self.owners):
            start, pattern = table.search(array)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + table.length, -1)
            text_of = np.searchsorted(ends, start, "right")
            for t, p in set(zip(text_of.tolist(), pattern.tolist())):
                items[t] |= owners[p]
        hit = np.cumsum(edges) > 0
        begins = [0, *ends[:-1]]
        return ([e - b - 1 for b, e in zip(begins, ends)],
                [np.flatnonzero(hit[b:e]) for b, e in zip(begins, ends)], items)


def _pieces(window: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Items in pieces of ``PIECE`` windows; neighbours share words, so that no window is cut."""
    for batch in batches:
        rows = []
        for item, text in zip(batch["item"], batch["text"]):
            words = plain_words(text)
            for i in range(0, max(1, len(words) - window + 1), PIECE):
                piece = words[i:i + PIECE + window - 1]
                rows.append((item, b" ".join(piece).decode(), len(piece)))
        yield pd.DataFrame(rows, columns=["item", "text", "n_words"])


def search_passes(docs: DataFrame, benchmark: DataFrame, window: int,
                  search: Callable[[DataFrame, Broadcast, bool], DataFrame]) -> DataFrame:
    """Apply ``search`` to ``docs`` with the benchmark's patterns, ``PASS_WORDS`` words at a time.

    ``search`` also learns whether the pass is the last. Each pass is computed before the next
    one's patterns are built, so one set of them is in memory at a time.
    """
    items = settle(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                                    "text").mapInPandas(
        partial(_pieces, window), "item string, text string, n_words long"))
    passes = 1 + (items.agg(F.sum("n_words")).first()[0] or 0) // PASS_WORDS
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n)
        patterns = docs.sparkSession.sparkContext.broadcast(
            Patterns(rows.select("item", "text").toLocalIterator(), window))
        docs = search(docs, patterns, n == passes - 1)
        if n < passes - 1:
            docs = settle(docs)
            patterns.destroy()
    return docs


def _mark(patterns: Broadcast, keep_text: bool,
          batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(batch["text"].to_pylist()):
            part = batch.slice(at, len(texts))
            at += len(texts)
            counts, hits, items = patterns.value.mark(texts)
            hits = [np.union1d(h, old).astype(np.int32) if old else h.astype(np.int32)
                    for h, old in zip(hits, part["hits"].to_pylist())]
            items = [sorted({*new, *old}) for new, old in zip(items, part["items"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["text"] if keep_text else pa.nulls(len(texts), pa.string()),
                 pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["row", "text", "n_words", "hits", "items"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (``row``, ``n_words``, ``hits``, ``items``) for every document.

    ``row`` is the document's ``doc_id``; ``hits`` are the places of its words inside
    occurrences, ``items`` the text forms of the item ids whose windows occur, sorted. Missing
    and empty texts have no words; benchmark items without words match nothing, and those without
    an id go by an empty text.
    """
    state = docs.select(F.col("doc_id").alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    return search_passes(state, benchmark, window, lambda rows, patterns, last: rows.mapInArrow(
        partial(_mark, patterns, not last), rows.schema)).drop("text")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each document consists of benchmark passages, and of which items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        F.col("row").alias("doc_id"), "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def _clean(patterns: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for texts in chunks(batch["text"].to_pylist()):
            keep += [len(h) == 0 for h in patterns.value.mark(texts)[1]]
        yield batch.filter(pa.array(keep, pa.bool_()))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns.

    Repeated rows are judged alike. An empty benchmark keeps everything.
    """
    return search_passes(docs, benchmark, window, lambda rows, patterns, last: rows.mapInArrow(
        partial(_clean, patterns), rows.schema))
