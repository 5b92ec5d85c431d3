"""Remove long byte strings that occur more than once in a corpus.

Whether a string of ``LENGTH`` bytes repeats could be read off a sorted list of all suffixes, but
that list is many times the corpus. Here only strings that may repeat are compared. Every window
of ``LENGTH`` bytes has a mark: the least hash of the short strings in it. Equal windows have
equal marks, and neighbouring windows mostly share theirs, so a text falls into stretches of
windows with one mark. A stretch that occurs twice repeats as a whole. Only where a mark repeats
but a stretch does not, at the edges of copied passages, are single windows compared. These are
counted by hash over the whole corpus, after those whose middle occurs only once are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martflow.llm.common import settle

LENGTH = 200
#: Bytes of the short strings whose hashes mark a window.
SHORT = 32
#: Neighbouring windows that are first looked up together, by the bytes that all of them hold.
TOGETHER = 22
#: Bytes hashed at once; the tables of powers below are as long.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + LENGTH + 1, base % 2 ** 64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2 ** 64))


def window_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place at which so many are left."""
    out = []
    for at in range(0, max(len(text) - size + 1, 0), PIECE):
        part = np.frombuffer(text[at:at + PIECE + size - 1], np.uint8).astype(np.uint64)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _UP[:len(part)], out=sums[1:])
        h = (sums[size:] - sums[:-size]) * _DOWN[:len(part) - size + 1]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        out.append(h ^ (h >> np.uint64(32)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring hashes."""
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(hashes)] = hashes
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(hashes) - width + 1], ahead[width - 1:len(hashes)])


class Stretches:
    """A text's stretches: first and last window, mark, content hash, and whether a mark
    occurs in one twice, as in a text that repeats itself at once."""

    def __init__(self, text: bytes) -> None:
        if len(text) < LENGTH:
            self.first = self.last = np.zeros(0, np.int64)
            self.mark = self.content = self.windows = np.zeros(0, np.int64)
            self.twice = np.zeros(0, bool)
            return
        short = window_hashes(text, SHORT)
        marks = _least(short, LENGTH - SHORT + 1)
        self.first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        self.last = np.append(self.first[1:], len(marks)) - 1
        self.mark = marks[self.first].view(np.int64)
        windows = window_hashes(text, LENGTH)
        # Windows this far apart or less hold all bytes of a stretch; their sum names it.
        mixed = (windows[self.first] * np.uint64(31) ^ windows[self.last]) * np.uint64(_BASE)
        sizes = self.last - self.first
        for i in np.flatnonzero(sizes > LENGTH):
            digest = hashlib.blake2b(text[self.first[i]:self.last[i] + LENGTH], digest_size=8)
            mixed[i] = int.from_bytes(digest.digest(), "little")
        self.windows = windows.view(np.int64)
        self.content = (mixed + sizes.astype(np.uint64)).view(np.int64)
        slides = np.zeros(len(marks), bool)
        slides[:-1] = (short[:len(marks) - 1] == marks[:-1]) & (marks[1:] == marks[:-1])
        self.twice = np.logical_or.reduceat(slides, self.first)


def _bytes(texts: pd.Series) -> Iterator[bytes]:
    return ((t or "").encode() for t in texts)


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            found = [Stretches(t) for t in _bytes(part["text"])]
            if found:
                yield pd.DataFrame({
                    "content": np.concatenate([s.content for s in found]),
                    "mark": np.concatenate([s.mark for s in found]),
                    "doc": np.repeat(part["doc"].to_numpy(), [len(s.mark) for s in found]),
                    "twice": np.concatenate([s.twice for s in found])})


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The marks and bytes of each text's stretches whose windows must be compared one by one."""
    for batch in batches:
        rows = []
        for doc, text, edges in zip(batch["doc"], _bytes(batch["text"]), batch["edges"]):
            s = Stretches(text)
            # Stretches with one content repeat as a whole; one of them is enough to compare with.
            content, found = np.unique(s.content, return_index=True)
            found = found[np.isin(content, edges)]
            rows.append((doc, s.mark[found],
                         [text[s.first[i]:s.last[i] + LENGTH] for i in found]))
        yield pd.DataFrame(rows, columns=["doc", "marks", "parts"])


def _middles(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """Of some texts' stretches: each window's hash, its row, and place and hash of its middle.

    The middle is what a window shares with its neighbours that have their first marking string
    at about the same distance. It depends on the window's bytes only, so equal windows have
    equal middles.
    """
    held = [(row, m, p) for row, (marks, parts) in enumerate(zip(batch["marks"], batch["parts"]))
            for m, p in zip(marks, parts)]
    at = 0
    while at < len(held):
        end, size = at, 0
        while end < len(held) and size < PIECE:
            size += len(held[end][2])
            end += 1
        rows, marks, parts = zip(*held[at:end])
        at, sizes = end, np.array([len(p) for p in parts])
        text = b"".join(parts)
        short = window_hashes(text, SHORT).view(np.int64)
        places = np.arange(len(short))
        marked = np.where(short == np.repeat(np.array(marks, np.int64), sizes)[:len(short)],
                          places, len(text))
        following = np.minimum.accumulate(marked[::-1])[::-1]
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        windows = np.flatnonzero(left >= LENGTH)
        ahead = following[windows] - windows
        middle = windows + ahead % TOGETHER
        yield (window_hashes(text, LENGTH)[windows].view(np.int64),
               np.repeat(np.array(rows), sizes)[windows], middle,
               window_hashes(text, LENGTH - TOGETHER + 1)[middle].view(np.int64))


def _counted(keys: np.ndarray, rows: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
    """Each text's distinct keys, and how often it has them."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return pd.DataFrame({"key": keys[first], "doc": docs[rows[first]],
                         "n": np.diff(first, append=len(keys))})


def _middle_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for _, row, place, middle in _middles(batch):
            one = np.flatnonzero(np.diff(place, prepend=-1))
            yield _counted(middle[one], row[one], docs)


def _window_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows whose middles occur more than once."""
    for batch in batches:
        docs = batch["doc"].to_numpy()
        again = np.unique(np.concatenate([np.zeros(0, np.int64), *batch["again"]]))
        for window, row, _, middle in _middles(batch):
            found = np.isin(middle, again)
            yield _counted(window[found], row[found], docs)


def _again(keys: DataFrame) -> DataFrame:
    """Per document, those of its keys that occur more than once in all.

    Counts are summed before they are exchanged, and the join has one row for a key on its other
    side, so a key that most documents have can be split between tasks.
    """
    repeated = keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    return keys.select("key", "doc").join(repeated, "key", "left_semi").groupBy("doc").agg(
        F.collect_set("key").alias("again"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, whole, again in zip(
                batch["doc"], _bytes(batch["text"]), batch["whole"], batch["again"]):
            edges = np.zeros(len(text) + 1, np.int64)
            if whole is not None or again is not None:
                s = Stretches(text)
                if whole is not None:
                    i = np.isin(s.content, whole)
                    np.add.at(edges, s.first[i], 1)
                    np.add.at(edges, s.last[i] + LENGTH, -1)
                if again is not None:
                    i = np.flatnonzero(np.isin(s.windows, again))
                    edges[i] += 1
                    edges[i + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc, len(text), len(text) - len(kept),
                         int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0,
                         kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of strings of ``LENGTH`` that start anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    remaining bytes; a cut may fall inside a character. Texts are judged as they come in, so all
    copies of a string go. Missing texts are empty, and repeated rows are copies like any others.
    Equal strings are told by 64-bit hashes. A missing ``doc_id`` comes back as -1.
    """
    # Never null, so that Spark adds no filter and one exchange of the texts serves both joins.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), "text")
    marked = settle(_marked(docs.mapInPandas(
        _stretches, "content long, mark long, doc long, twice boolean")))
    texts = docs.join(marked, "doc", "left")
    # Dealt out by document here, so that one exchange serves all that reads the edges.
    edges = texts.where(F.size("edges") > 0).select("doc", "text", "edges").mapInPandas(
        _edges, "doc long not null, marks array<long>, parts array<binary>").repartition("doc")
    middles = _again(edges.mapInPandas(_middle_keys, "key long, doc long, n long"))
    windows = _again(edges.join(middles, "doc").mapInPandas(
        _window_keys, "key long, doc long, n long"))
    return texts.join(windows, "doc", "left").select("doc", "text", "whole", "again").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _marked(stretches: DataFrame) -> DataFrame:
    """Per document: its stretches that repeat as a whole, and those to compare by window."""
    contents = stretches.groupBy("content").agg(
        F.max("mark").alias("mark"), F.count("*").alias("n"), F.max("twice").alias("twice"),
        F.min("doc").alias("one"))
    # Marks under which a stretch occurs once, but single windows may still repeat. All columns
    # are read here and below, so that Spark counts the stretches once for both.
    open_marks = contents.groupBy("mark").agg(
        F.count("content").alias("contents"), F.min("n").alias("least"),
        F.max("twice").alias("again"), F.max("one").alias("last"), F.max("content").alias("top")).where(
        "least = 1 and (contents > 1 or again)").select(
        "mark", F.expr("last is not null and top is not null").alias("open"))
    known = contents.join(open_marks, "mark", "left").where(
        "n > 1 or open or (open and twice)").select(
        "content", (F.col("n") > 1).alias("whole"), F.when(F.col("open"), F.col("one")).alias("one"))
    # Of a stretch that occurs often, one copy stands for all in the comparison of windows.
    return stretches.select("doc", "content").join(known, "content").groupBy("doc").agg(
        F.collect_set(F.when(F.col("whole"), F.col("content"))).alias("whole"),
        F.collect_set(F.when(F.col("one") == F.col("doc"), F.col("content"))).alias("edges"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
