"""Find licences in texts with a positional index of rare licence words.

A licence is a known wording with phrases that it must contain. Its words are ranked by how few
licences share them. In a text, the rarest of a licence's words that the text holds are looked up;
each place says where the wording would start, and the starts that these words agree on are compared
word by word. A licence counts if all its phrases stand in the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martflow.llm.common import chunks, plain_words
from martflow.llm.license_texts import LICENSES

#: Phrases that are reported with their places: label and words.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: How many of a passage's rarest words are looked up in a text.
LOOKED_UP = 4


class Passage:
    """Words that stand one after the other, as numbers, and where each stands, rarest first."""

    def __init__(self, numbers: list[int], rank: dict[int, float]) -> None:
        self.words = np.array(numbers, np.int32)
        self.rarest = {n: np.flatnonzero(self.words == n) for n in sorted(set(numbers), key=rank.get)}

    def find(self, text: np.ndarray, places: dict[int, np.ndarray]) -> np.ndarray:
        """All starts of the whole passage, found by its rarest word."""
        word, offsets = next(iter(self.rarest.items()))
        starts = places.get(word, np.zeros(0, np.int64)) - offsets[0]
        starts = starts[(starts >= 0) & (starts + len(self.words) <= len(text))]
        for i, number in enumerate(self.words):
            starts = starts[text[starts + i] == number]
        return starts

    def most_in_place(self, text: np.ndarray, places: dict[int, np.ndarray], begin: int, end: int) -> int:
        """How many words stand in place at the best start in ``text[begin:end]``.

        Two of the rarest words must agree on a start, unless the text holds only one word.
        """
        starts = []
        for word, offsets in self.rarest.items():
            at = places.get(word, np.zeros(0, np.int64))
            at = at[np.searchsorted(at, begin):np.searchsorted(at, end)]
            if len(at):
                starts.append(np.unique(at[:, None] - offsets))
                if len(starts) == LOOKED_UP:
                    break
        if not starts:
            return 0
        found, agree = np.unique(np.concatenate(starts), return_counts=True)
        found = found[agree >= min(2, len(starts))]
        if not len(found):
            return 0
        in_place = np.zeros(len(found), np.int32)
        for i, number in enumerate(self.words):
            at = found + i  # a cut passage may start before its text or end after it
            in_place += (at >= begin) & (at < end) & (text[np.clip(at, begin, end - 1)] == number)
        return int(in_place.max())


class Index:
    """The words, phrases and wordings of licences, prepared for the search."""

    def __init__(self, licenses: Iterable[tuple[str, tuple[str, ...], str]]) -> None:
        split = [(label, [plain_words(p) for p in phrases],
                  [w for part in re.split(r"\n\s*\n", text) if (w := plain_words(part))])
                 for label, phrases, text in licenses]
        base = {label: plain_words(p) for label, p in PHRASES.items()}
        held = Counter(w for _, phrases, parts in split for w in {w for p in phrases + parts for w in p})
        self.numbers = {w: n for n, w in enumerate(sorted({*held, *(w for p in base.values() for w in p)}), 1)}
        common = {n: held[w] for w, n in self.numbers.items()}

        def passage(words: list[bytes], first: Iterable[bytes] = ()) -> Passage:
            """``first`` are words of required phrases, which a text is known to hold together."""
            first = {self.numbers[w] for w in first}
            return Passage([self.numbers[w] for w in words],
                           {n: (n not in first, count) for n, count in common.items()})

        self.base = {label: passage(words) for label, words in base.items()}
        self.licenses = [
            (label, [passage(p) for p in phrases],
             [passage(part, [w for p in phrases if b" ".join(p) in b" ".join(part) for w in p]) for part in parts])
            for label, phrases, parts in split]

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The licence word at each place of the joined texts, or 0, and where each text ends.

        A zero ends every text, so that no phrase is found across two.
        """
        number, out, ends = self.numbers.get, [], []
        for text in texts:
            out += [number(w, 0) for w in plain_words(text)]
            out.append(0)
            ends.append(len(out))
        return np.array(out, np.int32), np.array(ends, np.int64)


def _scan(index: Index, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for texts in chunks(batch["text"]):
            words, ends = index.read(texts)
            begins = np.concatenate([[0], ends[:-1]])
            held = np.flatnonzero(words)
            held = held[np.argsort(words[held], kind="stable")]
            numbers, first_of = np.unique(words[held], return_index=True)
            places = dict(zip(numbers.tolist(), np.split(held, first_of[1:])))

            n_base = np.zeros(len(texts), np.int64)
            first = np.full(len(texts), np.iinfo(np.int64).max)
            last = np.full(len(texts), -1)
            base, labels = ([set() for _ in texts] for _ in range(2))
            score = np.zeros(len(texts))
            for label, phrase in index.base.items():
                starts = phrase.find(words, places)
                owner = np.searchsorted(ends, starts, "right")
                np.add.at(n_base, owner, 1)
                np.minimum.at(first, owner, starts - begins[owner])
                np.maximum.at(last, owner, starts - begins[owner])
                for t in set(owner.tolist()):
                    base[t].add(label)
                    labels[t].add(label)
            for label, phrases, parts in index.licenses:
                size = sum(len(p.words) for p in parts)
                verified = set.intersection(*(
                    set(np.searchsorted(ends, p.find(words, places), "right").tolist()) for p in phrases))
                for t in verified:
                    labels[t].add(label)
                    in_place = sum(p.most_in_place(words, places, begins[t], ends[t] - 1) for p in parts)
                    score[t] = max(score[t], in_place / size)
            part = batch.iloc[at:at + len(texts)]
            at += len(texts)
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "n_words": ends - begins - 1,
                "n_base": n_base,
                "first_word": pd.Series(first, dtype="Int64").where(n_base > 0),
                "last_word": pd.Series(last, dtype="Int64").where(n_base > 0),
                "base_labels": [",".join(sorted(x)) for x in base],
                "labels": [",".join(sorted(x)) for x in labels], "score": score})


def scan_licenses(docs: DataFrame,
                  licenses: Iterable[tuple[str, tuple[str, ...], str]] = LICENSES) -> DataFrame:
    """Licence phrases and licences in every whole text of ``docs`` (``doc_id``, ``text``).

    ``licenses`` are labels, phrases that a text must contain, and wordings, such as whole licence
    texts read from files; blank lines part a wording into passages that are placed one by one.

    ``n_base`` counts all places of the base phrases, ``first_word`` and ``last_word`` are the
    first and last of them. ``labels`` has every licence whose phrases all occur, ``score`` is the
    share of words in place in the most complete licence. Missing and empty texts have no words
    and no labels; repeated rows give repeated results.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_scan, Index(licenses)), "doc_id long, n_words long, n_base long, first_word long, "
        "last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
