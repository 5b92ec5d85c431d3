"""Toxicity of texts by a weighted grammar over clauses.

Small transducers read a clause word by word: a lexicon of insults, learned with weights from
labelled rows, verbs of threat, words for the person addressed, negations and verbs of reported
speech. Composed, they give the clause one weight. A direct insult counts in full, more if it is
aimed at someone, less if it is reported, and least if it is denied. A threat against someone
counts like the heaviest insult. A document's score is a logistic function, fitted to labelled
rows, of its heaviest clause and of all clauses together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martflow.llm.common import plain_words, settle

#: Labelled rows that the grammar is learned from at most: those with the smallest id hashes.
TRAINING_ROWS = 30_000
#: Toxic rows in which a lexicon entry must occur at least.
LEAST_ROWS = 4

CLAUSE_END = re.compile(r"[.,;:!?\n|]+")

#: Word classes of the grammar, in English, German, French and Spanish.
TARGET, DENIAL, REPORT, THREAT = 1, 2, 3, 4
CLASSES = {word.encode(): kind for kind, words in (
    (TARGET, "you your yours yourself they them their he him she her people "
             "du dich dir dein deine euch ihr tu toi ton ta vous votre tus ti usted ustedes"),
    (DENIAL, "not no never nobody isn aren wasn don doesn nicht kein keine nie ne jamais nunca"),
    (REPORT, "said says say called calls wrote writes quoted claims claimed reported allegedly "
             "sagte sagt nannte schrieb dit disait dijo escribe"),
    (THREAT, "kill hurt beat destroy punish attack burn töten schlagen tuer frapper matar golpear"),
) for word in words.split()}

#: States of the context transducer and where each word class leads from them. Every clause
#: starts plain; a denial inside reported speech leaves it reported.
PLAIN, DENIED, REPORTED = 0, 1, 2
#: How much an insult counts in each state, and how much more in a clause that addresses someone.
COUNTS, AIMED = {PLAIN: 1.0, DENIED: 0.1, REPORTED: 0.3}, 1.2
MOVES = {(PLAIN, DENIAL): DENIED, (PLAIN, REPORT): REPORTED, (DENIED, REPORT): REPORTED}


def forms(word: bytes) -> list[bytes]:
    """The lexicon's entries for a word: the word itself, and beginnings of four letters or more."""
    text = word.decode()
    return [word + b"$", *(text[:n].encode() for n in range(4, min(len(text), 8) + 1))]


class Grammar(dict):
    """The composed transducers. As a dictionary it holds the insult weight of words seen."""

    def __init__(self, lexicon: dict[bytes, float]) -> None:
        super().__init__()
        self.lexicon = lexicon
        self.threat = max(lexicon.values(), default=0.0)

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        weight = self[word] = max((self.lexicon.get(f, 0.0) for f in forms(word)), default=0.0)
        return weight

    def clause(self, words: list[bytes]) -> float:
        """The weight of one clause."""
        state, aimed, threat, heaviest = PLAIN, False, False, 0.0
        for word in words:
            kind = CLASSES.get(word, 0)
            state = MOVES.get((state, kind), state)
            aimed |= kind == TARGET
            threat |= kind == THREAT and state == PLAIN
            heaviest = max(heaviest, self[word] * COUNTS[state])
        if aimed and threat:
            heaviest = max(heaviest, self.threat)
        return heaviest * AIMED if aimed else heaviest

    def read(self, text: str | None) -> list[float]:
        """The heaviest clause of a text, and the logarithm of all clauses' sum."""
        words = plain_words(text)
        if not any(map(self.__getitem__, words)) and THREATS.isdisjoint(words):
            return [0.0, 0.0]
        weights = [self.clause(plain_words(clause)) for clause in CLAUSE_END.split(text)]
        return [max(weights), float(np.log1p(sum(weights)))]


THREATS = {w for w, kind in CLASSES.items() if kind == THREAT}


def _count(known: set[bytes] | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of a task's rows each lexicon form occurs; ``known`` limits the forms."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            found = {f for w in set(plain_words(text)) for f in forms(w)}
            counts.update(found if known is None else found & known)
    yield pd.DataFrame({"form": list(counts), "docs": list(counts.values())})


def learn_lexicon(rows: DataFrame, least: int = LEAST_ROWS) -> dict[bytes, float]:
    """Weights of the word forms that mark toxic rows, as log odds against the other rows.

    ``rows`` has ``text`` and ``toxic``. A form counts if it occurs in ``least`` toxic rows or
    more, is ten times as frequent there as elsewhere, and would hardly be so by chance: a
    likelihood ratio is held against the number of forms tried.
    """
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    count = lambda label, known: {bytes(r["form"]): r["docs"] for r in rows.where(
        F.col("toxic") == label).select("text").coalesce(8).mapInPandas(
        partial(_count, known), "form binary, docs long").groupBy("form").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= (least if known is None else 1)).collect()}
    held = count(1, None)
    others = count(0, set(held))
    odds = {f: np.log((n + 0.5) / (toxic + 1)) - np.log((others.get(f, 0) + 0.5) / (clean + 1))
            for f, n in held.items()}
    share = (toxic + 1) / (toxic + clean + 2)
    doubt = np.log(len(held) + 1) + 3

    def surprise(n: int, m: int) -> float:
        part = n / (n + m)
        return n * np.log(part / share) + (m * np.log((1 - part) / (1 - share)) if m else 0)

    return {f: float(w) for f, w in odds.items()
            if w > np.log(10) and surprise(held[f], others.get(f, 0)) > doubt}


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge, weights = penalty * np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def _features(lexicon: dict[bytes, float], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grammar = Grammar(lexicon)
    for batch in batches:
        yield pd.DataFrame({"toxic": batch["toxic"], "features": [grammar.read(t) for t in batch["text"]]})


def _score(lexicon: dict[bytes, float], weights: np.ndarray,
           batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grammar = Grammar(lexicon)
    for batch in batches:
        features = np.array([grammar.read(t) for t in batch["text"]]).reshape(-1, 2)
        linear = np.clip(features @ weights[:-1] + weights[-1], -30, 30)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-linear))})


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are never learned from: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame,
          most: int = TRAINING_ROWS) -> tuple[dict[bytes, float], np.ndarray]:
    """The lexicon and the score's weights, from at most ``most`` labelled rows.

    Four fifths of the rows give the lexicon, the rest the weights, so that those do not trust
    entries that only fit the rows they were found in. Without labelled rows every score is 0.5.
    """
    sample = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = settle(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) > 0).alias("lexical")))
    lexicon = learn_lexicon(rows.where("lexical"))
    found = rows.where("not lexical").select("text", "toxic").mapInPandas(
        partial(_features, lexicon), "toxic int, features array<double>").collect()  # bounded
    return lexicon, fit(np.array([r["features"] for r in found]).reshape(-1, 2),
                        np.array([r["toxic"] for r in found], float))


def score(docs: DataFrame, lexicon: dict[bytes, float], weights: np.ndarray) -> DataFrame:
    """Rows (``doc_id``, ``score``) for every whole text. Missing and empty ones get the score of a
    text without insults, equal texts equal scores, and an empty table no rows."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_score, lexicon, weights), "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn from the labels, then score every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    learned = learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, *learned).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
