"""Token-id files with constant-time access by document.

A file holds blocks. A block has its documents' keys in order, their ids back to back as raw
integers, and a minimal perfect hash index: each key's slot holds a fingerprint of the key and
the place of its ids. The hash is a cascade of bit arrays. At each level a key is hashed to a
bit; keys alone on theirs are placed, the others go on to the next, smaller level.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from martflow.session import fresh_dir

#: Ids after which a block ends; a document is never split.
BLOCK_IDS = 1 << 20
#: The key of documents without an id.
NO_ID = -2 ** 63
#: Words whose ids a task remembers.
REMEMBERED = 1_500_000
#: How byte-level tokenizers cut a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space next to other white space.
WIDE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s\s))")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Ids of a text's words under a byte-level tokenizer file, each encoded once.

    A space between two non-space characters always starts a new piece, so the ids of a text
    are those of its parts at such spaces. Texts with other runs of white space, or with a
    special token, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.letter = "H" if self.width == "<u2" else "I"
        settings = json.loads(self.tokenizer.to_str())
        cutting = settings["pre_tokenizer"] or {}
        #: Whether the file cuts texts as ``PIECES`` does; texts of other files are encoded whole.
        self.known = (settings["normalizer"] is None and cutting.get("type") == "ByteLevel"
                      and cutting.get("use_regex", True) and not cutting["add_prefix_space"])

    def _raw(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.letter}", *ids)

    def _piece(self, piece: str) -> bytes:
        shown = piece.encode().decode("latin-1").translate(self.letters)
        return self._raw([t.id for t in self.model.tokenize(shown)])

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            raw = self._piece(" " + word)
        elif word[-1] in ".," and word[:-1].isalpha():
            raw = self[word[:-1]] + self._piece(word[-1])
        else:
            raw = b"".join(map(self._piece, PIECES.findall(" " + word)))
        self[word] = raw
        return raw

    def encode(self, text: str) -> bytes:
        """All ids of a text as raw integers."""
        words = text.split(" ")
        if (not self.known or text[0].isspace() or text[-1].isspace() or WIDE_SPACE.search(text)
                or any(s in text for s in self.special)):
            return self._raw(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > REMEMBERED:
            self.clear()
        first = b"".join(map(self._piece, PIECES.findall(words[0])))
        return first + b"".join(map(self.__getitem__, words[1:]))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that words stay known."""
    return Encoder(path)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> list[bytes]:
    """The bit arrays of a minimal perfect hash over distinct integer keys."""
    levels = []
    while len(keys):
        size = 8 * (len(keys) // 5 + 1)
        bit = _mix(keys, len(levels)) % np.uint64(size)
        alone = np.bincount(bit.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[bit.astype(np.int64)]]
    return levels


def slots(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Each key's slot; -1, or a slot with another fingerprint, for keys not indexed."""
    out, before = np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for seed, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8))
        bit = (_mix(keys[left], seed) % np.uint64(len(bits))).astype(np.int64)
        rank, here = np.cumsum(bits, dtype=np.int64), bits[bit] == 1
        out[left[here]] = before + rank[bit[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """What a slot stores to tell its key from others."""
    return (_mix(keys, 1 << 20) & np.uint64(0xFFFFFFFF)).astype("<u4")


BLOCK = ("part int, number int, width string, n_ids long, keys binary, levels array<binary>, "
         "fingerprints binary, places binary, ends binary, ids binary")


def _block(number: int, width: str, keys: list[int], raw: list[bytes]) -> dict:
    keys = np.array(keys, "<i8")
    ends = np.cumsum([len(r) for r in raw]) // np.dtype(width).itemsize
    distinct, first = np.unique(keys, return_index=True)
    levels = build_index(distinct)
    slot, places = slots(levels, distinct), np.zeros((len(distinct), 2), "<i8")
    places[slot] = np.stack([np.concatenate([[0], ends])[first], ends[first]], axis=1)
    marks = np.zeros(len(distinct), "<u4")
    marks[slot] = fingerprints(distinct)
    return {"part": TaskContext.get().partitionId(), "number": number, "width": width,
            "n_ids": int(ends[-1]), "keys": keys.tobytes(), "levels": levels,
            "fingerprints": marks.tobytes(), "places": places.tobytes(),
            "ends": ends.astype("<i8").tobytes(), "ids": b"".join(raw)}


def _encode(path: str, end_id: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words, number = encoder(path), 0
    end = np.array([end_id], words.width).tobytes()
    keys, raw, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"].tolist(), batch["text"]):
            keys.append(key)
            raw.append(words.encode(text) + end if text else end)
            held += len(raw[-1])
            if held >= BLOCK_IDS * len(end):
                yield pd.DataFrame([_block(number, words.width, keys, raw)])
                keys, raw, held, number = [], [], 0, number + 1
    if keys:
        yield pd.DataFrame([_block(number, words.width, keys, raw)])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all documents to a new folder, in ascending ``doc_id`` order.

    Every document ends with ``end_id``; missing and empty texts consist of it alone. If a
    ``doc_id`` is repeated, all its texts are written and the index finds the first. Missing ids
    come first, under the key ``NO_ID``.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    (docs.select(key.alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInPandas(partial(_encode, tokenizer, end_id), BLOCK)
     .write.option("compression", "zstd").parquet(folder))


def look_up(block: pd.Series, keys: np.ndarray) -> list[np.ndarray | None]:
    """The ids of each key in a block, or None for keys that it doesn't hold."""
    slot = slots(list(block["levels"]), keys)
    marks = np.frombuffer(block["fingerprints"], "<u4")
    places = np.frombuffer(block["places"], "<i8").reshape(-1, 2)
    known = (slot >= 0) & (marks[slot] == fingerprints(keys))
    ids = np.frombuffer(block["ids"], block["width"])
    return [ids[places[s, 0]:places[s, 1]] if k else None for s, k in zip(slot, known)]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, block in batch.iterrows():
            keys = np.frombuffer(block["keys"], "<i8")
            ids = look_up(block, keys)
            # The index knows the first text of a repeated key; the others are read by place.
            ends, held = np.frombuffer(block["ends"], "<i8"), np.frombuffer(block["ids"], block["width"])
            for i in np.flatnonzero(keys[1:] == keys[:-1]) + 1:
                ids[i] = held[ends[i - 1]:ends[i]]
            sizes = np.array([len(x) for x in ids], np.int64)
            yield pd.DataFrame({
                "part": block["part"], "number": block["number"], "doc_id": keys,
                "inside": np.cumsum(sizes) - sizes, "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum, read back through the index."""
    blocks = spark.read.parquet(folder)
    order = Window.orderBy("part", "number")  # one row a block
    starts = blocks.select("part", "number", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("before"))
    rows = blocks.mapInPandas(
        _read, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "number"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids, then report what the files hold.

    ``tokenizer`` is a byte-level tokenizer file, by default that of 50,257 ids in the folder
    which the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer)
    return read_digests(spark, folder)
