"""Helpers that several corpus operators share: word splitting on bytes, and one place
that cuts a job's lineage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from martflow.session import shared_dir

_LETTERS_AND_DIGITS = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A
    else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
    else 0x20
    for b in range(256))

#: Java pattern of one white-space character: space, tab, line breaks, form feed.
SPACE = r"[ \t-\r]"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode().translate(_LETTERS_AND_DIGITS).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space."""
    return (text or "").encode().lower().split()


def chunks(texts: Iterable[str | None], limit: int = 4 << 20) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``limit`` characters, which bounds a task's memory.

    No text is cut: one longer than the limit makes a list of its own.
    """
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= limit:
            yield part
            part, held = [], 0
    if part:
        yield part


def settle(df: DataFrame) -> DataFrame:
    """Compute a result that is read several times once, in the shared checkpoint folder.

    Later stages then survive lost executors without repeating the work before.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
