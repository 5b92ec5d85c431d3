"""Time parsing and formatting. Sessions are pinned to UTC, so text times are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TIME = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c, fmt: str = TEXT_TIME) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; unparsable text becomes null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def format_time(c, fmt: str = TEXT_TIME) -> Column:
    return F.date_format(_col(c), fmt)


def from_epoch_ms(c) -> Column:
    return F.timestamp_millis(_col(c))


def from_epoch_s(c) -> Column:
    return F.timestamp_seconds(_col(c))


def epoch_micros(c) -> Column:
    return F.unix_micros(_col(c))


def time_bucket(c, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` that holds the timestamp."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(seconds * 1_000_000)).cast("bigint")


def window_text(window_col: str = "window") -> list[Column]:
    """``stt`` and ``edt`` of a window struct as ``yyyy-MM-dd HH:mm:ss`` text."""
    return [format_time(F.col(f"{window_col}.start")).alias("stt"),
            format_time(F.col(f"{window_col}.end")).alias("edt")]
