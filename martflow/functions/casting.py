"""Lenient casts for values that arrive as JSON numbers or as quoted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Amount as DECIMAL(18,2), half-up; text that is not a number becomes null."""
    return _col(c).try_cast(MONEY)


def to_id(c) -> Column:
    """Integer id from a number or quoted text; anything else becomes null."""
    return _col(c).try_cast("bigint")


def to_int(c) -> Column:
    return _col(c).try_cast("int")
