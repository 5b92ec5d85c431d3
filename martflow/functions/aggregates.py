"""User-defined pandas aggregates (grouped-aggregate pandas UDFs).

Each returns a partial moment of a group's values. The moments of a group's slices
combine to those of the whole group, so these aggregates run on salted slices and
never need a whole group in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


@pandas_udf(DoubleType())
def count_of(v: pd.Series) -> float:
    return float(v.count())


@pandas_udf(DoubleType())
def mean_of(v: pd.Series) -> float:
    return float(v.mean())


@pandas_udf(DoubleType())
def squared_deviations_of(v: pd.Series) -> float:
    return float(((v - v.mean()) ** 2).sum())
