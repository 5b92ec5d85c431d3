"""Text helpers that Spark SQL lacks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfkc_lower(s: pd.Series) -> pd.Series:
    """NFKC-normalise and lower-case text (full-width forms become ASCII).

    Spark SQL has no Unicode normalisation, so this runs in an Arrow-batched
    pandas UDF; everything else in keyword extraction stays in the JVM.
    """
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x).lower())
