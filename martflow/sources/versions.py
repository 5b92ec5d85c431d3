"""Tables whose parts (days, key buckets) are replaced one by one.

Every write adds files and none is changed or removed. A write becomes visible when its
parts are listed, as the last step; a reader takes the newest listed version of each part.
So a crash leaves the old rows in place, a repeated write of a version counts once, and
parts that a write doesn't name keep their files. Old versions can be deleted by age.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = "part string, version long, attempt string"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def publish(rows: DataFrame, path: str, part: str, parts: list, version: int,
            within: tuple[str, ...] = ()) -> None:
    """Replaces ``parts`` of the table by ``rows``, whose column ``part`` names each row's
    part. A listed part without rows becomes empty. Files of a part are split by ``within``."""
    attempt = f"a{uuid.uuid4().hex}"
    rows.hint("rebalance", part, *within).write.partitionBy(part, *within).parquet(f"{path}/data/attempt={attempt}")
    (rows.sparkSession.createDataFrame([(str(p), version, attempt) for p in parts], PARTS)
     .coalesce(1).write.mode("append").parquet(f"{path}/parts"))


def current(spark: SparkSession, path: str, part: str, before: int | None = None) -> DataFrame | None:
    """The table's rows, or those it had before a version; None if it has had none yet."""
    listed, rows = _read(spark, f"{path}/parts"), _read(spark, f"{path}/data")
    if listed is None or rows is None:
        return None
    if before is not None:
        listed = listed.where(F.col("version") < before)
    newest = listed.groupBy("part").agg(
        F.max_by("attempt", F.struct("version", "attempt")).alias("_attempt"))
    return (rows.join(newest, (F.col("attempt") == F.col("_attempt"))
                      & (F.col(part).cast("string") == F.col("part")))
            .drop("attempt", "_attempt", "part"))


def merge(spark: SparkSession, path: str, part: str, parts: list, version: int,
          within: tuple[str, ...] = ()) -> None:
    """Puts the rows of ``parts`` into the first of them, so that many small files become few.
    ``version`` must be newer than that of any of the parts."""
    rows = current(spark, path, part)
    if rows is not None:
        publish(rows.where(F.col(part).isin(parts)).withColumn(part, F.lit(parts[0])), path, part,
                parts, version, within)


def upsert(updates: DataFrame, path: str, keys: list[str], order: list[str], version: int,
           buckets: int = 256, keep_first: bool = False, together: list[str] | None = None) -> None:
    """Keeps one row per key, the last by ``order`` or the first, and rewrites only the key
    buckets that ``updates`` touches. Rows that agree in ``together``, by default the whole key,
    share a bucket. Rows may arrive in any order."""
    spark = updates.sparkSession
    new = updates.withColumn("bucket", F.pmod(F.xxhash64(*(together or keys)), F.lit(buckets)).cast("int"))
    touched = [r[0] for r in new.select("bucket").distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    old = current(spark, path, "bucket", before=version)
    if old is not None:
        new = new.unionByName(old.where(F.col("bucket").isin(touched)))
    pick = F.min_by if keep_first else F.max_by
    kept = pick(F.struct(*new.columns), F.struct(*order)).alias("_kept")
    publish(new.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(kept).select("_kept.*"),
            path, "bucket", touched, version)
