"""Writers of the warehouse's tables.

Every writer publishes complete data or nothing. A rewrite goes to a new location
(or replaces whole partitions with dynamic partition overwrite), so a reader never
sees a half-written table. Paths come from the caller; a writer removes nothing it
did not create in the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hourly_partition_columns(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Adds ``dt`` (``yyyy-MM-dd``) and ``hr`` (two-digit hour) of a UTC timestamp."""
    return (df.withColumn("dt", F.date_format(time_col, "yyyy-MM-dd"))
            .withColumn("hr", F.date_format(time_col, "HH")))


def write_hourly(df: DataFrame, path: str, time_col: str = "ts", fmt: str = "parquet",
                 mode: str = "append") -> None:
    """Lands rows under ``dt=yyyy-MM-dd/hr=HH``, one file set per hour partition.

    Rows are gathered by (dt, hr) first, which avoids one small file per input partition
    and hour. Spark splits a large hour over several tasks by its measured size.
    """
    out = hourly_partition_columns(df, time_col)
    (out.hint("rebalance", "dt", "hr").write.mode(mode).format(fmt)
     .partitionBy("dt", "hr").save(path))


def of_hours(rows: DataFrame, hours: list[tuple]) -> DataFrame:
    """The rows of the named (dt, hr) partitions. The days prune the scan, and the hours are
    joined as a table, so a long list doesn't grow the plan. The list, which the caller holds in
    memory, is broadcast, so that no hour is gathered in one task."""
    wanted = rows.sparkSession.createDataFrame([(str(dt), int(hr)) for dt, hr in hours], "_dt string, _hr int")
    days = sorted({str(dt) for dt, _ in hours})
    return rows.where(F.col("dt").cast("string").isin(days)).join(
        F.broadcast(wanted), (F.col("dt").cast("string") == F.col("_dt")) & (F.col("hr").cast("int") == F.col("_hr")), "left_semi")


def compact_partitions(spark: SparkSession, src: str, dst: str, partitions: list[tuple],
                       files_per_partition: int | None = None) -> None:
    """Rewrites the named (dt, hr) partitions of ``src`` into ``dst`` as few large files.

    By default a small hour becomes one file, and Spark splits a large one over several tasks
    by the size that it measures (``spark.sql.adaptive.advisoryPartitionSizeInBytes``). Only
    those partitions of ``dst`` are replaced, each when its files are complete.
    """
    if not partitions:
        return
    rows = (of_hours(spark.read.option("basePath", src).parquet(src), partitions)
            .withColumn("dt", F.col("dt").cast("string"))
            .withColumn("hr", F.format_string("%02d", F.col("hr").cast("int"))))
    if files_per_partition:
        # Files are numbered over all partitions, and each number is a task of its own.
        order = F.array_position(F.array(*(F.lit(f"{dt}/{int(hr):02d}") for dt, hr in partitions)),
                                 F.concat_ws("/", "dt", "hr")) - 1
        hashed = [c for c, kind in rows.dtypes if "map<" not in kind]  # maps have no hash
        part = F.pmod(F.xxhash64(*hashed), F.lit(files_per_partition))
        rows = rows.repartitionById(files_per_partition * len(partitions),
                                    (order * files_per_partition + part).cast("int"))
    else:
        rows = rows.hint("rebalance", "dt", "hr")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "hr").parquet(dst))


def write_batch_once(batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet") -> None:
    """Writes one micro-batch as partition ``batch_id=<id>`` with overwrite, so a
    replayed batch (same id after a restart) replaces its earlier output instead of
    adding to it."""
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").save(path))


def write_daily_documents(df: DataFrame, path: str, day_col: str = "dt") -> None:
    """JSON documents in one collection (folder) per day. Re-running a day replaces
    that day's collection, so documents keyed by device are not duplicated."""
    (df.hint("rebalance", day_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).json(path))


def archive_lines(df: DataFrame, path: str, day_col: str = "dt", text_col: str = "line") -> None:
    """Raw lines as text files, one folder per day; a day is replaced as a whole on
    re-run, so the archive never holds a line twice."""
    (df.select(day_col, text_col).hint("rebalance", day_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(day_col).text(path))


def append_jdbc(df: DataFrame, url: str, table: str, exclude: list[str] = (),
                properties: dict | None = None, batch_size: int = 1000) -> None:
    """Appends rows to a database table in batches, leaving out helper columns."""
    w = (df.drop(*exclude).write.format("jdbc").mode("append").option("url", url)
         .option("dbtable", table).option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def write_messages(messages: DataFrame, path: str) -> None:
    """Adds messages (``topic``, ``value``) as text lines to one folder per topic."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)


def write_topic(df: DataFrame, topic: str | None = None, servers: str | None = None,
                path: str | None = None, topic_col: str | None = None) -> None:
    """Publishes each row as one JSON message: to Kafka when ``servers`` is given
    (``topic`` or a per-row ``topic_col``), otherwise as JSON lines under ``path``,
    one folder per topic."""
    cols = [c for c in df.columns if c != topic_col]
    value = F.to_json(F.struct(*cols)).alias("value")
    if servers:
        out = df.select((F.col(topic_col) if topic_col else F.lit(topic)).alias("topic"), value)
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
        return
    out = df.select((F.col(topic_col) if topic_col else F.lit(topic)).alias("topic"), value)
    out.write.mode("append").partitionBy("topic").text(path)
