"""Writers spread one large partition over several tasks; totals survive missing and
large values. All rows are made up for the tests."""

import statistics
from pathlib import Path

from martflow.operators import changes, txns
from martflow.sources import sinks
from pyspark.sql import functions as F


def hour_of_rows(spark, n):
    return spark.range(n).select("id", F.lit("2026-03-02 05:10:00").cast("timestamp").alias("ts"),
                                 F.sha2(F.col("id").cast("string"), 256).alias("text"))


def test_a_large_hour_is_written_by_several_tasks(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "256k")
    try:
        sinks.write_hourly(hour_of_rows(spark, 40_000), str(tmp_path / "landed"))
    finally:
        spark.conf.unset(key)
    assert len(list(Path(tmp_path).rglob("dt=2026-03-02/hr=05/part-*"))) > 1


def test_a_large_hour_is_compacted_by_several_tasks(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    rows = hour_of_rows(spark, 40_000)
    other = rows.limit(5).withColumn("ts", F.lit("2026-03-03 07:00:00").cast("timestamp"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.files.maxPartitionBytes": "256k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        sinks.write_hourly(rows.unionByName(other), src)
        sinks.compact_partitions(spark, src, dst, [("2026-03-02", 5), ("2026-03-03", 7)])
    finally:
        for key in small:
            spark.conf.unset(key)
    assert len(list(Path(dst).rglob("hr=05/part-*"))) > 1 == len(list(Path(dst).rglob("hr=07/part-*")))
    assert spark.read.parquet(dst).count() == 40_005


def test_compaction_makes_the_files_asked_for(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    sinks.write_hourly(hour_of_rows(spark, 2_000), src)
    sinks.compact_partitions(spark, src, dst, [("2026-03-02", 5)], files_per_partition=4)
    assert len(list(Path(dst).rglob("hr=05/part-*"))) == 4
    assert spark.read.parquet(dst).count() == 2_000


def test_a_missing_amount_leaves_the_running_total(spark):
    rows = spark.createDataFrame([(1, i, a) for i, a in enumerate([5, None, 2])],
                                 "user long, at long, amount long")
    found = changes.running_changelog(rows, ["user"], ["at"], "amount", F.col("at"))
    assert [tuple(r)[1:] for r in found.orderBy("seq").collect()] == [
        (1, "+I", 5), (2, "-U", 5), (3, "+U", 5), (4, "-U", 5), (5, "+U", 7)]


def test_spread_of_large_amounts(spark):
    amounts = [1e9 + x for x in (0.25, 0.5, 1.0, 4.0)]
    rows = spark.createDataFrame([(i, 7, a) for i, a in enumerate([*amounts, amounts[0]])],
                                 "txn_id long, account_id long, amount double").withColumn(
        "transaction_time", F.lit("2026-03-02").cast("timestamp"))
    (found,) = txns.distinct_value_spread(rows).collect()
    assert found["distinct_amounts"] == 4
    assert abs(found["amount_spread"] - statistics.pstdev(amounts)) < 1e-6
