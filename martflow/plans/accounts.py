"""Card-transaction jobs over ``account_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import txns
from martflow.session import pin_utc
from martflow.sources import tables


def _t(spark: SparkSession, base_dir: str) -> DataFrame:
    pin_utc(spark)
    return tables.account_txns(spark, base_dir)


def spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.spend_report(_t(spark, base_dir))


def hourly_txn_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.hourly_txn_averages(_t(spark, base_dir))


def fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.fraud_alerts(_t(spark, base_dir))


def count_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.count_window_average(_t(spark, base_dir))


def running_account_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.running_account_stats(_t(spark, base_dir))


def running_distinct_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.running_distinct_avg(_t(spark, base_dir))


def trailing_minute_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.trailing_minute_spend(_t(spark, base_dir))


def trailing_ten_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.trailing_ten_txns(_t(spark, base_dir))


def row_frame_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return txns.row_frame_sums(_t(spark, base_dir))


def distinct_udaf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-defined pandas aggregate (spread of distinct amounts) per account."""
    return txns.distinct_value_spread(_t(spark, base_dir))
