"""Readers of the warehouse's raw input tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. The readers select
only the columns a job uses, so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables written once whose size does not grow with the data volume; joins may
# broadcast them.
FIXED_SIZE_TABLES = ("table_process", "base_province", "base_trademark",
                     "base_category3", "keyword_dict")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-log messages: kafka_partition, kafka_offset, kafka_ts, line."""
    return read_table(spark, base_dir, "log_lines",
                      ["kafka_partition", "kafka_offset", "kafka_ts", "line"])


def db_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages: kafka_partition, kafka_offset, kafka_ts, value."""
    return read_table(spark, base_dir, "db_messages",
                      ["kafka_partition", "kafka_offset", "kafka_ts", "value"])


def account_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_txns",
                      ["txn_id", "account_id", "amount", "transaction_time", "channel"])


def read_csv_table(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """A folder of delimited files with a declared schema (no inference)."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def write_csv_table(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    df.write.mode("errorifexists").option("sep", sep).option("header", header).csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table, or a query pushed down to the database. A numeric
    ``partition_column`` with bounds splits the read into parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
