"""Shared inputs of the jobs: the cleaned layers every job starts from.

``Layers`` builds each layer once per job from the raw tables in ``base_dir``. A job
with many branches over the same layer (the product rollup reads eight feeds of
the change table) asks for ``shared=True``. The parsed change table and the parsed
app log are then written once as Parquet tables to a new folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), and every branch reads
that copy instead of parsing the raw JSON again. The change table is partitioned by
source table, so each fact branch reads only its own partition and only the columns
it uses. This is the in-job form of the warehouse's cleaned-detail layer, and it
cuts the lineage, so a lost executor never forces the raw parse to run again.

A job about one ``day`` gets layers with only that day's events and facts, and those close
enough to matter: orders up to half an hour before a payment, order lines within 5 seconds
of their order, and page views within 10 seconds of an entry. A job that needs few source
tables names them in ``sources``, and the change table keeps only their rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.timefmt import parse_time
from martflow.operators import applog, changes, commerce, dims
from martflow.session import fresh_dir, pin_utc
from martflow.sources import tables

# Date at which user ages are computed.
AGE_AS_OF = "2026-03-09"

# Tables whose rows count on the day of their ``create_time``.
DATED_TABLES = ["order_info", "order_detail", "payment_info", "cart_info", "favor_info",
                "order_refund_info", "comment_info"]


class Layers:
    def __init__(self, spark: SparkSession, base_dir: str, shared: bool = False,
                 as_of: str = AGE_AS_OF, day: str | None = None, sources: list[str] | None = None):
        pin_utc(spark)
        self.spark, self.base_dir, self.shared, self.as_of = spark, base_dir, shared, as_of
        self.day, self.sources = day, sources

    def _keep(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Writes a layer once to a fresh shared folder and reads it back."""
        if not self.shared:
            return df
        path = fresh_dir(self.spark, f"layer-{name}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _range(self, before: int, after: int) -> tuple[Column, Column]:
        """The day's start and end, moved outwards by some seconds."""
        start = F.to_timestamp(F.lit(self.day))
        return (start - F.expr(f"INTERVAL {before} SECONDS"),
                start + F.expr(f"INTERVAL {86_400 + after} SECONDS"))

    def _parsed_events(self) -> DataFrame:
        lines = tables.log_lines(self.spark, self.base_dir)
        return (applog.parse_events_between(lines, *self._range(0, 10)) if self.day
                else applog.parse_events(lines))

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return tables.read_table(self.spark, self.base_dir, name, columns)

    # App log -------------------------------------------------------------------

    @cached_property
    def events(self) -> DataFrame:
        """Parsed app-log events (with the internal display and launch columns)."""
        return self._keep(self._parsed_events(), "events")

    @cached_property
    def fixed_events(self) -> DataFrame:
        """Parsed events with the corrected new-visitor flag (kept as its own layer in
        shared jobs, so the flag join runs once for all branches)."""
        base = self.__dict__.get("events")
        if base is None:
            base = self._parsed_events()
        # The flag needs every day's events, but of them only the device, flag and time.
        firsts = applog.first_new_day(applog.typed_events(
            tables.log_lines(self.spark, self.base_dir))) if self.day else None
        return self._keep(applog.fix_new_flag(base, firsts), "fixed-events")

    @property
    def any_events(self) -> DataFrame:
        """The event layer already built (flag-fixed or not), for branches that do
        not read the new-visitor flag."""
        return self.__dict__.get("fixed_events") or self.events

    # Change data ---------------------------------------------------------------

    @cached_property
    def changes(self) -> DataFrame:
        messages = tables.db_messages(self.spark, self.base_dir)
        if self.day:
            # Facts keep one insert per id and dimensions the last write, so repeats can stay.
            start, end = self._range(1805, 5)
            created = parse_time(F.col("data")["create_time"])
            near = ~F.col("table").isin(DATED_TABLES) | ((created >= start) & (created < end))
            table = changes.maxwell_changes(messages).where(near)
        else:
            table = changes.normalize_changes(messages)
        if self.sources:
            table = table.where(F.col("table").isin(self.sources))
        return self._keep(table, "changes", partition_by="table")

    @cached_property
    def orders(self) -> DataFrame:
        return commerce.order_facts(self.changes)

    @cached_property
    def lines(self) -> DataFrame:
        return commerce.order_lines(self.changes)

    @cached_property
    def payments(self) -> DataFrame:
        return commerce.payments(self.changes)

    @cached_property
    def flat_sku(self) -> DataFrame:
        return dims.flatten_sku(self.table("sku_info"), self.table("spu_info"),
                                self.table("base_trademark"), self.table("base_category3"))

    @cached_property
    def current_users(self) -> DataFrame:
        return dims.upsert_user_dimension(self.table("user_info"), self.changes)

    @cached_property
    def provinces(self) -> DataFrame:
        return self.table("base_province")

    @cached_property
    def order_wide(self) -> DataFrame:
        """Order-wide rows with the internal ``create_ts`` and arrival columns."""
        return self._keep(commerce.order_wide(self.orders, self.lines, self.current_users,
                                              self.provinces, self.flat_sku, self.as_of), "order-wide")

    @cached_property
    def joined_lines(self) -> DataFrame:
        """Order lines joined to their orders, for rollups that need no names."""
        return self._keep(commerce.join_order_lines(self.orders, self.lines), "joined-lines")

    @cached_property
    def payment_wide(self) -> DataFrame:
        return commerce.payment_wide(self.payments, commerce.sold_lines(self.joined_lines, self.flat_sku))

    @cached_property
    def carts(self) -> DataFrame:
        return commerce.behaviour(self.changes, "cart_info")

    @cached_property
    def favors(self) -> DataFrame:
        return commerce.behaviour(self.changes, "favor_info")

    @cached_property
    def comments(self) -> DataFrame:
        return commerce.behaviour(self.changes, "comment_info")

    @cached_property
    def refunds(self) -> DataFrame:
        return commerce.behaviour(self.changes, "order_refund_info")

    @cached_property
    def lines_with_user(self) -> DataFrame:
        """Order lines with the ``user_id`` of their order (null when it is missing)."""
        o = self.orders.select(F.col("id").alias("_oid"), "user_id")
        return self.lines.join(o, F.col("order_id") == F.col("_oid"), "left").drop("_oid")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).events


def fixed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).fixed_events


def change_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).changes
