"""Traffic jobs: the app-log layers, visitor and keyword rollups, and the visitor
dashboard. Each job takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import applog, journeys, keywords, reports, rollups
from martflow.plans.inputs import Layers
from martflow.session import pin_utc
from martflow.sources import tables

# Day shown by the dashboard queries.
DASHBOARD_DAY = "2026-03-05"


def event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log split as JSON messages with the corrected new-visitor flag.
    ``martflow.sources.sinks.write_messages`` writes them by topic."""
    pin_utc(spark)
    received = tables.log_lines(spark, base_dir)
    outdated = applog.outdated_new_flags(received).withColumn("outdated", F.lit(True))
    # Lines are already dealt out by digest, so this join doesn't move them again.
    lines = applog.first_copy_per_text(received, "line", keep=True).join(outdated, "digest", "left")
    events = applog.typed_events(lines, "line", "outdated").withColumn(
        "is_new", F.when(F.col("outdated"), "0").otherwise(F.col("is_new")))
    return applog.event_messages(events).select(
        "kafka_partition", "kafka_offset", "position", "topic", "is_new", "value")


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many searches of each phrase are followed by a product view or by payment."""
    return journeys.search_outcomes(Layers(spark, base_dir).events)


def watermark_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events behind the watermark per day and delay, to choose delays from facts."""
    return applog.watermark_losses(Layers(spark, base_dir).events)


def parse_app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid app-log events, one per distinct line (invalid lines: ``quarantine``)."""
    L = Layers(spark, base_dir)
    return L.events.select(*applog.PARSED_COLUMNS)


def quarantine_app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """App-log messages that are not valid events."""
    pin_utc(spark)
    return applog.quarantined_lines(tables.log_lines(spark, base_dir))


def fix_new_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return L.fixed_events.select(
        "kafka_partition", "kafka_offset", "mid", "ts", "is_new")


def split_start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.split_start_log(L.fixed_events)


def split_page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.split_page_log(L.fixed_events)


def split_display_log(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.split_display_log(L.events)


def pages_with_displays_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.pages_with_displays_outer(L.events)


def daily_unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.daily_unique_visits(L.fixed_events)


def bounce_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.bounce_entries(L.fixed_events)


def daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.daily_active_devices(L.events)


def first_seen_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return applog.first_seen_devices(L.events)


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit as one row: pages, duration, landing and exit page."""
    return journeys.visit_sessions(Layers(spark, base_dir).events)


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new devices come back on the days after."""
    return journeys.device_retention(Layers(spark, base_dir).events)


def visitor_stats(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Ten-second visitor rollup by version, channel, area and corrected new flag. With
    ``day``, only that day's windows are complete."""
    L = Layers(spark, base_dir, shared=True, day=day)
    ev = L.fixed_events
    pages = applog.page_events(ev)
    m = rollups.visitor_measures(pages, applog.daily_unique_visits(ev), applog.bounce_entries(ev))
    return rollups.visitor_stats(m)


def extract_keywords(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    L = Layers(spark, base_dir, day=day)
    phrases = applog.search_phrases(L.events)
    return keywords.extract_keywords(phrases, tables.read_table(spark, base_dir, "keyword_dict"))


def keyword_stats(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    return rollups.keyword_stats(extract_keywords(spark, base_dir, day))


def search_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return keywords.search_word_counts(applog.search_phrases(L.events))


def daily_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return rollups.daily_distinct_devices(L.events)


def segmented_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return rollups.segmented_uv(L.events)


def hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact distinct devices per hour (the batch form of the
    continuously upserted hourly table)."""
    L = Layers(spark, base_dir)
    return rollups.hourly_pv_uv(applog.page_events(L.events))


def archive_raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app-log message unchanged, with its UTC arrival day."""
    pin_utc(spark)
    return tables.log_lines(spark, base_dir).select(
        F.date_format("kafka_ts", "yyyy-MM-dd").alias("dt"), "kafka_partition", "kafka_offset", "line")


def visitors_by_new_flag(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.visitors_by_new_flag(visitor_stats(spark, base_dir, day), day)


def visitor_ratios(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.visitor_ratios(visitors_by_new_flag(spark, base_dir, day))


def visitor_comparison(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.visitor_comparison(visitors_by_new_flag(spark, base_dir, day))


def visitors_by_hour(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.visitors_by_hour(visitor_stats(spark, base_dir, day), day)


def daily_pv_uv(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.daily_pv_uv(visitor_stats(spark, base_dir, day), day)


def top_keywords(spark: SparkSession, base_dir: str, day: str = DASHBOARD_DAY) -> DataFrame:
    return reports.top_keywords(keyword_stats(spark, base_dir, day), day)
