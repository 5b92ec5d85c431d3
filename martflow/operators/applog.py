"""App-log operators: parse raw lines, correct the new-visitor flag, split the log into
launches, page views and impressions, and derive first visits, bounces and
daily actives.

Skew: one crawler device can send a large share of all lines. Per-device work is
therefore done with aggregates (partial aggregation collapses a hot device on the
map side) or with windows partitioned by device *and* time bucket, never with a
window over a whole device's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import layouts
from martflow.functions.casting import to_id, to_int
from martflow.functions.messages import with_message
from martflow.functions.timefmt import epoch_micros, from_epoch_ms, time_bucket
from martflow.operators.ordered import running_totals

MESSAGE_ID = ["kafka_partition", "kafka_offset"]
DEVICE_FIELDS = ["mid", "uid", "ar", "ba", "ch", "md", "os", "vc", "is_new"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "source_type", "during_time"]

PARSED_COLUMNS = (["kafka_partition", "kafka_offset", "kafka_ts"] + DEVICE_FIELDS
                  + ["ts", "kind"] + PAGE_FIELDS + ["display_count", "has_err"])


def first_copy_per_text(messages: DataFrame, text_col: str, keep: bool = False) -> DataFrame:
    """One row per distinct message text, keeping the lowest (partition, offset). With ``keep``
    the text's ``digest`` stays as a column.

    Repeated deliveries collapse on the map side, so a text repeated many times never
    lands whole in one task. Texts are compared by digest, which keeps sorting cheap
    for long texts that begin alike.
    """
    first = F.min(F.struct("kafka_partition", "kafka_offset", "kafka_ts", text_col)).alias("_first")
    return (messages.where(F.col(text_col).isNotNull())
            .groupBy(F.unhex(F.sha2(text_col, 256)).alias("digest")).agg(first)
            .select(*(["digest"] if keep else []), "_first.*"))


def _with_event(lines: DataFrame) -> DataFrame:
    """Adds the parsed line ``_ev``, its device id ``_mid`` and whether it is ``_valid``: a
    JSON object with a non-empty text as ``common.mid`` and an integer ``ts``."""
    read = with_message(lines, F.col("line"), layouts.APP_LOG_EVENT, "_ev")
    mid = F.col("_ev.common.mid")
    text = F.when(F.schema_of_variant(mid) == "STRING", F.try_variant_get(mid, "$", "string"))
    return (read.withColumn("_mid", text)
            .withColumn("_valid", F.coalesce((F.length("_mid") > 0) & F.col("_ev.ts").isNotNull(),
                                             F.lit(False))))


def typed_events(lines: DataFrame, *keep: str) -> DataFrame:
    """Valid events of log lines, repeats included: the parse columns, the ``displays``,
    ``entry`` and ``loading_time`` used by the log split, and the input columns ``keep``."""
    ev = _with_event(lines).where("_valid")
    displays = F.col("_ev.displays")
    return ev.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        *[(F.col("_mid") if c == "mid" else F.col(f"_ev.common.{c}")).alias(c) for c in DEVICE_FIELDS],
        from_epoch_ms(F.col("_ev.ts")).alias("ts"),
        F.when(F.col("_ev.start").isNotNull(), F.lit("start")).otherwise(F.lit("page")).alias("kind"),
        *[F.col(f"_ev.page.{c}").alias(c) for c in PAGE_FIELDS],
        F.coalesce(F.size(displays), F.lit(0)).cast("int").alias("display_count"),
        F.col("_ev.err").isNotNull().alias("has_err"),
        displays.alias("displays"),
        F.col("_ev.start")["entry"].alias("entry"),
        F.col("_ev.start")["loading_time"].try_cast("bigint").alias("loading_time"),
        *keep,
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Typed events, one per distinct line text (see ``typed_events``)."""
    return typed_events(first_copy_per_text(lines, "line"))


def parse_events_between(lines: DataFrame, start: Column, end: Column) -> DataFrame:
    """The events of ``parse_events`` from ``start`` up to ``end``. Repeats are removed
    after the time filter, so only these events are shuffled."""
    events = typed_events(lines.withColumn("digest", F.unhex(F.sha2("line", 256))), "digest")
    return first_copy_per_digest(events.where((F.col("ts") >= start) & (F.col("ts") < end)))


def first_copy_per_digest(events: DataFrame, keep: bool = False) -> DataFrame:
    """One event per line ``digest``, keeping the lowest (partition, offset). The digest is
    dropped unless ``keep`` is set."""
    first = F.min_by(F.struct(*[c for c in events.columns if c != "digest"]),
                     F.struct(*MESSAGE_ID)).alias("_first")
    return events.groupBy("digest").agg(first).select(*(["digest"] if keep else []), "_first.*")


def parse_app_log(lines: DataFrame) -> DataFrame:
    """Valid app-log events, one per distinct line text (see ``parse_events``)."""
    return parse_events(lines).select(*PARSED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every message whose line is not a valid event, with its partition and offset."""
    return (_with_event(lines).where(~F.col("_valid"))
            .select("kafka_partition", "kafka_offset", "kafka_ts", "line"))


def first_new_day(events: DataFrame) -> DataFrame:
    """Per device, the UTC date of its first event flagged ``is_new = '1'``.

    One row per device; partial aggregation keeps a hot device cheap.
    """
    return (events.where(F.col("is_new") == "1")
            .groupBy("mid").agg(F.min(F.to_date("ts")).alias("_first_new_day")))


def fix_new_flag(events: DataFrame, first_days: DataFrame | None = None) -> DataFrame:
    """A device is new only on the date of its first flagged event; later ``'1'``
    flags become ``'0'``. Devices never flagged keep their values. Pass ``first_days``
    (see ``first_new_day``) when ``events`` are only a part of the history."""
    fixed = (F.when((F.col("is_new") == "1")
                    & (F.to_date("ts") != F.col("_first_new_day")), F.lit("0"))
             .otherwise(F.col("is_new")))
    return (events.join(first_new_day(events) if first_days is None else first_days, "mid", "left")
            .withColumn("is_new", fixed).drop("_first_new_day"))


def outdated_new_flags(lines: DataFrame) -> DataFrame:
    """The ``digest`` of each distinct line whose new-visitor flag ``fix_new_flag`` takes back.

    Only flagged events can lose their flag, and of them only the device and time matter, so
    whole lines are never moved to their devices.
    """
    events = typed_events(lines.withColumn("digest", F.unhex(F.sha2("line", 256))), "digest")
    # A join by digest asks for the null check; stated here, it holds for both uses of these
    # events below, and they share one scan.
    flagged = first_copy_per_digest(events.where((F.col("is_new") == "1") & F.col("digest").isNotNull()).select(
        "digest", *MESSAGE_ID, "mid", "ts", "is_new"), keep=True)
    return fix_new_flag(flagged).where(F.col("is_new") == "0").select("digest")


def split_start_log(events: DataFrame) -> DataFrame:
    """Launch events with device fields and time."""
    return (events.where(F.col("kind") == "start")
            .select("kafka_partition", "kafka_offset", "mid", "uid", "ar", "ch", "vc",
                    "is_new", "ts", "entry", "loading_time"))


def event_messages(events: DataFrame) -> DataFrame:
    """The JSON messages that other jobs read: one per event, at position 0, and one per display.

    ``events`` carry their ``line`` and the corrected new-visitor flag. In the event's object only
    ``common.is_new`` is replaced; unknown fields, nulls and numbers stay. A display's object gets
    the ``page_id``, ``common`` and ``ts`` of its event. Values pass through as variants, so
    nothing needs a declared layout.
    """
    objects = "map<string,variant>"
    flag = F.col("is_new").cast("variant")
    read = events.withColumn("_all", F.from_json("line", objects))
    common = F.transform_values(F.try_variant_get(F.col("_all")["common"], "$", objects), lambda k, v: F.when(
        (k == "is_new") & F.col("is_new").isNotNull(), flag).otherwise(v))
    read = read.withColumn("_common", F.to_variant_object(common))
    # An empty object before the displays stands for the event itself, so one pass gives both.
    own_first = F.concat(F.array(F.lit("{}")), F.coalesce("displays", F.array().cast("array<string>")))
    parts = display_elements(page_events(read, blank_others="displays").withColumn("displays", own_first))
    is_own = F.col("position") == 1
    own = _with_fields(F.col("_all"), F.create_map(F.lit("common"), F.col("_common")))
    context = F.map_filter(F.create_map(
        F.lit("page_id"), F.col("page_id").cast("variant"), F.lit("common"), F.col("_common"),
        F.lit("ts"), F.col("_all")["ts"]), lambda k, v: v.isNotNull())
    display = _with_fields(F.from_json("raw_display", objects), context)
    topic = (F.when(~is_own, "dwd_display_log").when(F.col("kind") == "start", "dwd_start_log")
             .otherwise("dwd_page_log"))
    return (parts.select(*MESSAGE_ID, (F.col("position") - 1).alias("position"), topic.alias("topic"),
                         F.when(is_own, F.to_json(own)).otherwise(F.to_json(display)).alias("value"))
            .withColumn("is_new", F.get_json_object("value", "$.common.is_new")))


def _with_fields(fields: Column, new: Column) -> Column:
    """A map of fields with ``new`` ones in place of those of the same name."""
    return F.map_concat(F.map_filter(fields, lambda k, v: ~F.map_contains_key(new, k)), new)


def watermark_losses(events: DataFrame, delays: tuple[int, ...] = (0, 2, 5, 10, 20)) -> DataFrame:
    """How many events of each UTC day would arrive behind a watermark, for each delay in seconds.

    An event's lag is the newest event time that arrived up to it, minus its own.
    """
    rows = events.select("ts", "kafka_ts", F.struct("kafka_ts", *MESSAGE_ID).alias("at"), F.lit(0).alias("all"))
    newest = running_totals(rows, ["all"], "at", time_bucket("kafka_ts", 10), maxes=["ts"])
    lags = newest.select(F.to_date("ts").alias("dt"), (F.unix_millis("run_max_ts") - F.unix_millis("ts")).alias("lag"))
    days = lags.groupBy("dt").agg(F.count("*").alias("events"), F.max("lag").alias("max_lag_ms"), F.array(*(
        F.struct(F.lit(d).alias("delay_s"), F.count_if(F.col("lag") > d * 1000).alias("late")) for d in delays)).alias("x"))
    return days.select("dt", "events", "max_lag_ms", F.inline("x")).select(
        "dt", "delay_s", "events", "late", "max_lag_ms")


def page_events(events: DataFrame, blank_others: str | None = None) -> DataFrame:
    """Page views. With ``blank_others`` the other events stay too, but without a value in that column."""
    is_page = F.col("kind") == "page"
    if blank_others:
        return events.withColumn(blank_others, F.when(is_page, F.col(blank_others)))
    return events.where(is_page)


def split_page_log(events: DataFrame) -> DataFrame:
    """Page views, including pages that carry displays."""
    return (page_events(events)
            .select("kafka_partition", "kafka_offset", "mid", "uid", "ar", "ch", "vc",
                    "is_new", "ts", "page_id", "last_page_id", "item", "item_type",
                    "during_time"))


def display_elements(pages: DataFrame, keep_pages_without: bool = False) -> DataFrame:
    """One row per display object of a page, with its 1-based array position.

    Elements that are not JSON objects are skipped. With ``keep_pages_without`` a
    page with no display objects yields one row with null display fields.
    """
    objects = F.filter(
        F.transform(F.col("displays"), lambda e, i: F.struct(
            (i + 1).alias("position"), e.alias("raw"))),
        lambda x: F.ltrim(x["raw"]).startswith("{"))
    with_objs = pages.withColumn("_objs", objects)
    explode = F.explode_outer if keep_pages_without else F.explode
    out = with_objs.select("*", explode("_objs").alias("_d"))
    el = F.from_json(F.col("_d.raw"), layouts.DISPLAY)
    return (out.withColumn("_el", el)
            .withColumn("position", F.col("_d.position").cast("int"))
            .withColumn("display_type", F.col("_el.display_type"))
            .withColumn("d_item", F.col("_el.item"))
            .withColumn("d_item_type", F.col("_el.item_type"))
            .withColumn("display_order", to_int(F.col("_el.order")))
            .withColumn("pos_id", to_int(F.col("_el.pos_id")))
            .withColumn("raw_display", F.col("_d.raw"))
            .drop("_objs", "_d", "_el"))


def split_display_log(events: DataFrame) -> DataFrame:
    """Impressions: one row per display object of a page event."""
    d = display_elements(page_events(events).where(F.col("displays").isNotNull()))
    return d.select("kafka_partition", "kafka_offset", "position", "mid", "ts", "page_id",
                    "display_type", F.col("d_item").alias("item"),
                    F.col("d_item_type").alias("item_type"), "display_order", "pos_id")


def pages_with_displays_outer(events: DataFrame) -> DataFrame:
    """Every page event with each display; pages without displays give one null row."""
    d = display_elements(page_events(events), keep_pages_without=True)
    return d.select("kafka_partition", "kafka_offset", "page_id", "position",
                    F.col("d_item").alias("item"), F.col("d_item_type").alias("item_type"))


def is_entry() -> Column:
    """A session entry is a page view whose ``last_page_id`` is null, absent or empty."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def session_entries(events: DataFrame) -> DataFrame:
    return page_events(events).where(is_entry())


def daily_unique_visits(events: DataFrame) -> DataFrame:
    """First session entry of each device on each UTC day (smallest ts, partition, offset)."""
    first = F.min(F.struct("ts", "kafka_partition", "kafka_offset", "uid", "ar", "ch", "vc",
                           "is_new", "page_id")).alias("_f")
    return (session_entries(events)
            .withColumn("dt", F.to_date("ts"))
            .groupBy("mid", "dt").agg(first)
            .select("mid", "dt", "_f.ts", "_f.uid", "_f.ar", "_f.ch", "_f.vc", "_f.is_new",
                    "_f.page_id"))


def daily_active_devices(events: DataFrame) -> DataFrame:
    """First event of any kind per device and UTC day, with its two-digit hour."""
    first = F.min(F.struct("ts", "kafka_partition", "kafka_offset", "uid", "ar", "ch", "vc",
                           "kind")).alias("_f")
    return (events.withColumn("dt", F.to_date("ts"))
            .groupBy("mid", "dt").agg(first)
            .select("mid", "dt", F.date_format("_f.ts", "HH").alias("hour"), "_f.ts",
                    "_f.uid", "_f.ar", "_f.ch", "_f.vc", "_f.kind"))


def first_seen_devices(events: DataFrame) -> DataFrame:
    """Each device once, at its first event; no expiry."""
    first = F.min(F.struct("ts", "kafka_partition", "kafka_offset", "kind")).alias("_f")
    return (events.groupBy("mid").agg(first)
            .select("mid", F.col("_f.ts").alias("first_ts"), F.col("_f.kind").alias("first_kind")))


def bounce_entries(events: DataFrame, within_seconds: int = 10,
                   bucket_seconds: int = 60) -> DataFrame:
    """Session entries after which the device sends no page event within ``within``.

    Page events of a device are ordered by (ts, partition, offset). An entry bounces
    when the next page event is missing or at least ``within`` later; any next page
    cancels it, even a new entry.

    The "next event" lookup runs per (device, time bucket). Events in the first
    ``within`` seconds of a bucket are also copied into the previous bucket, so every
    entry sees all events that could cancel it; a hot device is spread over its
    buckets instead of one task.
    """
    if within_seconds > bucket_seconds:
        raise ValueError("bucket_seconds must be at least within_seconds")
    within_us = within_seconds * 1_000_000
    pages = page_events(events).select(
        "kafka_partition", "kafka_offset", "mid", "ts", "page_id", "last_page_id",
        "ar", "ch", "vc", "is_new")
    bucket = time_bucket("ts", bucket_seconds)
    native = pages.withColumn("_b", bucket).withColumn("_native", F.lit(True))
    offset_in_bucket = epoch_micros("ts") - bucket * F.lit(bucket_seconds * 1_000_000)
    ahead = (pages.where(offset_in_bucket < within_us)
             .select("kafka_partition", "kafka_offset", "mid", "ts")
             .withColumn("_b", bucket - 1).withColumn("_native", F.lit(False)))
    both = native.unionByName(ahead, allowMissingColumns=True)
    w = Window.partitionBy("mid", "_b").orderBy("ts", "kafka_partition", "kafka_offset")
    nxt = F.lead(epoch_micros("ts")).over(w)
    bounced = nxt.isNull() | (nxt - epoch_micros("ts") >= within_us)
    return (both.withColumn("_bounced", bounced)
            .where(F.col("_native") & is_entry() & F.col("_bounced"))
            .select("kafka_partition", "kafka_offset", "mid", "ts", "page_id", "ar", "ch",
                    "vc", "is_new"))


def search_phrases(events: DataFrame) -> DataFrame:
    """Search phrases: ``item`` of ``good_list`` page views; ``item_type`` is not checked."""
    return (page_events(events)
            .where((F.col("page_id") == "good_list") & F.col("item").isNotNull()))


def product_clicks(events: DataFrame) -> DataFrame:
    """A ``good_detail`` view whose item reads as an integer is a click on that SKU."""
    return (page_events(events).where(F.col("page_id") == "good_detail")
            .withColumn("sku_id", to_id("item")).where(F.col("sku_id").isNotNull()))


def product_impressions(displays: DataFrame) -> DataFrame:
    """Displays of ``item_type = 'sku_id'`` whose item reads as an integer."""
    return (displays.where(F.col("item_type") == "sku_id")
            .withColumn("sku_id", to_id("item")).where(F.col("sku_id").isNotNull()))
