"""Change-data operators: normalise change envelopes into one change table, validate
and route changes, and fold changelogs into current state or signed totals.

The normalised change table has the columns
``kafka_partition, kafka_offset, kafka_ts, database, table, op, ts, xid, data, old``
where ``data`` and ``old`` map column names to values as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import layouts
from martflow.functions.casting import money, to_id
from martflow.functions.messages import quoted_numbers, with_message
from martflow.functions.timefmt import from_epoch_ms, from_epoch_s
from martflow.operators.applog import first_copy_per_text

CHANGE_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "database", "table", "op",
                  "ts", "xid", "data", "old"]

# Order of a row's changes: source commit time, transaction id, then arrival offset.
CHANGE_ORDER = ["ts", "xid", "kafka_offset"]


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def with_envelope(messages: DataFrame, layout: str) -> DataFrame:
    """Adds the parsed change message ``_m``; numbers of row images keep their spelling."""
    return with_message(messages, quoted_numbers(F.col("value")), layout, "_m")


def _maxwell_valid() -> Column:
    return (F.coalesce(F.length("_m.table") > 0, F.lit(False))
            & F.coalesce(F.size("_m.data") > 0, F.lit(False)))


def _op(type_col: Column) -> Column:
    op = F.lower(type_col)
    return F.when(op == "bootstrap-insert", F.lit("insert")).otherwise(op)


def maxwell_changes(messages: DataFrame, *extra: Column) -> DataFrame:
    """Valid Maxwell change messages, repeats included, as the normalised change table, with
    ``extra`` columns of the message or its envelope ``_m``.

    A message is valid when it is a JSON object with a non-empty table and a data
    object with at least one key. ``bootstrap-insert`` replays become inserts; the
    bootstrap start and end markers carry no data and are invalid. Numbers inside an
    object that is itself a column's value read back as text.
    """
    return (with_envelope(messages, layouts.MAXWELL_CHANGE).where(_maxwell_valid())
            .select("kafka_partition", "kafka_offset", "kafka_ts",
                    F.col("_m.database").alias("database"),
                    F.col("_m.table").alias("table"),
                    _op(F.col("_m.type")).alias("op"),
                    from_epoch_s(to_id("_m.ts")).alias("ts"),
                    to_id("_m.xid").alias("xid"),
                    F.col("_m.data").alias("data"),
                    F.coalesce(F.col("_m.old"), _empty_map()).alias("old"), *extra))


def normalize_changes(messages: DataFrame) -> DataFrame:
    """The change table with identical message texts kept once, at the lowest
    (partition, offset); see ``maxwell_changes``."""
    return maxwell_changes(first_copy_per_text(messages, "value"))


def quarantined_changes(messages: DataFrame) -> DataFrame:
    """Every message that is not a valid change, with its partition and offset."""
    return (with_envelope(messages, layouts.MAXWELL_CHANGE).where(~_maxwell_valid())
            .select("kafka_partition", "kafka_offset", "kafka_ts", "value"))


def canal_changes(messages: DataFrame) -> DataFrame:
    """Canal envelopes (``data`` is an array of row images), one change per array element.

    ``position`` is the element's place, from 0, and ``old`` is matched to ``data`` by it. The
    operation is case-insensitive. ``es``, the time of the change, is epoch milliseconds.
    """
    m = with_envelope(messages, layouts.CANAL_CHANGE).where(F.coalesce(F.length("_m.table") > 0, F.lit(False)))
    rows = m.select("*", F.posexplode("_m.data").alias("position", "data"))
    old = F.try_element_at(F.col("_m.old"), (F.col("position") + 1).cast("int"))
    return (rows.where(F.coalesce(F.size("data") > 0, F.lit(False)))
            .select("kafka_partition", "kafka_offset", "position", "_m.database", "_m.table",
                    F.lower("_m.type").alias("op"), from_epoch_ms(to_id("_m.es")).alias("ts"), "data",
                    F.coalesce(old, _empty_map()).alias("old")))


DEBEZIUM_OPS = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def debezium_changes(messages: DataFrame) -> DataFrame:
    """Debezium before/after envelopes, one change per message.

    Database and table are the second and third dotted parts of the topic. ``data`` is the
    image ``after`` the change, or the one before a delete; ``before`` is null if the message
    has no such image. ``ts_ms`` is epoch milliseconds.
    """
    m = with_envelope(messages, layouts.DEBEZIUM_CHANGE)
    names = F.create_map(*(F.lit(x) for pair in DEBEZIUM_OPS.items() for x in pair))
    image = F.coalesce(F.col("_m.after"), F.col("_m.before"))
    return (m.where(F.coalesce(F.size(image) > 0, F.lit(False)))
            .select("kafka_partition", "kafka_offset",
                    F.split_part(F.col("topic"), F.lit("."), F.lit(2)).alias("database"),
                    F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table"),
                    names[F.col("_m.op")].alias("operation"),
                    from_epoch_ms(to_id("_m.ts_ms")).alias("ts"), image.alias("data"), "_m.before"))


# Row kinds of a changelog and their sign in a retraction sum.
ROW_KIND_SIGNS = {"INSERT": 1, "UPDATE_BEFORE": -1, "UPDATE_AFTER": 1, "DELETE": -1,
                  "+I": 1, "-U": -1, "+U": 1, "-D": -1}


def row_kind_sign(kind_col: str = "row_kind") -> Column:
    sign = F.lit(None).cast("int")
    for kind, s in ROW_KIND_SIGNS.items():
        sign = F.when(F.upper(F.col(kind_col)) == kind, F.lit(s)).otherwise(sign)
    return sign


def aggregate_retractions(log: DataFrame, keys: list[str], value: str,
                          count_name: str = "row_count", sum_name: str | None = None) -> DataFrame:
    """Grouped sum in which update-before and delete rows subtract. Groups whose net
    row count is not positive are dropped."""
    sum_name = sum_name or value
    signed = log.withColumn("_sign", row_kind_sign())
    return (signed.groupBy(*keys)
            .agg(F.sum("_sign").cast("bigint").alias(count_name),
                 F.sum(F.col("_sign") * F.coalesce(F.col(value), F.lit(0))).alias(sum_name))
            .where(F.col(count_name) > 0))


def signed_images(changes: DataFrame) -> DataFrame:
    """Changelog images of the changes: an insert adds its image, an update retracts
    its before image (``data`` with ``old`` applied) and adds its image, and a
    delete retracts its image. Columns: row_kind, image, plus the change columns."""
    before = F.map_concat(
        F.map_filter(F.col("data"), lambda k, v: ~F.map_contains_key(F.col("old"), k)),
        F.col("old"))
    images = F.when(F.col("op") == "insert",
                    F.array(F.struct(F.lit("+I").alias("row_kind"), F.col("data").alias("image"))))
    images = images.when(F.col("op") == "update",
                         F.array(F.struct(F.lit("-U").alias("row_kind"), before.alias("image")),
                                 F.struct(F.lit("+U").alias("row_kind"), F.col("data").alias("image"))))
    images = images.when(F.col("op") == "delete",
                         F.array(F.struct(F.lit("-D").alias("row_kind"), F.col("data").alias("image"))))
    return (changes.withColumn("_img", F.explode(images))
            .select("*", "_img.row_kind", "_img.image").drop("_img"))


def order_status_totals(changes: DataFrame) -> DataFrame:
    """Order count and amount per status, where retracted images subtract."""
    imgs = signed_images(changes.where(F.col("table") == "order_info"))
    log = imgs.select("row_kind",
                      F.col("image")["order_status"].alias("order_status"),
                      money(F.col("image")["total_amount"]).alias("total_amount"))
    out = aggregate_retractions(log, ["order_status"], "total_amount", "order_count")
    return out.select("order_status", "order_count",
                      F.col("total_amount").cast("decimal(18,2)").alias("total_amount"))


def last_write_per_column(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, for each column the value of the last change whose image carries it.

    Returns one row per key with a struct ``<v>`` per column (null when no change
    carried the column, so an explicit null is told apart) and the last operation.
    A grouped aggregate with one ``max_by`` per column: partial aggregation makes a
    key with many changes cheap.
    """
    order = F.struct(*[F.col(c) for c in CHANGE_ORDER])
    aggs = [F.max_by(F.struct(F.col("data")[c].alias("v")),
                     F.when(F.map_contains_key(F.col("data"), F.lit(c)), order)).alias(c)
            for c in columns]
    aggs.append(F.max_by(F.col("op"), order).alias("_last_op"))
    return changes.groupBy(key).agg(*aggs)


def apply_changes(snapshot: DataFrame | None, changes: DataFrame, columns: dict,
                  key: str = "id") -> DataFrame:
    """Current state: the snapshot with every change applied, last write per column.

    ``columns`` maps each non-key column to a function that converts the change's
    text value to the column's type. Deleted rows are kept with ``deleted`` true.
    ``changes`` must carry the parsed key in column ``key``.
    """
    names = list(columns)
    lw = last_write_per_column(changes, key, names)
    if snapshot is None:
        joined = lw
        snap = {c: F.lit(None) for c in names}
    else:
        s = snapshot.select(F.col(key), *[F.col(c).alias(f"_s_{c}") for c in names])
        joined = s.join(lw, key, "full_outer")
        snap = {c: F.col(f"_s_{c}") for c in names}
    out = [F.col(key)]
    for c, conv in columns.items():
        changed = conv(F.col(c)["v"])
        out.append(F.when(F.col(c).isNotNull(), changed).otherwise(snap[c]).alias(c))
    out.append(F.coalesce(F.col("_last_op") == "delete", F.lit(False)).alias("deleted"))
    return joined.select(*out)


def table_changes(changes: DataFrame, table: str) -> DataFrame:
    """Changes of one source table with the row id parsed from the image."""
    return (changes.where(F.col("table") == table)
            .withColumn("id", to_id(F.col("data")["id"])).where(F.col("id").isNotNull()))


def first_inserts(changes: DataFrame) -> DataFrame:
    """Insert images of every table, one per (table, id) at the lowest (partition,
    offset). Columns: table, id, data, kafka_ts (arrival of the kept copy), ts.

    One grouped aggregate serves all fact tables of a job: each table is a filter on
    its result, so the change table is shuffled once, not once per table.
    """
    keep = F.min_by(F.struct("data", "kafka_ts", "ts"), F.struct("kafka_partition", "kafka_offset"))
    ins = (changes.where(F.col("op") == "insert")
           .withColumn("id", to_id(F.col("data")["id"])).where(F.col("id").isNotNull()))
    return (ins.groupBy("table", "id").agg(keep.alias("_k"))
            .select("table", "id", "_k.data", "_k.kafka_ts", "_k.ts"))


def first_insert_per_id(changes: DataFrame, table: str) -> DataFrame:
    """Insert images of one table, one per id (see ``first_inserts``)."""
    return first_inserts(changes).where(F.col("table") == table).drop("table")


def route_by_table(changes: DataFrame) -> DataFrame:
    """Fixed routing of eight business tables to ``ods_<table>``: deletes are
    dropped, and of ``order_info`` only inserts are kept."""
    tables = ["order_info", "order_detail", "user_info", "base_province", "base_category3",
              "base_trademark", "spu_info", "sku_info"]
    keep = (F.col("table").isin(tables) & (F.col("op") != "delete")
            & ((F.col("table") != "order_info") | (F.col("op") == "insert")))
    return (changes.where(keep)
            .select("kafka_partition", "kafka_offset",
                    F.concat(F.lit("ods_"), F.col("table")).alias("topic"), "op", "ts", "data"))


def check_rules(rules: DataFrame) -> DataFrame:
    """An empty rule set is an error: routing with no rules would drop everything."""
    if rules.limit(1).count() == 0:
        raise ValueError("the routing rule table is empty")
    return rules


def prune_payload(data: Column, sink_columns: Column) -> Column:
    """Keep the keys named in a comma list (blanks trimmed, whole names); a null or
    empty list keeps every key."""
    names = F.transform(F.split(sink_columns, ","), lambda s: F.trim(s))
    pruned = F.map_filter(data, lambda k, v: F.array_contains(names, k))
    return F.when(F.coalesce(F.length(F.trim(sink_columns)), F.lit(0)) == 0, data).otherwise(pruned)


def match_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per change and rule for its table and operation: the change with the rule's
    sink, its ``data`` cut to the rule's columns.

    A rule table with the columns ``valid_from`` and ``valid_to`` holds edited rules beside the
    older ones. A change then meets the rules in force when it arrived (``kafka_ts``), the end
    excluded; null means without limit.
    """
    spans = [c for c in ("valid_from", "valid_to") if c in rules.columns]
    r = check_rules(rules).select(
        F.col("source_table").alias("_src"), F.col("operate_type").alias("_opt"),
        "sink_type", "sink_table", "sink_columns", "sink_pk", *spans)
    meets = (changes["table"] == r["_src"]) & (changes["op"] == r["_opt"])
    if spans:
        meets &= (F.coalesce(F.col("kafka_ts") >= F.col("valid_from"), F.lit(True))
                  & F.coalesce(F.col("kafka_ts") < F.col("valid_to"), F.lit(True)))
    joined = changes.join(r, meets).drop(*spans)
    return joined.withColumn("data", prune_payload(F.col("data"), F.col("sink_columns")))


ROUTED_COLUMNS = ["kafka_partition", "kafka_offset", "table", "op", "ts", "sink_type", "sink_table",
                  "sink_pk", "data"]


def route_by_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Route each change by the rules matching its table and operation; one output
    row per matching rule, unmatched changes dropped, every sink type kept."""
    return match_rules(changes, rules).select(*ROUTED_COLUMNS)


def dimension_cells(routed: DataFrame) -> DataFrame:
    """Changes of ``match_rules`` for dimension tables, one row per change and column.

    ``pk`` is the value of the rule's key column, ``id`` if it names none.
    """
    pk = F.col("data")[F.coalesce(F.nullif("sink_pk", F.lit("")), F.lit("id"))]
    return (routed.where(F.col("sink_type") == "hbase").withColumn("pk", pk).where(F.col("pk").isNotNull())
            .select("sink_table", "pk", *CHANGE_ORDER, F.explode("data").alias("column", "value")))


def dimension_rows(cells: DataFrame) -> DataFrame:
    """The current row of every key, from cells of which some may be outdated. For each column
    the last change that carries it wins, an explicit null included."""
    last = cells.groupBy("sink_table", "pk", "column").agg(
        F.max_by("value", F.struct(*CHANGE_ORDER)).alias("value"))
    return last.groupBy("sink_table", "pk").agg(  # as many entries as the table has columns
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("data"))


def routed_dimensions(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """The current row of every key in every dimension table that the rules fill. A change
    without a column leaves its value, repeated changes have no effect, and deletes are applied
    like updates."""
    return dimension_rows(dimension_cells(match_rules(changes, rules)))


def typed_changes(changes: DataFrame, columns: dict) -> DataFrame:
    """Spread ``data`` into typed columns beside the operation and time.

    ``columns`` maps each column name to a converter of its text value.
    """
    return changes.select("op", "ts", *[conv(F.col("data")[c]).alias(c)
                                        for c, conv in columns.items()])


def current_rows(changes: DataFrame, table: str, columns: dict) -> DataFrame:
    """Latest state of each row of a table that has changes and is not deleted."""
    rows = apply_changes(None, table_changes(changes, table), columns)
    return rows.where(~F.col("deleted")).drop("deleted")


def running_changelog(df: DataFrame, keys: list[str], order: list[str], value: str,
                      bucket: Column, block_rows: int = 100_000) -> DataFrame:
    """A running sum per key emitted as a changelog: the first row is an insert
    (``+I``), and each later row retracts the previous total (``-U``) and emits the
    new one (``+U``). ``seq`` numbers a key's changelog rows from 1. A missing value adds
    nothing to the total.

    Positions and running sums come from the bucketed helpers, so a key with many
    rows (one corporate buyer) is not gathered into one task.
    """
    from martflow.operators.ordered import running_totals, with_sequence

    df = df.withColumn(value, F.coalesce(value, F.lit(0).cast(df.schema[value].dataType)))
    n = with_sequence(df, keys, order, bucket, name="_k")
    blk = F.floor((F.col("_k") - 1) / F.lit(block_rows)).cast("bigint")
    r = running_totals(n, keys, "_k", blk, sums=[value])
    total = F.col(f"run_sum_{value}")
    first = F.array(F.struct(F.lit(1).alias("seq"), F.lit("+I").alias("row_kind"), total.alias("total")))
    later = F.array(
        F.struct((F.col("_k") * 2 - 2).cast("int").alias("seq"), F.lit("-U").alias("row_kind"),
                 (total - F.col(value)).alias("total")),
        F.struct((F.col("_k") * 2 - 1).cast("int").alias("seq"), F.lit("+U").alias("row_kind"),
                 total.alias("total")))
    rows = F.explode(F.when(F.col("_k") == 1, first).otherwise(later)).alias("_c")
    return r.select(*keys, rows).select(*keys, "_c.seq", "_c.row_kind", "_c.total")
