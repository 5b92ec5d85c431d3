"""Dimension operators: current user and SKU dimensions from snapshot plus changes,
the flattened SKU dimension, and user profile fields."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.casting import money, to_id
from martflow.functions.timefmt import time_bucket
from martflow.operators.changes import CHANGE_ORDER, apply_changes, table_changes
from martflow.operators.ordered import running_totals, with_neighbour

USER_TEXT_COLUMNS = ["login_name", "nick_name", "user_level", "birthday", "gender",
                     "create_time", "operate_time"]


def _text(c: Column) -> Column:
    return c


def upsert_user_dimension(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Current users: the snapshot with every ``user_info`` change applied, last write
    per column winning; deleted users are kept and flagged. Values stay text."""
    cols = {c: _text for c in USER_TEXT_COLUMNS}
    snap = users.select("id", *USER_TEXT_COLUMNS)
    return apply_changes(snap, table_changes(changes, "user_info"), cols)


def user_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each user with the time span in which it held.

    The snapshot row is a user's first version, without ``valid_from``. Each change gives the
    state that ``upsert_user_dimension`` would have after it; of changes at the same time the
    last one counts, and a state equal to the one before opens no version. ``valid_to`` is null
    for the current version.
    """
    names = USER_TEXT_COLUMNS
    snapshot = users.select(
        "id", *(F.lit(None).cast("bigint" if c != "ts" else "timestamp").alias(c) for c in CHANGE_ORDER),
        F.lit("snapshot").alias("op"), F.create_map(*(
            part for c in names for part in (F.lit(c), F.col(c)))).alias("data"))
    rows = snapshot.unionByName(table_changes(changes, "user_info").select(*snapshot.columns))
    rows = rows.withColumn("at", F.struct(*CHANGE_ORDER))
    carried = rows.select("id", "ts", "at", "op", *(
        F.when(F.map_contains_key("data", F.lit(c)), F.struct("at", F.col("data")[c].alias("v"))).alias(c)
        for c in names))
    day = time_bucket("ts", 86_400)
    states = running_totals(carried, ["id"], "at", day, maxes=names).select("id", "ts", "at", F.struct(
        *(F.col(f"run_max_{c}.v").alias(c) for c in names),
        (F.col("op") == "delete").alias("deleted")).alias("state"))
    states = states.groupBy("id", "ts").agg(F.max_by("state", "at").alias("state"))
    states = with_neighbour(states, ["id"], "ts", day, "state", "before")
    versions = states.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    return with_neighbour(versions, ["id"], "ts", day, "ts", "valid_to", following=True).select(
        "id", F.col("ts").alias("valid_from"), "valid_to", "state.*")


def current_sku_dimension(skus: DataFrame, changes: DataFrame) -> DataFrame:
    """Current SKUs: the snapshot with price and attribute changes applied."""
    cols = {"spu_id": to_id, "price": money, "sku_name": _text, "tm_id": to_id,
            "category3_id": to_id}
    snap = skus.select("id", "spu_id", money("price").alias("price"), "sku_name", "tm_id",
                       "category3_id")
    return apply_changes(snap, table_changes(changes, "sku_info"), cols)


def flatten_sku(sku: DataFrame, spu: DataFrame, trademark: DataFrame,
                category3: DataFrame) -> DataFrame:
    """SKU rows with product family, brand and category names; unknown or null
    references keep the SKU with a null name.

    Join strategies are left to adaptive execution, which knows the measured sizes.
    """
    spu_names = spu.select(F.col("id").alias("_spu_id"), "spu_name")
    tm = trademark.select(F.col("id").alias("_tm_id"), "tm_name")
    c3 = category3.select(F.col("id").alias("_c3_id"),
                                      F.col("name").alias("category3_name"))
    out = (sku.select("id", "spu_id", "price", "sku_name", "tm_id", "category3_id")
           .join(spu_names, F.col("spu_id") == F.col("_spu_id"), "left")
           .join(tm, F.col("tm_id") == F.col("_tm_id"), "left")
           .join(c3, F.col("category3_id") == F.col("_c3_id"), "left"))
    return out.select("id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "spu_name",
                      "tm_name", "category3_name")


def changed_rows(fresh: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``fresh`` that ``stored`` lacks or holds with another value; nulls are equal."""
    names = [c for c in fresh.columns if c != key]
    old = stored.select(F.col(key).alias("_key"), F.struct(
        *(F.col(c).cast(fresh.schema[c].dataType).alias(c) for c in names)).alias("_old"))
    same = (F.col(key) == F.col("_key")) & F.struct(*names).eqNullSafe(F.col("_old"))
    return fresh.join(old, same, "left_anti")


def age_years(birthday: Column, as_of: str) -> Column:
    """Whole days from birthday to ``as_of`` divided by 365, truncated; null when the
    birthday is null or not a ``yyyy-MM-dd`` date."""
    born = F.try_to_date(birthday, "yyyy-MM-dd")
    _dt.date.fromisoformat(as_of)
    days = F.datediff(F.lit(as_of).cast("date"), born)
    return (days / F.lit(365)).cast("int")


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age <= 20, F.lit("up to 20"))
            .when(age <= 30, F.lit("21 to 30"))
            .otherwise(F.lit("over 30")))


def gender_name(gender: Column) -> Column:
    """``F`` (exactly) is female; anything else, null included, is male."""
    return F.when(F.coalesce(gender == "F", F.lit(False)), F.lit("female")).otherwise(F.lit("male"))


def user_profile(users: DataFrame, as_of: str) -> DataFrame:
    """User id with age, age band and gender name as of a date."""
    age = age_years(F.col("birthday"), as_of)
    return users.select(F.col("id").alias("user_id"), age.alias("user_age"),
                        age_band(age).alias("age_band"),
                        gender_name(F.col("gender")).alias("user_gender"))
