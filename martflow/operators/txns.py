"""Card-transaction operators: hourly spend, fraud alerts, pair averages and running
or trailing statistics per account.

Transactions repeat as exact copies, so every operator starts from one row per
``txn_id``. Within an account the order is ``(transaction_time, txn_id)``. A few
accounts are very busy, so ordered work goes through ``martflow.operators.ordered``,
which splits each account into time or sequence buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.timefmt import time_bucket
from martflow.operators.ordered import (range_frame, row_frame, running_totals,
                                        with_sequence)

ORDER = ["transaction_time", "txn_id"]
KEY = ["account_id"]


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per transaction id (repeated rows are exact copies)."""
    return txns.dropDuplicates(["txn_id"])


def spend_report(txns: DataFrame) -> DataFrame:
    """Spend per account and UTC hour, labelled with the hour's start."""
    return (unique_txns(txns)
            .groupBy("account_id", F.window("transaction_time", "1 hour").alias("w"))
            .agg(F.sum("amount").alias("amount"))
            .select("account_id", F.col("w.start").alias("log_ts"), "amount"))


def hourly_txn_averages(txns: DataFrame) -> DataFrame:
    """Hourly mean amount and count per account, with window start, end and row time
    (the window end minus one microsecond)."""
    return (unique_txns(txns)
            .groupBy("account_id", F.window("transaction_time", "1 hour").alias("w"))
            .agg(F.avg("amount").alias("avg_amount"), F.count(F.lit(1)).alias("txns"))
            .select("account_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    F.window_time(F.col("w")).alias("row_time"), "avg_amount", "txns"))


def fraud_alerts(txns: DataFrame, small: float = 1.0, large: float = 500.0,
                 within_seconds: int = 60, bucket_seconds: int = 600) -> DataFrame:
    """Alert on a charge over ``large`` that directly follows a charge under
    ``small`` on the same account at most ``within`` later (strict amount bounds)."""
    t = unique_txns(txns).select("txn_id", "account_id", "amount", "transaction_time")
    prev = {
        "_prev_id": lambda w: F.lag("txn_id").over(w),
        "_prev_amount": lambda w: F.lag("amount").over(w),
        "_prev_time": lambda w: F.lag("transaction_time").over(w),
    }
    # Only a predecessor at most ``within`` earlier can raise an alert, so a
    # per-bucket lag with a look-back of ``within`` finds every alert.
    span_us = within_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    t_us = F.unix_micros("transaction_time")
    bucket = F.floor(t_us / F.lit(bucket_us)).cast("bigint")
    native = t.withColumn("_b", bucket).withColumn("_native", F.lit(True))
    tail = (t.where(t_us - bucket * F.lit(bucket_us) >= F.lit(bucket_us - span_us))
            .withColumn("_b", bucket + 1).withColumn("_native", F.lit(False)))
    w = Window.partitionBy("account_id", "_b").orderBy(*ORDER)
    both = native.unionByName(tail)
    out = both.select("*", *[fn(w).alias(n) for n, fn in prev.items()])
    gap = F.unix_micros("transaction_time") - F.unix_micros("_prev_time")
    alert = ((F.col("amount") > large) & (F.col("_prev_amount") < small) & (gap <= span_us))
    return (out.where(F.col("_native") & alert)
            .select("txn_id", "account_id", F.col("_prev_id").alias("small_txn_id"), "amount",
                    "transaction_time"))


def numbered_txns(txns: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Unique transactions with ``seq``, their 1-based position in the account."""
    return with_sequence(unique_txns(txns), KEY, ORDER,
                         time_bucket("transaction_time", bucket_seconds))


def count_window_average(txns: DataFrame) -> DataFrame:
    """Integer average (in cents, divided by 200) of each consecutive pair of an
    account's charges; an unpaired last charge gives no row."""
    n = numbered_txns(txns).withColumn("pair_no", ((F.col("seq") + 1) / 2).cast("int"))
    cents = F.round(F.col("amount") * 100).cast("bigint")
    pairs = n.groupBy("account_id", "pair_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents).alias("_cents"),
        F.max_by("txn_id", "seq").alias("last_txn_id"))
    return (pairs.where(F.col("_n") == 2)
            .select("account_id", "pair_no", "last_txn_id",
                    F.expr("_cents div 200").cast("bigint").alias("avg_amount")))


def running_account_stats(txns: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Running mean, max and min amount per account up to each transaction's time;
    transactions at equal times share a result."""
    t = unique_txns(txns)
    r = running_totals(t, KEY, "transaction_time", time_bucket("transaction_time", bucket_seconds),
                       sums=["amount"], maxes=["amount"], mins=["amount"], count_name="_n")
    return r.select("txn_id", "account_id", "transaction_time",
                    (F.col("run_sum_amount") / F.col("_n")).alias("run_avg"),
                    F.col("run_max_amount").alias("run_max"),
                    F.col("run_min_amount").alias("run_min"))


def running_distinct_avg(txns: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Running mean of an account's distinct amounts up to each transaction's time.

    Each distinct amount contributes once, at the first time it appears; the
    running sums of contributions are read at every transaction.
    """
    t = unique_txns(txns)
    contrib = (t.groupBy("account_id", "amount")
               .agg(F.min("transaction_time").alias("transaction_time"))
               .select("account_id", "transaction_time",
                       F.col("amount").alias("_v"), F.lit(1).alias("_c"),
                       F.lit(None).cast("bigint").alias("txn_id")))
    rows = t.select("account_id", "transaction_time", F.lit(0.0).alias("_v"),
                    F.lit(0).alias("_c"), "txn_id")
    both = rows.unionByName(contrib)
    r = running_totals(both, KEY, "transaction_time",
                       time_bucket("transaction_time", bucket_seconds), sums=["_v", "_c"])
    return (r.where(F.col("txn_id").isNotNull())
            .select("txn_id", "account_id",
                    (F.col("run_sum__v") / F.col("run_sum__c")).alias("run_distinct_avg")))


def trailing_minute_spend(txns: DataFrame, span_seconds: int = 60,
                          bucket_seconds: int = 600) -> DataFrame:
    """Per transaction, the account's spend and count over the preceding span, both
    bounds and equal times included."""
    out = range_frame(unique_txns(txns), KEY, "transaction_time", span_seconds, bucket_seconds,
                      {"amount_1m": lambda w: F.sum("amount").over(w),
                       "count_1m": lambda w: F.count(F.lit(1)).over(w)})
    return out.select("txn_id", "account_id", "amount_1m", F.col("count_1m").cast("bigint"))


def trailing_ten_txns(txns: DataFrame, n: int = 10) -> DataFrame:
    """Per transaction, the sum over it and up to ``n`` immediately preceding ones."""
    out = row_frame(numbered_txns(txns), KEY, "seq", -n, 0,
                    {"sum_11": lambda w: F.sum("amount").over(w),
                     "count_11": lambda w: F.count(F.lit(1)).over(w)})
    return out.select("txn_id", "account_id", "sum_11", F.col("count_11").cast("bigint"))


def row_frame_sums(txns: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Per transaction, the account's cumulative sum and the sum from one row before
    to two rows after."""
    n = numbered_txns(txns)
    block = F.floor((F.col("seq") - 1) / F.lit(block_rows)).cast("bigint")
    cum = running_totals(n, KEY, "seq", block, sums=["amount"])
    near = row_frame(cum, KEY, "seq", -1, 2, {"near_sum": lambda w: F.sum("amount").over(w)},
                     block_rows=block_rows)
    return near.select("txn_id", "account_id", F.col("run_sum_amount").alias("cum_sum"), "near_sum")


def distinct_value_spread(txns: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Population standard deviation of each account's distinct amounts, computed by
    a user-defined pandas aggregate applied to distinct values.

    The aggregate returns the count, mean and squared deviations of a salted slice of an
    account's distinct values. Spark merges the slices, of which an account has at most
    ``salt_buckets``, so no account's values are ever gathered in one task.
    """
    from martflow.functions.aggregates import count_of, mean_of, squared_deviations_of

    distinct = unique_txns(txns).select("account_id", "amount").dropDuplicates()
    salted = distinct.withColumn("_salt", F.pmod(F.xxhash64("amount"), F.lit(salt_buckets)))
    part = salted.groupBy("account_id", "_salt").agg(
        count_of("amount").alias("n"), mean_of("amount").alias("m"),
        squared_deviations_of("amount").alias("q"))
    merged = F.expr("""aggregate(parts, struct(0D as n, 0D as m, 0D as q), (a, p) -> struct(
        a.n + p.n as n, a.m + (p.m - a.m) * p.n / (a.n + p.n) as m,
        a.q + p.q + pow(p.m - a.m, 2) * a.n * p.n / (a.n + p.n) as q))""")
    tot = part.where("n > 0").groupBy("account_id").agg(
        F.collect_list(F.struct("n", "m", "q")).alias("parts")).select("account_id", merged.alias("t"))
    return tot.select("account_id", F.col("t.n").cast("bigint").alias("distinct_amounts"),
                      F.sqrt(F.col("t.q") / F.col("t.n")).alias("amount_spread"))
