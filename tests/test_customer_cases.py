"""Searches, channels, buyers, order totals and late events on small made-up tables."""

import datetime as dt
from decimal import Decimal

from martflow.operators import applog, commerce, journeys

NOON = dt.datetime(2026, 3, 2, 12)


def at(seconds):
    return None if seconds is None else NOON + dt.timedelta(seconds=seconds)


def events(spark, *rows):
    """Rows (seconds, mid, uid, ch, page_id, last_page_id, item), in order of arrival."""
    return spark.createDataFrame(
        [(0, i, at(i), at(s), "page", *rest) for i, (s, *rest) in enumerate(rows)],
        "kafka_partition int, kafka_offset long, kafka_ts timestamp, ts timestamp, kind string, mid string, "
        "uid string, ch string, page_id string, last_page_id string, item string")


def test_a_search_owns_views_up_to_the_next_search_or_entry(spark):
    rows = events(
        spark, (0, "a", None, None, "good_list", "home", " Green\u3000TEA "), (1, "a", None, None, "good_detail", "good_list", "1"),
        (2, "a", None, None, "good_detail", "good_list", "2"), (3, "a", None, None, "good_list", "home", "green tea"),
        (4, "a", None, None, "home", "", None), (5, "a", None, None, "payment", "trade", None),
        (6, "b", None, None, "good_list", None, "ＧＲＥＥＮ tea"), (7, "b", None, None, "payment", "trade", None),
        (8, "c", None, None, "good_list", "home", " "), (9, "c", None, None, "good_list", "home", None))
    found = journeys.search_outcomes(rows).collect()
    assert sorted(map(tuple, found)) == [("", 1, 1, 0, 0), ("green tea", 3, 2, 1, 1)]


def test_orders_count_for_the_channel_of_the_last_event(spark):
    rows = events(spark, (0, "a", "7", "web", "x", "", None), (5, "b", "7", "app", "x", "", None),
                  (5, "a", "7", None, "x", "", None), (9, "a", "7", "late", "x", "", None), (0, "a", "x", "none", "x", "", None))
    orders = spark.createDataFrame(
        [(1, 7, at(4), Decimal(3)), (2, 7, at(5), None), (3, 8, at(5), Decimal(2)), (4, None, at(5), None), (5, 7, None, None)],
        "id long, user_id long, create_ts timestamp, total_amount decimal(18,2)")
    found = {(r.dt and r.dt.day, r.ch): (r.orders, r.buyers, r.amount) for r in journeys.channel_revenue(orders, rows).collect()}
    assert found == {(2, "web"): (1, 1, 3), (2, None): (3, 2, 2), (None, None): (1, 1, 0)}


def test_buyers_are_scored_by_the_share_that_does_worse(spark):
    pays = spark.createDataFrame(
        [(u, o, at(-86_400 * u), Decimal(a)) for u, o, a in [(1, 1, 50), (2, 2, 40), (3, 3, 30), (4, 4, 30), (5, 5, 10), (5, 6, 5)]]
        + [(None, 9, at(0), Decimal(1)), (6, 9, None, Decimal(1))],
        "user_id long, order_id long, pay_ts timestamp, total_amount decimal(18,2)")
    found = journeys.customer_value(pays, "2026-03-04").collect()
    assert sorted((r.user_id, r.recency_days, r.orders, r.recency_score, r.orders_score, r.amount_score) for r in found) == [
        (1, 3, 1, 5, 1, 5), (2, 4, 1, 4, 1, 4), (3, 5, 1, 3, 1, 2), (4, 6, 1, 2, 1, 2), (5, 7, 2, 1, 5, 1)]


def test_orders_that_do_not_add_up(spark):
    def table(names, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{n} {'long' if 'id' in n or n == 'sku_num' else 'decimal(18,2)'}" for n in names))
    ten, five = Decimal(10), Decimal(5)
    found = commerce.order_differences(
        table(["id", "original_total_amount", "total_amount"], (1, ten, five), (2, ten, ten), (3, None, ten), (4, ten, ten)),
        table(["order_id", "order_price", "sku_num"], (1, five, 2), (2, five, 1), (4, ten, 1), (None, ten, 1)),
        table(["order_id", "total_amount"], (1, five), (4, five), (9, five)),
        table(["order_id", "refund_amount"], (1, five), (2, five), (4, five))).collect()
    assert sorted(tuple(r)[:1] + tuple(r)[6:] for r in found) == [
        (2, False, True, False, True), (3, False, True, False, False), (4, False, False, True, False), (9, True, True, True, False)]


def test_events_behind_the_watermark(spark):
    rows = events(spark, (10, *"abcdef"), (5, *"abcdef"), (8, *"abcdef"), (30, *"abcdef"), (9, *"abcdef"))
    found = applog.watermark_losses(rows).collect()
    assert sorted((r.delay_s, r.events, r.late, r.max_lag_ms) for r in found) == [
        (0, 5, 3, 21_000), (2, 5, 2, 21_000), (5, 5, 1, 21_000), (10, 5, 1, 21_000), (20, 5, 1, 21_000)]
