"""A job about one day reads only that day's rows and answers like the full rollup."""

import pytest

from martflow.plans import orders, traffic
from martflow.plans.inputs import Layers


@pytest.mark.parametrize("job", [traffic.visitor_stats, traffic.keyword_stats,
                                 orders.product_stats, orders.province_stats])
@pytest.mark.parametrize("day", ["2026-03-02", "2026-03-05"])
def test_one_day_equals_the_full_rollup(spark, sf001, job, day):
    def rows(df):
        return sorted((tuple(r) for r in df.where(df.stt.startswith(day)).collect()), key=repr)
    assert rows(job(spark, sf001, day)) == rows(job(spark, sf001)) != []


def test_one_day_keeps_only_rows_near_it(spark, sf001):
    day, full = Layers(spark, sf001, day="2026-03-05"), Layers(spark, sf001)
    assert 0 < day.events.count() < full.events.count() / 3
    assert 0 < day.orders.count() < full.orders.count() / 3
