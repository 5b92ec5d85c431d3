"""Plan shape of every job: no Cartesian products or nested-loop joins, Python only
where it is meant to run, and no unpartitioned window except over small
already-aggregated tables."""

import inspect
import os
import re

import pytest

from martflow.plans import accounts, orders, traffic

# Jobs whose plans may evaluate Python: NFKC normalisation of search phrases and the
# pandas aggregate.
PYTHON_ALLOWED = {"extract_keywords", "keyword_stats", "top_keywords", "product_keyword_stats",
                  "distinct_udaf", "search_outcomes"}
# How many windows without partitions a job may run. The final rankings run one over at most a
# page of already aggregated or limited rows, and the lake report over one row per hour. Late
# events are found over one row per ten seconds of arrival, and each score of a buyer over a
# thousand ranges of values.
GLOBAL_WINDOW_ALLOWED = {"top_spu": 1, "top_categories": 1, "top_brands": 1, "top_keywords": 1,
                         "largest_orders_page": 1, "lake_hourly_ingest": 1, "watermark_losses": 1,
                         "customer_value": 3}

JOBS = {f"{m.__name__.rsplit('.', 1)[1]}.{name}": fn
        for m in (accounts, orders, traffic)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
        and name not in ("compact_partitions",)}


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("key", sorted(JOBS))
def test_plan_shape(key, spark, data_root):
    name = key.split(".", 1)[1]
    df = JOBS[key](spark, os.path.join(data_root, "sf0.001"))
    nodes = list(_nodes(df._jdf.queryExecution().sparkPlan()))
    kinds = [n.getClass().getSimpleName() for n in nodes]
    assert "CartesianProductExec" not in kinds
    assert "BroadcastNestedLoopJoinExec" not in kinds
    if name not in PYTHON_ALLOWED:
        assert not any(re.search(r"Python|InPandas", k) for k in kinds), kinds
    global_windows = [n for n, k in zip(nodes, kinds)
                      if k == "WindowExec" and n.partitionSpec().size() == 0]
    if name in GLOBAL_WINDOW_ALLOWED:
        assert len(global_windows) <= GLOBAL_WINDOW_ALLOWED[name]
    else:
        assert not global_windows, "window without partition keys"


def test_event_messages_move_each_line_once(spark, data_root):
    """Also when the devices are too many to broadcast, only ids go to the flags, not whole lines."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = traffic.event_messages(spark, os.path.join(data_root, "sf0.001"))
        moved = [n.schema().catalogString() for n in _nodes(df._jdf.queryExecution().executedPlan())
                 if n.getClass().getSimpleName() in ("ShuffleExchangeExec", "ReusedExchangeExec")]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len([s for s in moved if "line:string" in s]) == 1, moved
