"""Sums kept by a stream equal the batch jobs, and a small batch changes little."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martflow.operators import applog, rollups
from martflow.plans import traffic
from martflow.plans.inputs import Layers
from martflow.sources import tables, versions
from martflow.streaming import sources, sums


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_sums_equal_batch_with_late_repeated_and_merged_lines(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    lines = pq.read_table(tables.table_path(src, "log_lines")).sort_by([("kafka_ts", "ascending")])
    n = lines.num_rows
    late, early, rest = lines.slice(0, 10), lines.slice(10, n // 2 - 10), lines.slice(n // 2)
    words = tables.read_table(spark, src, "keyword_dict")
    (tmp_path / "in").mkdir()
    for landed in ([rest, early], [rest.slice(0, 50), late]):  # a restart lies between them
        for part in landed:
            number = len(os.listdir(tmp_path / "in"))
            pq.write_table(part, tmp_path / "in" / f"part-{number}.parquet")
        stream = sources.message_files_stream(spark, f"{tmp_path}/in", sources.LOG_LINE_SCHEMA, 1)
        sums.keep_traffic_sums(stream, words, f"{tmp_path}/out", f"{tmp_path}/ck", merge_every=2).awaitTermination()
    for job, kept in ((traffic.visitor_stats, sums.visitor_stats), (traffic.hourly_pv_uv, sums.hourly_pv_uv),
                      (traffic.keyword_stats, sums.keyword_stats)):
        want = job(spark, src)
        assert _rows(kept(spark, f"{tmp_path}/out"), want.columns) == _rows(want, want.columns), job.__name__
    events = Layers(spark, src).events
    want, got = (x.groupBy("window", "sku_id").agg(F.sum("display_ct"), F.sum("click_ct")) for x in (
        rollups.product_traffic(applog.product_impressions(applog.split_display_log(events)),
                                applog.product_clicks(events)),
        sums.product_traffic(spark, f"{tmp_path}/out")))
    assert want.count() > 0 and _rows(got, want.columns) == _rows(want, want.columns)
    parts = versions.current(spark, f"{tmp_path}/out/visitor_sums", "batch").groupBy("batch").count()
    held = {r["batch"]: r["count"] for r in parts.collect()}
    assert 1 not in held and 2 not in held  # merged, and repeated lines that change nothing
    assert 0 < held[3] < held[0] / 5
    assert versions.current(spark, f"{tmp_path}/out/received", "batch").where(F.col("batch") == 0).count() > n // 2
