"""Every job with reference SQL returns exactly the reference's rows at sf0.01."""

import pytest

from martflow.plans import accounts, orders, reference_sql, traffic
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "parse_app_log": traffic.parse_app_log,
    "normalize_changes": orders.normalize_changes,
    "route_by_table": orders.route_by_table,
    "route_changes": orders.route_changes,
    "lookup_current_user": orders.lookup_current_user,
    "fix_new_flag": traffic.fix_new_flag,
    "daily_unique_visits": traffic.daily_unique_visits,
    "bounce_entries": traffic.bounce_entries,
    "visitor_stats": traffic.visitor_stats,
    "daily_pv_uv": traffic.daily_pv_uv,
    "visitors_by_hour": traffic.visitors_by_hour,
    "visitors_by_new_flag": traffic.visitors_by_new_flag,
    "daily_active_devices": traffic.daily_active_devices,
    "first_seen_devices": traffic.first_seen_devices,
    "daily_distinct_devices": traffic.daily_distinct_devices,
    "segmented_uv": traffic.segmented_uv,
    "hourly_pv_uv_upsert": traffic.hourly_pv_uv,
    "split_display_log": traffic.split_display_log,
    "search_word_counts": traffic.search_word_counts,
    "order_facts": orders.order_facts,
    "order_wide": orders.order_wide,
    "payment_wide": orders.payment_wide,
    "flatten_sku": orders.flatten_sku,
    "upsert_dimensions": orders.upsert_dimensions,
    "enrich_orders": orders.enrich_orders,
    "enrich_order_lines": orders.enrich_order_lines,
    "first_orders": orders.first_orders,
    "province_stats": orders.province_stats,
    "province_revenue": orders.province_revenue,
    "brand_revenue": orders.brand_revenue,
    "split_start_log": traffic.split_start_log,
    "split_page_log": traffic.split_page_log,
    "pages_with_displays_outer": traffic.pages_with_displays_outer,
    "visitor_ratios": traffic.visitor_ratios,
    "current_orders": orders.current_orders,
    "current_sku_dimension": orders.current_sku_dimension,
    "payment_running_changelog": orders.payment_running_changelog,
    "sku_price_as_of": orders.sku_price_as_of,
    "orders_soon_after_signup": orders.orders_soon_after_signup,
    "lake_hourly_ingest": orders.lake_hourly_ingest,
    "compact_partitions": orders.compact_partitions,
    "product_stats": orders.product_stats,
    "gmv_of_day": orders.gmv_of_day,
    "top_spu": orders.top_spu,
    "top_categories": orders.top_categories,
    "top_brands": orders.top_brands,
    "daily_overview": orders.daily_overview,
    "order_status_totals": orders.order_status_totals,
    "skus_carted_and_ordered": orders.skus_carted_and_ordered,
    "skus_carted_never_ordered": orders.skus_carted_never_ordered,
    "cart_order_pairs_all": orders.cart_order_pairs_all,
    "uncarted_order_units": orders.uncarted_order_units,
    "distinct_price_sum": orders.distinct_price_sum,
    "largest_orders_page": orders.largest_orders_page,
    "province_user_revenue": orders.province_user_revenue,
    "orders_by_known_users": orders.orders_by_known_users,
    "unseen_order_users": orders.unseen_order_users,
    "buffered_order_join": orders.buffered_order_join,
    "sliding_window_order_join": orders.sliding_window_order_join,
    "allocate_payment": orders.allocate_payment,
    "visit_sessions": traffic.visit_sessions,
    "device_retention": traffic.device_retention,
    "purchase_funnel": orders.purchase_funnel,
    "order_lifecycle": orders.order_lifecycle,
    "routed_dimensions": orders.routed_dimensions,
    "user_history": orders.user_history,
    "brand_daily_revenue": orders.brand_daily_revenue,
    "spu_distinct_orders": orders.spu_distinct_orders,
    "spend_report": accounts.spend_report,
    "hourly_txn_averages": accounts.hourly_txn_averages,
    "fraud_alerts": accounts.fraud_alerts,
    "count_window_average": accounts.count_window_average,
    "running_account_stats": accounts.running_account_stats,
    "running_distinct_avg": accounts.running_distinct_avg,
    "trailing_minute_spend": accounts.trailing_minute_spend,
    "trailing_ten_txns": accounts.trailing_ten_txns,
    "row_frame_sums": accounts.row_frame_sums,
}

SQL = reference_sql.all_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """sf0.01, and the small copy of the tables with nulls, repeats and repeated keys."""
    import os

    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(name, spark, folder):
    path, con = folder
    got = rows_of_spark(JOBS[name](spark, path))
    want = rows_of_duck(con, SQL[name])
    assert_same_rows(got, want, name)
