"""Every query with a DuckDB statement of its result gives the same rows as DuckDB running it."""

import pytest

from netpulse.plans import history, messages
from tests.conftest import assert_same_rows, data_dir, duck

MESSAGE_QUERIES = [
    "decode_messages", "parse_event_time", "rule_results", "valid_events", "invalid_events",
    "validation_summary_daily", "anomaly_counts_by_rule", "repeated_event_ids", "dedup_valid_events",
    "late_arrivals_by_day", "usage_by_type", "event_type_metrics", "region_window_counts", "region_metrics",
    "window_metrics", "messages_to_daily_stats", "top_subscribers_by_data", "subscriber_daily_usage",
    "event_mix_daily", "busiest_towers_daily", "distinct_subscribers_daily", "tower_hourly_load",
    "subscriber_sessions", "message_field_profile", "subscriber_weekly_retention", "cloned_sim_suspects",
]
HISTORY_QUERIES = [
    "consolidate_metrics", "metrics_for_day", "metrics_of_type", "daily_total", "daily_by_region",
    "daily_stats_all_days", "count_for_day", "count_metric_rows", "daily_usage_by_type", "hourly_region_counts",
    "latest_metrics", "daily_report", "daily_stats_drift", "stored_anomaly_summary", "stored_anomaly_fields",
    "revalidate_stored_anomalies",
]
CASES = [(messages, q) for q in MESSAGE_QUERIES] + [(history, q) for q in HISTORY_QUERIES]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_matches_duckdb_sql(spark, module, name, dataset):
    sf_dir = data_dir(dataset)
    actual = getattr(module, name)(spark, sf_dir).collect()
    expected = duck(sf_dir).sql(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(actual, expected)
