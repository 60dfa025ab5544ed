"""Physical plan checks: pushdown, pruning, one parse per message, no Python in the hot path."""

import datetime as dt

from netpulse.operators import daily
from netpulse.plans import history, messages
from netpulse.sources.tables import read_metric_history
from tests.conftest import data_dir

SF = "sf0.01"


def physical(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_day_filter_is_pushed_into_the_scan(spark):
    plan = physical(history.metrics_for_day(spark, data_dir(SF), dt.date(2026, 3, 15)))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    assert "LessThan(window_start" in plan


def test_only_needed_columns_are_read(spark):
    plan = physical(history.daily_total(spark, data_dir(SF)))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "created_at" not in schema and "window_end" not in schema
    assert "metric_value" in schema and "metric_type" in schema


def test_type_filter_is_pushed(spark):
    plan = physical(history.metrics_of_type(spark, data_dir(SF)))
    assert "EqualTo(metric_type,region_agg)" in plan


def test_each_message_is_parsed_once(spark):
    for df in [messages.valid_events(spark, data_dir(SF)), messages.window_metrics(spark, data_dir(SF)),
               messages.anomaly_records(spark, data_dir(SF))]:
        assert optimized(df).count("from_json") == 1


def test_no_python_udf_in_message_queries(spark):
    for name in ["window_metrics", "subscriber_daily_usage", "dedup_valid_events", "messages_to_daily_stats"]:
        plan = physical(getattr(messages, name)(spark, data_dir(SF)))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_window_metrics_use_one_aggregation_and_read_only_the_message(spark):
    plan = physical(messages.window_metrics(spark, data_dir(SF)))
    assert plan.count("Exchange hashpartitioning(window_start") == 1
    assert plan.count("Scan parquet") == 1
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "msg_value" in schema and "broker_ts" not in schema


def test_daily_stats_use_one_scan(spark):
    plan = physical(daily.daily_stats(read_metric_history(spark, data_dir(SF))))
    assert plan.count("Scan parquet") == 1 and "Expand" in plan


def test_top_n_is_not_a_global_sort(spark):
    plan = physical(messages.top_subscribers_by_data(spark, data_dir(SF)))
    assert "TakeOrderedAndProject" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark):
    """Per-subscriber and per-id aggregations have a map-side partial step, so a hot key is pre-aggregated."""
    for name in ["subscriber_daily_usage", "dedup_valid_events", "repeated_event_ids", "top_subscribers_by_data"]:
        plan = physical(getattr(messages, name)(spark, data_dir(SF)))
        assert "partial_" in plan, name
    assert "row_number" not in physical(messages.dedup_valid_events(spark, data_dir(SF))).lower()


def test_sessions_pre_aggregate_each_subscriber_before_ordering(spark):
    plan = physical(messages.subscriber_sessions(spark, data_dir(SF)))
    first_exchange = plan.rindex("Exchange hashpartitioning(msisdn")
    assert "partial_min" in plan[first_exchange:] and "partial_count" in plan[first_exchange:]


def test_rollup_of_a_laid_out_metrics_table_prunes_other_days(spark, scratch_dir):
    import os

    from netpulse.plans import jobs

    table = os.path.join(scratch_dir, f"metrics-{os.urandom(4).hex()}")
    jobs.write_metric_table(read_metric_history(spark, data_dir(SF)), table)
    day = dt.date(2026, 3, 16)
    plan = physical(jobs.daily_stats_for_days(jobs.read_metric_table(spark, table, with_date=True), [day]))
    filters = plan[plan.index("PartitionFilters:"):].split("]")[0]
    assert "window_date" in filters and "= 2026-03-16" in filters
