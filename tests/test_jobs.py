"""Batch jobs that write tables: replacing days, reruns, rejected arguments, compaction, backfill."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from netpulse.operators import daily
from netpulse.plans import history, jobs
from netpulse.sources.tables import read_daily_stats, read_messages, read_metric_history, read_rollup_requests
from tests.conftest import assert_same_rows, data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def sf_dir():
    return data_dir(SF)


def fresh(scratch_dir, name):
    path = os.path.join(scratch_dir, f"{name}-{os.urandom(4).hex()}")
    return path


def stored_daily(spark, sf_dir, scratch_dir):
    path = fresh(scratch_dir, "daily")
    jobs.write_daily_stats(read_daily_stats(spark, sf_dir), path)
    return path


def stored_metrics(spark, sf_dir, scratch_dir):
    path = fresh(scratch_dir, "metrics")
    jobs.write_metric_table(read_metric_history(spark, sf_dir), path)
    return path


@pytest.mark.parametrize("ds,day", [("2026-03-16", dt.date(2026, 3, 16)), ("2026-3-7", dt.date(2026, 3, 7))])
def test_day_argument_accepted(ds, day):
    assert jobs.parse_day_argument(ds) == day


@pytest.mark.parametrize("ds", [None, "", " 2026-03-09", "2026/03/08", "20260311", "2026-02-30",
                                "2026-03-10T00:00:00", "2026-03-10\n", "2026-13-01"])
def test_day_argument_rejected(ds):
    with pytest.raises(jobs.InvalidDayArgument):
        jobs.parse_day_argument(ds)


def test_day_argument_in_spark_agrees(spark):
    cases = [None, "", " 2026-03-09", "2026/03/08", "20260311", "2026-02-30", "2026-03-10T00:00:00",
             "2026-03-10\n", "2026-3-07", "2026-03-16", "2026-13-01"]
    rows = spark.createDataFrame([(c,) for c in cases], "ds string").select(
        "ds", jobs.day_argument(F.col("ds")).alias("day")).collect()
    for row in rows:
        try:
            expected = jobs.parse_day_argument(row["ds"])
        except jobs.InvalidDayArgument:
            expected = None
        assert row["day"] == expected, row["ds"]


def test_daily_rollup_replaces_exactly_one_day(spark, sf_dir, scratch_dir):
    table = stored_daily(spark, sf_dir, scratch_dir)
    metrics = read_metric_history(spark, sf_dir)
    run = jobs.run_daily_rollup(spark, metrics, table, "2026-03-16")
    day = run.day
    assert run.metric_rows == history.count_for_day(spark, sf_dir, day).first()["metric_rows"]
    after = jobs.read_daily_table(spark, table)
    before = read_daily_stats(spark, sf_dir)
    assert_same_rows(after.filter(F.col("stat_date") != F.lit(day)).collect(),
                     before.filter(F.col("stat_date") != F.lit(day)).collect())
    expected_day = history.daily_stats_all_days(spark, sf_dir).filter(F.col("stat_date") == F.lit(day))
    assert_same_rows(after.filter(F.col("stat_date") == F.lit(day)).collect(), expected_day.collect())
    after_rows = after.collect()
    jobs.run_daily_rollup(spark, metrics, table, "2026-03-16")
    assert_same_rows(jobs.read_daily_table(spark, table).collect(), after_rows)


def test_daily_rollup_of_a_day_without_metrics_clears_it(spark, sf_dir, scratch_dir):
    table = stored_daily(spark, sf_dir, scratch_dir)
    stored_days = {r[0] for r in read_daily_stats(spark, sf_dir).select("stat_date").distinct().collect()}
    metric_days = {r[0] for r in read_metric_history(spark, sf_dir)
                   .select(F.to_date("window_start")).distinct().collect()}
    empty_day = sorted(stored_days - metric_days)[0]
    jobs.run_daily_rollup(spark, read_metric_history(spark, sf_dir), table, empty_day.isoformat())
    after = jobs.read_daily_table(spark, table)
    assert after.filter(F.col("stat_date") == F.lit(empty_day)).count() == 0
    assert after.count() == read_daily_stats(spark, sf_dir).filter(F.col("stat_date") != F.lit(empty_day)).count()


def test_rejected_argument_writes_nothing(spark, sf_dir, scratch_dir):
    table = stored_daily(spark, sf_dir, scratch_dir)
    before = jobs.read_daily_table(spark, table).collect()
    with pytest.raises(jobs.InvalidDayArgument):
        jobs.run_daily_rollup(spark, read_metric_history(spark, sf_dir), table, "2026/03/08")
    assert_same_rows(jobs.read_daily_table(spark, table).collect(), before)


def test_rollup_requests_replace_accepted_days(spark, sf_dir, scratch_dir):
    table, log = stored_daily(spark, sf_dir, scratch_dir), fresh(scratch_dir, "log")
    requests = read_rollup_requests(spark, sf_dir)
    result = jobs.run_rollup_requests(spark, read_metric_history(spark, sf_dir), requests, table, log)
    assert result.count() == requests.count()
    accepted = set()
    for r in requests.collect():
        try:
            accepted.add(jobs.parse_day_argument(r["ds"]))
        except jobs.InvalidDayArgument:
            pass
    assert {r["day"] for r in result.filter(F.col("status") == "done").collect()} == accepted
    computed = history.daily_stats_all_days(spark, sf_dir)
    expected = (read_daily_stats(spark, sf_dir).filter(~F.col("stat_date").isin(list(accepted)))
                .unionByName(computed.filter(F.col("stat_date").isin(list(accepted)))))
    assert_same_rows(jobs.read_daily_table(spark, table).collect(), expected.collect())


def test_compaction_keeps_totals(spark, sf_dir, scratch_dir):
    table = stored_metrics(spark, sf_dir, scratch_dir)
    day = dt.date(2026, 3, 15)
    jobs.compact_day_partials(spark, table, day)
    after = jobs.read_metric_table(spark, table)
    original = read_metric_history(spark, sf_dir)
    assert_same_rows(daily.daily_stats(after).collect(), daily.daily_stats(original).collect())
    on_day = daily.for_day(after, day)
    assert on_day.count() == on_day.select(*daily.WINDOW_KEY).distinct().count()
    outside = lambda df: df.filter(F.to_date("window_start") != F.lit(day))
    assert_same_rows(outside(after).collect(), outside(original).collect())


def test_drop_repeated_rows(spark, sf_dir, scratch_dir):
    table = stored_metrics(spark, sf_dir, scratch_dir)
    jobs.drop_repeated_metric_rows(spark, table)
    after = jobs.read_metric_table(spark, table)
    assert_same_rows(after.collect(), read_metric_history(spark, sf_dir).dropDuplicates().collect())


def test_backfill_replaces_the_range_and_is_idempotent(spark, sf_dir, scratch_dir):
    table = stored_metrics(spark, sf_dir, scratch_dir)
    start, end = dt.date(2026, 3, 10), dt.date(2026, 3, 12)
    jobs.backfill_window_metrics(spark, read_messages(spark, sf_dir), table, start, end)
    first_rows = jobs.read_metric_table(spark, table).collect()
    first = spark.createDataFrame(first_rows, jobs.read_metric_table(spark, table).schema)
    from netpulse.plans import messages
    window = messages.window_metrics(spark, sf_dir)
    in_range = lambda df: df.filter((F.col("window_start") >= F.lit(dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)))
                                    & (F.col("window_start") < F.lit(dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc))))
    cols = ["window_start", "window_end", "metric_type", "metric_key", "metric_value"]
    assert_same_rows(in_range(first).select(*cols).collect(), in_range(window).collect())
    jobs.backfill_window_metrics(spark, read_messages(spark, sf_dir), table, start, end)
    assert_same_rows(jobs.read_metric_table(spark, table).select(*cols).collect(), first.select(*cols).collect())


def test_partitioned_daily_stats_round_trip(spark, sf_dir):
    assert_same_rows(jobs.partitioned_daily_stats(spark, sf_dir).collect(),
                     history.daily_stats_all_days(spark, sf_dir).collect())
