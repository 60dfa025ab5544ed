"""Merged daily summaries against exact counts and ranks over the same events."""

import os

from pyspark.sql import functions as F

from netpulse.operators import summaries
from netpulse.plans import jobs, messages
from netpulse.sources.sinks import read_partitioned
from tests.conftest import data_dir


def test_periods_match_exact_figures(spark):
    sf_dir = data_dir("sf0.01")
    valid = messages.valid_events(spark, sf_dir).select("timestamp", "region", "msisdn", "event_type", "duration_seconds").toPandas()
    got = jobs.usage_by_period(spark, sf_dir).collect()
    assert len(got) == len({(r.period, r.period_start, r.region) for r in got})
    for period in ("week", "month"):
        assert sum(r.events for r in got if r.period == period) == len(valid)
    day = valid["timestamp"].dt.date
    for r in sorted((r for r in got if r.period == "week"), key=lambda r: -r.events)[:10]:
        days = day.map(lambda d: 0 <= (d - r.period_start).days < 7)
        rows = valid[days & (valid["region"] == r.region)]
        calls = rows.loc[(rows["event_type"] == "call") & rows["duration_seconds"].notna(), "duration_seconds"]
        assert len(rows) == r.events and len(calls) == r.calls
        assert abs(r.subscribers - rows["msisdn"].nunique()) <= 0.05 * rows["msisdn"].nunique()
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            slack = 0.01 + 1 / len(calls)
            assert (calls < value).mean() - slack <= rank <= (calls <= value).mean() + slack


def test_a_day_is_replaced_alone_and_groups_without_calls_have_no_percentiles(spark, scratch_dir):
    def events(*rows):
        return spark.createDataFrame(rows, "t string, region string, msisdn string, event_type string, duration_seconds int").selectExpr(
            "timestamp(t) timestamp", "region", "msisdn", "event_type", "duration_seconds")

    path = os.path.join(scratch_dir, f"summaries-{os.urandom(4).hex()}")
    jobs.store_summaries(events(("2026-03-01 12:00:00", "a", "1", "sms", None), ("2026-03-02 12:00:00", "a", "1", "sms", None)), path)
    jobs.store_summaries(events(("2026-03-02 12:00:00", "a", "1", "sms", None), ("2026-03-02 12:00:00", None, "2", "call", 7)), path)
    stored = read_partitioned(spark, path, summaries.SUMMARY_SCHEMA)
    got = {r.region: tuple(r)[1:] for r in summaries.merge_summaries(stored, "region").collect()}
    assert got == {"a": (2, 1, 0, None, None, None), None: (1, 1, 1, 7, 7, 7)}
    assert summaries.merge_summaries(stored.filter(F.col("event_date") == "2026-03-01"), "region").count() == 1
    assert summaries.merge_summaries(stored.limit(0), "region").count() == 0
