"""Queries without an exact SQL statement, checked by brute force, round trips and invariants."""

import datetime as dt
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from netpulse.functions.codec import EVENT_COLUMNS, decode_events
from netpulse.operators import daily, windows
from netpulse.plans import history, jobs, messages
from netpulse.plans.messages import _decode_sql
from tests.conftest import assert_same_rows, data_dir, duck

SF = "sf0.01"


@pytest.fixture(scope="module")
def sf_dir():
    return data_dir(SF)


@pytest.fixture(scope="module")
def valid_pd(spark, sf_dir):
    return messages.valid_events(spark, sf_dir).toPandas()


def test_every_message_is_valid_or_invalid(spark, sf_dir):
    total = spark.read.parquet(f"{sf_dir}/usage_messages.parquet").count()
    assert messages.valid_events(spark, sf_dir).count() + messages.invalid_events(spark, sf_dir).count() == total


def _split_partials(valid, exact):
    parts = None
    for k in range(3):
        part = windows.window_metrics(valid.filter(F.col("msg_offset") % 3 == k), keep_exact=exact)
        part = part.withColumn("created_at", F.current_timestamp())
        parts = part if parts is None else parts.unionByName(part)
    return parts


def test_split_batches_consolidate_to_the_whole(spark, sf_dir):
    valid = messages.valid(spark, sf_dir)
    merged = daily.consolidate(_split_partials(valid, False)).select(
        "window_start", "window_end", "metric_type", "metric_key", "metric_value")
    assert_same_rows(merged.collect(), windows.window_metrics(valid).collect())


def test_split_batches_with_exact_totals_consolidate_exactly(spark, sf_dir):
    valid = messages.valid(spark, sf_dir)
    merged = windows.merge_partials(_split_partials(valid, True)).select(windows.METRIC_COLUMNS)
    whole = windows.window_metrics(valid)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_daily_stats_from_metrics_equal_direct(spark, sf_dir):
    metrics = messages.window_metrics(spark, sf_dir).withColumn("created_at", F.current_timestamp())
    assert_same_rows(daily.daily_stats(metrics).collect(), messages.messages_to_daily_stats(spark, sf_dir).collect())


def test_call_duration_percentiles_rank_error(spark, sf_dir, valid_pd):
    groups = {}
    for r in messages.valid_events(spark, sf_dir).collect():
        if r["event_type"] == "call" and r["duration_seconds"] is not None:
            groups.setdefault((r["timestamp"].date(), r["region"]), []).append(r["duration_seconds"])
    groups = {k: sorted(v) for k, v in groups.items()}
    got = messages.call_duration_percentiles(spark, sf_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        values = groups[(row.event_date, row.region)]
        n = len(values)
        assert row.calls == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = getattr(row, col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_subscribers_within_five_percent(spark, sf_dir):
    exact = {(r[0], r[1]): r[2] for r in messages.distinct_subscribers_daily(spark, sf_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in messages.distinct_subscribers_daily_approx(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, count in exact.items():
        assert approx[key] >= 1 and abs(approx[key] - count) <= 0.05 * count


def test_anomaly_payload_round_trip(spark, sf_dir):
    records = messages.anomaly_records(spark, sf_dir)
    back = decode_events(records, value_col="event_data").select(*EVENT_COLUMNS)
    invalid = messages.invalid_events(spark, sf_dir).select(*EVENT_COLUMNS)
    assert_same_rows(back.collect(), invalid.collect())
    assert records.filter(F.col("reason") != "invalid_data").count() == 0
    assert all(json.loads(r[0]) is not None for r in records.select("event_data").collect())


def test_published_messages_decode_to_the_valid_events(spark, sf_dir):
    published = jobs.publish_events(spark, sf_dir)
    back = decode_events(published, value_col="value").select(*EVENT_COLUMNS)
    assert_same_rows(back.collect(), messages.valid_events(spark, sf_dir).select(*EVENT_COLUMNS).collect())


def test_top_subscribers_brute_force(spark, sf_dir, valid_pd):
    data = valid_pd[(valid_pd.event_type == "data_session") & valid_pd.msisdn.notna()]
    totals = data.groupby("msisdn").agg(total=("data_mb", lambda s: s.dropna().sum() if s.notna().any() else None),
                                        sessions=("data_mb", "size")).dropna(subset=["total"])
    top = totals.reset_index().sort_values(["total", "msisdn"], ascending=[False, True]).head(10)
    got = messages.top_subscribers_by_data(spark, sf_dir).orderBy("subscriber_rank").toPandas()
    assert got.subscriber_rank.tolist() == list(range(1, len(top) + 1))
    assert got.msisdn.tolist() == top.msisdn.tolist()
    assert got.total_data_mb.round(6).tolist() == top.total.round(6).tolist()


def test_sample_anomalies_repeatable_and_from_table(spark, sf_dir):
    first = history.sample_anomalies(spark, sf_dir).collect()
    assert first == history.sample_anomalies(spark, sf_dir).collect()
    table = pd.read_parquet(f"{sf_dir}/anomaly_history.parquet")
    assert len(first) == min(10, len(table))
    stored = set(zip(table.event_data, table.reason))
    assert all((r["event_data"], r["reason"]) in stored for r in first)


def test_stored_anomalies_decode_and_revalidate(spark, sf_dir):
    fields = [c for c in EVENT_COLUMNS if c != "timestamp"]
    sql = (f"WITH parsed AS ({_decode_sql('anomaly_history', 'event_data', 'reason, created_at')}) "
           f"SELECT {', '.join(fields)}, reason, created_at FROM parsed")
    expected = duck(sf_dir).sql(sql).fetchall()
    got = history.stored_anomaly_fields(spark, sf_dir)
    assert_same_rows(got.select(*fields, "reason", "created_at").collect(), expected)
    stored = spark.read.parquet(f"{sf_dir}/anomaly_history.parquet")
    for row in decode_events(stored, value_col="event_data", keep=["event_data"]).collect():
        try:
            text = json.loads(row["event_data"]).get("timestamp")
        except (ValueError, AttributeError):
            text = None
        try:
            parsed = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            parsed = None
        assert row["timestamp"] == parsed, row
    revalidated = history.revalidate_stored_anomalies(spark, sf_dir)
    assert revalidated.count() == got.count()
    assert revalidated.filter(F.col("failed_rules").isNotNull()).count() > 0


def test_region_spelling_variants_brute_force(spark, sf_dir):
    from netpulse.functions.text import canonical

    counts = {}
    for r in messages.valid_events(spark, sf_dir).select("region").collect():
        if r[0] is not None:
            counts[r[0]] = counts.get(r[0], 0) + 1
    groups = {}
    for text, n in counts.items():
        groups.setdefault(canonical(text), []).append((text, n))
    expected = []
    for name, members in groups.items():
        total = sum(n for _, n in members)
        expected += [(name, text, n, len(members), n / total) for text, n in members]
    assert_same_rows(messages.region_spelling_variants(spark, sf_dir).collect(), expected)
    assert canonical("Lakeshore\u00a0") == canonical(" lakeshore") == "lakeshore"
    assert canonical("Valbre\u0301sa") == canonical("Valbr\u00e9sa")


def test_subscriber_sessions_equal_spark_session_windows(spark, sf_dir):
    from netpulse.functions.metrics import exact

    t = F.col("event_type")
    reference = (messages.valid(spark, sf_dir)
                 .groupBy("msisdn", F.session_window("timestamp", "30 minutes").alias("s"))
                 .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(t == "call", 1)).alias("calls"),
                      F.coalesce(F.sum(F.when(t == "call", F.col("duration_seconds").cast("long"))), F.lit(0))
                      .alias("call_seconds"),
                      F.count(F.when(t == "data_session", 1)).alias("data_sessions"),
                      F.coalesce(F.sum(exact(F.when(t == "data_session", F.col("data_mb")))).cast("double"),
                                 F.lit(0.0)).alias("data_mb"))
                 .select("msisdn", F.col("s.start"), F.col("s.end"), "events", "calls", "call_seconds",
                         "data_sessions", "data_mb"))
    assert_same_rows(messages.subscriber_sessions(spark, sf_dir).collect(), reference.collect())
