"""Hand-written messages: decoding, rules, metrics and daily statistics."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from netpulse.functions.codec import decode_events
from netpulse.operators import daily, validation, windows
from netpulse.session import configure
from netpulse.sources.messages import MESSAGE_SCHEMA
from tests import golden


@pytest.fixture(scope="module")
def messages(spark):
    configure(spark)
    return spark.createDataFrame(golden.message_rows(), MESSAGE_SCHEMA)


@pytest.fixture(scope="module")
def decoded(messages):
    return decode_events(messages, keep=["msg_partition", "msg_offset", "broker_ts", "msg_value"])


def metric_map(rows):
    out = {}
    for r in rows:
        key = (r["window_start"].strftime("%Y-%m-%d %H:%M:%S"), r["metric_type"], r["metric_key"])
        assert key not in out
        out[key] = r["metric_value"]
    return out


def assert_metrics(actual, expected):
    assert set(actual) == set(expected)
    for key, value in expected.items():
        if value is None:
            assert actual[key] is None, key
        else:
            assert actual[key] == pytest.approx(value, rel=1e-12), key


def test_decoding_keeps_good_fields(decoded):
    rows = {r["event_id"]: r for r in decoded.collect()}
    assert rows["v07"]["data_mb"] is None and rows["v07"]["region"] == "Pellworth"
    assert rows["v02"]["timestamp"] == dt.datetime(2025, 11, 8, 10, 4, 59, 999999)
    assert rows["v11"]["timestamp"] == dt.datetime(2025, 11, 9, 0, 0)
    assert math.isnan(rows["a10"]["data_mb"])
    assert rows["a09"]["timestamp"] is None
    bad = [r for r in decoded.collect() if r["msg_value"] == "{bad"]
    assert len(bad) == 1 and all(bad[0][c] is None for c in ("event_id", "msisdn", "event_type", "timestamp"))


def test_failed_rules(decoded):
    invalid = validation.invalid_events(decoded).collect()
    assert {r["event_id"]: r["failed_rules"] for r in invalid} == golden.EXPECTED_FAILED_RULES
    assert validation.valid_events(decoded).count() + len(invalid) == decoded.count()


def test_anomaly_records(decoded):
    records = validation.anomaly_records(validation.invalid_events(decoded)).collect()
    payloads = {json.loads(r["event_data"]).get("event_id"): r for r in records}
    assert payloads[None]["event_data"] == "{}" and payloads[None]["raw_payload"] == "{bad"
    a10 = json.loads(payloads["a10"]["event_data"])
    assert a10["data_mb"] == "NaN" and a10["timestamp"] == "2025-11-08T10:00:00.000000Z"
    assert "region" not in a10
    assert {r["reason"] for r in records} == {"invalid_data"}


def test_window_metrics(decoded):
    valid = validation.valid_events(decoded)
    assert_metrics(metric_map(windows.window_metrics(valid).collect()), golden.EXPECTED_METRICS)
    stacked = windows.event_type_metrics(valid).unionByName(windows.region_metrics(valid))
    assert_metrics(metric_map(stacked.collect()), golden.EXPECTED_METRICS)


def test_partials_consolidate_to_batch_result(decoded, spark):
    valid = validation.valid_events(decoded)
    parts = None
    for offsets in golden.batch_offsets():
        part = windows.window_metrics(valid.filter(F.col("msg_offset").isin(offsets)))
        part = part.withColumn("created_at", F.lit(dt.datetime(2025, 11, 9, tzinfo=dt.timezone.utc)))
        parts = part if parts is None else parts.unionByName(part)
    merged = daily.consolidate(parts)
    assert_metrics(metric_map(merged.collect()), golden.EXPECTED_METRICS)


def test_daily_stats(decoded):
    metrics = windows.window_metrics(validation.valid_events(decoded)).withColumn("created_at", F.current_timestamp())
    rows = daily.daily_stats(metrics).collect()
    got = {(str(r["stat_date"]), r["metric_type"], r["metric_key"]): r["metric_value"] for r in rows}
    assert got == golden.EXPECTED_DAILY
    assert daily.for_day(metrics, dt.date(2025, 11, 10)).count() == 0
