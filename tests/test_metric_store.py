"""The shared metrics table: streams, compaction, late batches and replays; failing writes; the command line."""

import datetime as dt
import os

import pytest

from netpulse.__main__ import main
from netpulse.operators.quality import first_arrivals
from netpulse.functions.codec import decode_events
from netpulse.plans import jobs
from netpulse.sources import metric_store
from netpulse.sources.sinks import append_batch, staged
from netpulse.streaming.jobs import consolidated_metrics, read_anomalies

DAY = dt.date(2026, 3, 5)
SCHEMA = "window_start timestamp, window_end timestamp, metric_type string, metric_key string, metric_value double, created_at timestamp"


def batch(spark, *values):
    at = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(at, at + dt.timedelta(minutes=10), "region_agg", "Norvale", float(v), at) for v in values], SCHEMA)


def values(spark, path):
    return sorted(r.metric_value for r in metric_store.read(spark, path).collect())


def test_compaction_between_batches_and_replays(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"store-{os.urandom(4).hex()}")
    metric_store.append(batch(spark, 1, 2), path, "s", 0)
    metric_store.append(batch(spark, 4), path, "s", 1)
    jobs.compact_day_partials(spark, path, DAY)
    assert values(spark, path) == [3, 4]  # the latest batch waits, as the stream may repeat it
    metric_store.append(batch(spark, 4), path, "s", 1, repeated=True)  # the latest batch again, after a restart
    assert values(spark, path) == [3, 4]
    metric_store.append(batch(spark, 8), path, "s", 2)
    jobs.compact_day_partials(spark, path, DAY)
    assert values(spark, path) == [7, 8]
    metric_store.append(batch(spark), path, "s", 2, repeated=True)
    assert values(spark, path) == [7]
    metric_store.append(batch(spark, 8), path, "s", 2, repeated=True)
    daily = f"{path}-daily"
    assert main(["rollup", path, daily, "2026-03-05"]) == 0
    assert {r.metric_value for r in jobs.read_daily_table(spark, daily).collect()} == {15.0}


def test_batches_of_batch_jobs_are_merged_at_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"store-{os.urandom(4).hex()}")
    for value in (1, 2, 2):
        metric_store.append(batch(spark, value), path)
    jobs.drop_repeated_metric_rows(spark, path)
    assert values(spark, path) == [1, 2]
    jobs.compact_partials(spark, path)
    assert values(spark, path) == [3]


def test_a_later_batch_reads_nothing_of_the_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, f"store-{os.urandom(4).hex()}")
    metric_store.append(batch(spark, 1), path, "s", 0)
    monkeypatch.setattr(metric_store, "read_partitioned", None)
    metric_store.append(batch(spark, 2), path, "s", 1)
    monkeypatch.undo()
    assert values(spark, path) == [1, 2]


def test_a_failed_replacement_changes_nothing(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, f"store-{os.urandom(4).hex()}")
    metric_store.append(batch(spark, 1, 2), path)
    monkeypatch.setattr(metric_store, "replace_partitions", None)
    with pytest.raises(TypeError):
        jobs.compact_day_partials(spark, path, DAY)
    monkeypatch.undo()
    assert values(spark, path) == [1, 2]


def test_recovery_survives_a_failure_halfway(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, f"store-{os.urandom(4).hex()}")
    fine = '{"msisdn": "1", "event_type": "sms", "region": "Norvale", "timestamp": "2026-03-05T12:00:00Z"}'
    columns = "event_data string, reason string, raw_payload string, failed_rules string, created_at timestamp"
    for i, texts in enumerate([[fine, fine, "{}"], ["{}"], [fine]]):
        append_batch(spark.createDataFrame([(t, "invalid_data", t, "msisdn", dt.datetime(2026, 3, 6)) for t in texts], columns), f"{path}-q", "s", i)
    metric_store.append(batch(spark, 1), path, "s", 0)
    monkeypatch.setattr(jobs, "staged", None)
    with pytest.raises(TypeError):
        jobs.recover_anomalies(spark, f"{path}-q", path)
    monkeypatch.undo()
    assert read_anomalies(spark, f"{path}-q").count() == 5
    for _ in range(2):
        assert main(["recover", f"{path}-q", path]) == 0
        assert [tuple(r)[:4] for r in read_anomalies(spark, f"{path}-q").collect()] == [("{}", "invalid_data", "{}", "msisdn")] * 2
        totals = {(r.metric_type, r.metric_key): r.metric_value for r in consolidated_metrics(spark, path).collect()}
        assert totals == {("region_agg", "Norvale"): 4, ("event_type_agg", "sms"): 3}


def test_staged_rows_outlive_a_failed_write(spark):
    with pytest.raises(RuntimeError) as caught, staged(spark.range(3)):
        raise RuntimeError("made up for the test")
    assert spark.read.parquet(caught.value.__notes__[0].split()[-1]).count() == 3


def test_a_bad_day_ends_with_status_2(scratch_dir, capsys):
    path = os.path.join(scratch_dir, "never-made")
    assert main(["rollup", path, path, "2026/03/05"]) == 2
    assert "2026/03/05" in capsys.readouterr().err and not os.path.exists(path)


def test_events_without_id_and_position_all_stay(spark):
    rows = spark.createDataFrame([(None, None, None, '{"msisdn": "1"}')] * 5, "msg_partition int, msg_offset long, broker_ts timestamp, msg_value string")
    assert first_arrivals(decode_events(rows, keep=["msg_partition", "msg_offset", "broker_ts"])).count() == 5


def test_only_single_objects_are_decoded(spark):
    good = '{"msisdn": "1", "data_mb": "NaN"}'
    texts = [good, f" {good}\n", f"{good} x", f"{good}{good}", f"{good}, {good}", f"{good}] x", f"{good}, null]", f'{good}, {{"event_id": "x"}}]', "{'msisdn': '1'}", f"[{good}]", "null", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, msg_value string")
    got = {r.i: r.msisdn for r in decode_events(rows, keep=["i"]).collect()}
    assert got == {i: "1" if i < 2 else None for i in range(len(texts))}


def test_quoted_numbers_are_read_by_three_names_only(spark):
    texts = ["NaN", "Infinity", "-Infinity", "+INF", "INF", "-INF", "+Infinity", "12", "inf"]
    rows = spark.createDataFrame([(i, f'{{"msisdn": "INF", "data_mb" : "{t}", "amount":"{t}", "event_id": "+INF"}}') for i, t in enumerate(texts)], "i int, msg_value string")
    got = {r.i: (str(r.data_mb), str(r.amount), r.msisdn, r.event_id) for r in decode_events(rows, keep=["i"]).collect()}
    assert got == {i: (*[["nan", "inf", "-inf"][i] if i < 3 else "None"] * 2, "INF", "+INF") for i in range(len(texts))}
