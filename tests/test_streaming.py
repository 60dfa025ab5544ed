"""Streaming jobs over the hand-written message batches, one landed file per micro-batch."""

import json
import os
import tempfile

import pytest

from netpulse.sources import metric_store
from netpulse.sources.messages import read_message_stream
from netpulse.streaming import jobs as streams
from tests import golden


def land(folder, batches):
    """Write each batch as its own JSON-lines file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    existing = len(os.listdir(folder))
    for i, batch in enumerate(batches):
        path = os.path.join(folder, f"batch-{existing + i:03d}.json")
        with open(path, "w") as f:
            f.write("\n".join(batch) + "\n")
        stamp = 1_700_000_000 + 10 * (existing + i)
        os.utime(path, (stamp, stamp))


def stream(spark, folder):
    return read_message_stream(spark, "lines", folder, max_files_per_trigger=1)


def metric_map(rows):
    return {(r["window_start"].strftime("%Y-%m-%d %H:%M:%S"), r["metric_type"], r["metric_key"]): r["metric_value"]
            for r in rows}


def assert_metrics(actual, expected):
    assert set(actual) == set(expected)
    for key, value in expected.items():
        assert (actual[key] is None) if value is None else actual[key] == pytest.approx(value, rel=1e-12), key


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="netpulse-stream-")


def test_metrics_stream_equals_batch_result(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    q = streams.start_metrics(stream(spark, f"{workdir}/in"), f"{workdir}/metrics", f"{workdir}/cp",
                              available_now=True)
    streams.await_all([q])
    assert_metrics(metric_map(streams.consolidated_metrics(spark, f"{workdir}/metrics").collect()),
                   golden.EXPECTED_METRICS)
    batches = {r[0] for r in metric_store.read(spark, f"{workdir}/metrics").select("batch_id")
               .distinct().collect()}
    assert batches == {0, 1, 2, 3}, "the all-invalid batch writes nothing"


def test_metrics_stream_survives_restart_and_replay(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES[:2])
    streams.await_all([streams.start_metrics(stream(spark, f"{workdir}/in"), f"{workdir}/metrics", f"{workdir}/cp",
                                             available_now=True)])
    for name in ("1", ".1.crc"):  # the job died while writing batch 1
        if os.path.exists(f"{workdir}/cp/commits/{name}"):
            os.remove(f"{workdir}/cp/commits/{name}")
    land(f"{workdir}/in", golden.BATCHES[2:])  # more messages arrive while it is down
    streams.await_all([streams.start_metrics(stream(spark, f"{workdir}/in"), f"{workdir}/metrics", f"{workdir}/cp",
                                             available_now=True)])
    assert_metrics(metric_map(streams.consolidated_metrics(spark, f"{workdir}/metrics").collect()),
                   golden.EXPECTED_METRICS)


def test_quarantine_stream(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    q = streams.start_quarantine(stream(spark, f"{workdir}/in"), f"{workdir}/anomalies", f"{workdir}/cp",
                                 available_now=True)
    streams.await_all([q])
    rows = streams.read_anomalies(spark, f"{workdir}/anomalies").collect()
    got = {json.loads(r["event_data"]).get("event_id"): r["failed_rules"] for r in rows}
    assert got == golden.EXPECTED_FAILED_RULES
    assert len({r["created_at"] for r in rows}) == 1


def test_pipeline_routes_every_message_once(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    queries = streams.start_pipeline(stream(spark, f"{workdir}/in"), f"{workdir}/metrics", f"{workdir}/anomalies",
                                     f"{workdir}/cps", available_now=True)
    streams.await_all(queries)
    assert streams.read_anomalies(spark, f"{workdir}/anomalies").count() == len(golden.BATCHES[4])
    assert_metrics(metric_map(streams.consolidated_metrics(spark, f"{workdir}/metrics").collect()),
                   golden.EXPECTED_METRICS)


def test_watermark_drops_the_late_event(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    q = streams.start_watermark_metrics(stream(spark, f"{workdir}/in"), f"{workdir}/out", f"{workdir}/cp",
                                        available_now=True)
    streams.await_all([q])
    assert_metrics(metric_map(spark.read.parquet(f"{workdir}/out").collect()), golden.EXPECTED_CLOSED_WINDOWS)


def test_running_daily_totals(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    q = streams.start_daily_totals(stream(spark, f"{workdir}/in"), f"{workdir}/daily", f"{workdir}/cp",
                                   available_now=True)
    streams.await_all([q])
    rows = spark.read.schema(streams.DAILY_TOTALS_SCHEMA).parquet(f"{workdir}/daily").collect()
    got = {(str(r["stat_date"]), r["metric_type"], r["metric_key"]): r["metric_value"] for r in rows}
    assert got == golden.EXPECTED_DAILY


def test_running_window_totals(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    q = streams.start_window_totals(stream(spark, f"{workdir}/in"), f"{workdir}/totals", f"{workdir}/cp",
                                    available_now=True)
    streams.await_all([q])
    rows = spark.read.schema(streams.WINDOW_TOTALS_SCHEMA).parquet(f"{workdir}/totals").collect()
    assert_metrics(metric_map(rows), golden.EXPECTED_METRICS)


def test_data_limit_alerts_keep_one_state_for_many_subscribers(spark, workdir):
    def used(msisdn, mb, day="2024-05-01"):  # made up for this test
        return json.dumps({"event_id": f"{msisdn}-{mb}", "msisdn": msisdn, "event_type": "data_session", "data_mb": mb, "region": "North",
                           "timestamp": f"{day}T10:00:00Z"})

    many = [f"sub{i}" for i in range(600)]
    land(f"{workdir}/in", [[used(m, 600.5) for m in many],
                           [*(used(m, 423.5) for m in many), used("sub1", 0.25), used("sub2", 9000.0, "2024-05-02")],  # 1024 in all: not over it
                           [used("sub1", 5.0), used("sub3", 0.125), used("sub2", 1.0, "2024-05-02")]])
    q = streams.start_data_limit_alerts(stream(spark, f"{workdir}/in"), f"{workdir}/alerts", f"{workdir}/cp", available_now=True)
    streams.await_all([q])
    rows = spark.read.parquet(f"{workdir}/alerts").collect()
    assert sorted((r.msisdn, str(r.event_date), r.data_mb) for r in rows) == [
        ("sub1", "2024-05-01", 1024.25), ("sub2", "2024-05-02", 9000.0), ("sub3", "2024-05-01", 1024.125)]
    states = max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"])
    assert states <= streams.SUBSCRIBER_GROUPS + 1


def test_a_failing_query_is_surfaced(spark, workdir):
    land(f"{workdir}/in", golden.BATCHES)
    ok = streams.start_metrics(stream(spark, f"{workdir}/in"), f"{workdir}/metrics", f"{workdir}/cp1",
                               available_now=True)
    broken = stream(spark, f"{workdir}/in").writeStream.option("checkpointLocation", f"{workdir}/cp2") \
        .foreachBatch(lambda df, i: (_ for _ in ()).throw(ValueError("sink down"))).start()
    with pytest.raises(RuntimeError):
        streams.await_all([ok, broken])
