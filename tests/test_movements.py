"""Message fields, moves between regions, overlapping calls, hourly traffic and forecasts against plain Python versions."""

import collections
import datetime as dt
import random
import statistics

import pytest

from netpulse.functions.text import canonical
from netpulse.operators import quality, subscribers
from netpulse.plans import history, messages
from netpulse.session import configure
from netpulse.sources.tables import read_metric_history
from tests.conftest import assert_same_rows, data_dir

HOUR = dt.timedelta(hours=1)


def test_field_profile_of_odd_texts(spark):
    texts = ['{"a": 1, "a": 2}', '{"a": 1} x', '{"a": 1}{"a": 1}', '{"a": 1},{"a": 1}', '[{"a": 1}]', "null", "", None, "{}", "{'a': 1}",
             '{"b": {"x": 1, "x": 2}}', '{"c": [1], "d": true, "e": null, "f": "1", "\\u0067": 1e400}']
    configure(spark)
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 1), t) for t in texts], "broker_ts timestamp, msg_value string")
    assert {(r["field"], r["json_type"], r["messages"]) for r in quality.field_profile(rows).collect()} == {
        ("a", "number", 1), ("b", "object", 1), ("c", "array", 1), ("d", "boolean", 1), ("e", "null", 1), ("f", "string", 1), ("g", "number", 1)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_region_moves(spark, dataset):
    events = messages.dedup_valid_events(spark, data_dir(dataset)).collect()
    paths = collections.defaultdict(list)
    for r in sorted(events, key=lambda r: (r["timestamp"], r["broker_ts"], r["msg_partition"], r["msg_offset"])):
        if canonical(r["region"]):
            paths[r["msisdn"]].append((r["timestamp"].date(), canonical(r["region"])))
    moves = collections.defaultdict(list)
    for msisdn, path in paths.items():
        for (_, a), (day, b) in zip(path, path[1:]):
            if a != b:
                moves[day, a, b].append(msisdn)
    expected = [(*key, len(who), len(set(who))) for key, who in moves.items()]
    assert expected
    assert_same_rows(messages.region_moves_daily(spark, data_dir(dataset)).collect(), expected)


def test_overlapping_calls_against_all_pairs(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    calls = [(f"s{rng.randrange(12)}", 0, i, "call", start + dt.timedelta(minutes=rng.randrange(3000)),
              60 * rng.choice([1, 5, 20, 90, 400]), rng.randrange(4)) for i in range(400)]
    calls += [("long", 0, 1000, "call", start, 2**31 - 1, 1), ("long", 0, 1001, "call", start + 30 * HOUR, 60, 2),
              ("next", 0, 1002, "call", start, 60, 1), ("next", 0, 1003, "call", start + HOUR / 60, 60, 2)]
    expected = []
    for msisdn in {c[0] for c in calls}:
        own = [(c[4], c[4] + dt.timedelta(seconds=c[5]), c[6], c[2]) for c in calls if c[0] == msisdn]
        met = [(a, max(a[0], b[0])) for a in own for b in own if a[2] != b[2] and a[0] < b[1] and b[0] < a[1]]
        if met:
            expected.append((msisdn, len({a[3] for a, _ in met}), len({a[2] for a, _ in met}), min(t for _, t in met)))
    schema = "msisdn string, msg_partition int, msg_offset long, event_type string, timestamp timestamp, duration_seconds int, cell_tower_id int"
    found = subscribers.overlapping_calls(spark.createDataFrame(calls, schema)).collect()
    assert {r[0] for r in found} >= {"long"} and "next" not in {r[0] for r in found}
    assert_same_rows([(*r[:3], r[3].timestamp()) for r in found], [(*r[:3], r[3].timestamp()) for r in expected])


def hourly(spark, folder):
    events = collections.Counter()
    for r in read_metric_history(spark, folder).filter("metric_type = 'region_agg'").collect():
        if canonical(r["metric_key"]):
            value = r["metric_value"]
            events[canonical(r["metric_key"]), r["window_start"].replace(minute=0)] += 0 if value is None or value != value else value
    return events


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_traffic_anomalies(spark, dataset):
    events = hourly(spark, data_dir(dataset))
    first, last = min(h for _, h in events), max(h for _, h in events)
    expected = []
    for region in {r for r, _ in events}:
        hour = first + 7 * 24 * HOUR
        while hour <= last:
            week = [events[region, hour - 24 * HOUR * k] for k in range(1, 8)]
            usual, spread, now = statistics.fmean(week), statistics.pstdev(week), events[region, hour]
            if abs(now - usual) > 3 * spread:
                expected.append((region, hour, float(now), usual, spread, "surge" if now > usual else "drop"))
            hour += HOUR
    assert expected
    assert_same_rows(history.region_traffic_anomalies(spark, data_dir(dataset)).collect(), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_traffic_forecast_beats_the_mean(spark, dataset):
    events = hourly(spark, data_dir(dataset))
    rows = history.region_traffic_forecast(spark, data_dir(dataset)).collect()
    start = dt.datetime(2026, 3, 25)
    known = {r for r, h in events if h < start}
    assert collections.Counter(r["region"] for r in rows) == {r: 168 for r in known}
    assert all(r["forecast_events"] >= 0 and r["actual_events"] == events[r["region"], r["hour_start"]] for r in rows)
    hours = (start - min(h for _, h in events)) / HOUR
    mean = {r: sum(n for (s, h), n in events.items() if s == r and h < start) / hours for r in known}
    busy = [r for r in rows if mean[r["region"]] >= 5]
    if busy:
        assert (sum((r["forecast_events"] - r["actual_events"]) ** 2 for r in busy)
                < sum((mean[r["region"]] - r["actual_events"]) ** 2 for r in busy))
