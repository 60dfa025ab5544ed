"""Active subscribers, context of invalid messages, completeness of roll-ups and silent regions against plain Python versions."""

import collections
import datetime as dt
import random

import pytest

from netpulse.functions.text import canonical
from netpulse.operators import subscribers, traffic
from netpulse.plans import jobs, messages
from netpulse.sources.tables import read_metric_history, read_rollup_requests
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_active_subscribers(spark, dataset):
    active = collections.defaultdict(set)
    for r in messages.valid_events(spark, data_dir(dataset)).collect():
        for region in {None, canonical(r["region"]) or None}:
            active[region, r["timestamp"].date()].add(r["msisdn"])
    dates = {day for _, day in active}
    wanted = []
    for region in {region for region, _ in active}:
        for day in dates:
            counts = [len(set().union(*(active.get((region, day - dt.timedelta(days=i)), set()) for i in range(n)))) for n in (1, 7, 30)]
            if counts[2]:
                wanted.append((day, region, *counts))
    assert_same_rows(messages.active_subscribers_rolling(spark, data_dir(dataset)).collect(), wanted)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_context_of_invalid_messages(spark, dataset):
    folder = data_dir(dataset)

    def place(r):
        return r["broker_ts"], r["msg_partition"], r["msg_offset"]

    before = collections.defaultdict(list)
    for r in sorted(messages.valid_events(spark, folder).collect(), key=place):
        before[r["msisdn"]].append(r)
    wanted = []
    for r in messages.invalid_events(spark, folder).collect():
        last = next((v for v in reversed(before.get(r["msisdn"], [])) if place(v) < place(r)), None)
        context = [last[c] for c in ("broker_ts", "event_type", "region", "cell_tower_id")] if last else [None] * 4
        wanted.append((r["msg_partition"], r["msg_offset"], r["broker_ts"], r["msisdn"], r["failed_rules"], *context))
    assert_same_rows(messages.invalid_event_context(spark, folder).collect(), wanted)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_completeness_of_rollups(spark, dataset):
    folder = data_dir(dataset)
    loads = collections.defaultdict(list)
    for r in read_metric_history(spark, folder).filter("metric_type = 'region_agg'").collect():
        if r["metric_value"] is not None and r["metric_value"] == r["metric_value"]:
            loads[r["window_start"].date()].append((r["created_at"], r["metric_value"]))
    wanted = []
    for r in read_rollup_requests(spark, folder).collect():
        try:
            day = jobs.parse_day_argument(r["ds"])
        except jobs.InvalidDayArgument:
            continue
        final = float(sum(v for _, v in loads[day]))
        seen = float(sum(v for at, v in loads[day] if at <= r["requested_at"]))
        wanted.append((r["request_id"], day, r["requested_at"], seen, final, (final - seen) / final if final else None))
    found = jobs.rollup_completeness(spark, folder)
    assert found.columns == ["request_id", "stat_date", "requested_at", "seen_events", "final_events", "missed_share"]
    assert_same_rows(found.collect(), wanted)


def test_late_events_split_and_end_silences(spark):
    def events(*minutes):
        start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(region, start + dt.timedelta(minutes=m)) for region, m in minutes], "region string, timestamp timestamp")

    def silent(spells):
        return sorted((r.region, r.silent_from.hour * 60 + r.silent_from.minute, r.silent_to and r.silent_to.hour * 60 + r.silent_to.minute)
                      for r in traffic.silences(spells, 30).collect())

    spells = traffic.activity_spells(events(("A", 0), (" a", 30), ("A", 130), ("b", 0), (None, 200)), 30)
    assert silent(spells) == [("a", 30, 130), ("a", 130, None), ("b", 0, None)]
    more = traffic.activity_spells(events(("A", 60), ("A", 95), ("B", 190), ("A", 0)), 30)
    assert silent(traffic.merged_spells(spells.unionByName(more), 30)) == [("a", 60, 95), ("a", 95, 130), ("a", 130, None), ("b", 0, 190)]


def test_churn_risk_learns_habits_from_earlier_days_alone(spark):
    r, start, cut = random.Random(4), dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc), dt.date(2026, 3, 25)
    rows = []
    for i in range(600):  # some are active almost daily, others now and then or only for a while
        often, end = r.choice([(0.9, 31), (0.9, 31), (0.08, 31), (0.8, r.randrange(1, 31))])
        rows += [(str(i), start + dt.timedelta(days=d)) for d in range(end) if r.random() < often]
    schema = "msisdn string, timestamp timestamp"
    got = {x.msisdn: x for x in subscribers.churn_risk(spark.createDataFrame(rows, schema), cut).collect()}
    active = collections.defaultdict(set)
    for msisdn, at in rows:
        active[msisdn].add((at.date() - cut).days)
    assert {m: x.churned for m, x in got.items()} == {m: not d & set(range(7)) for m, d in active.items() if d & set(range(-14, 0))}
    mean = sum(x.churned for x in got.values()) / len(got)
    assert sum((x.churn_risk - x.churned) ** 2 for x in got.values()) < 0.8 * sum((mean - x.churned) ** 2 for x in got.values())
    earlier = spark.createDataFrame([row for row in rows if row[1].date() < cut], schema)
    assert {x.msisdn: x.churn_risk for x in subscribers.churn_risk(earlier, cut).collect()} == {m: x.churn_risk for m, x in got.items()}
    late = spark.createDataFrame([row for row in rows if row[1].date() >= cut - dt.timedelta(days=7)], schema)
    assert {x.churn_risk for x in subscribers.churn_risk(late, cut).collect()} == {0.5}
