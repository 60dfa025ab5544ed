"""Table sinks: keyed upserts (including a null partition value) and batch-tagged appends."""

import datetime as dt
import os

from netpulse.sources.sinks import append_batch, read_partitioned, upsert_by_key

SCHEMA = "rule string, failing long, event_date date"


def table(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{os.urandom(4).hex()}")


def rows_of(spark, path):
    return [(r["event_date"], r["rule"], r["failing"]) for r in read_partitioned(spark, path, SCHEMA).collect()]


def test_upsert_replaces_touched_keys_and_keeps_the_rest(spark, scratch_dir):
    path = table(scratch_dir, "counts")
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    first = spark.createDataFrame([("msisdn", 2, d1), ("timestamp", 1, None), ("amount", 4, None), ("msisdn", 7, d2)],
                                  SCHEMA)
    upsert_by_key(spark, first, path, ["event_date", "rule"], "event_date", SCHEMA)
    second = spark.createDataFrame([("timestamp", 3, None), ("msisdn", 5, d1)], SCHEMA)
    upsert_by_key(spark, second, path, ["event_date", "rule"], "event_date", SCHEMA)
    expected = sorted([(d1, "msisdn", 5), (None, "timestamp", 3), (None, "amount", 4), (d2, "msisdn", 7)],
                      key=lambda r: (r[0] is not None, r[0] or dt.date.min, r[1]))
    got = sorted(rows_of(spark, path), key=lambda r: (r[0] is not None, r[0] or dt.date.min, r[1]))
    assert got == expected


def test_batch_append_replaces_a_replayed_batch_and_skips_empty_ones(spark, scratch_dir):
    path = table(scratch_dir, "partials")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert append_batch(df, path, "s1", 0)
    assert append_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, "s1", 0)
    assert not append_batch(df.limit(0), path, "s1", 1)
    stored = spark.read.parquet(path)
    assert sorted((r["k"], r["batch_id"]) for r in stored.collect()) == [("a", 0), ("b", 0)]
