import collections
import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["usage_messages", "metric_history", "anomaly_history", "daily_stats_current", "rollup_requests"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="netpulse-tests-")
    session = (SparkSession.builder.master("local[4]").appName("netpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="netpulse-scratch-")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf_dir}/{table}.parquet'")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _split(row):
    """Row as (non-float key, float values): floats are compared with a tolerance."""
    values = [norm(v) for v in row]
    key = tuple("<float>" if isinstance(v, float) else v for v in values)
    return key, tuple(v for v in values if isinstance(v, float))


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def bag(rows) -> collections.Counter:
    return collections.Counter(_split(row)[0] for row in rows)


def assert_same_rows(actual_rows, expected_rows):
    """Same multiset of rows; floats equal within 1e-9 (relative), NaN equal to NaN."""
    actual, expected = collections.defaultdict(list), collections.defaultdict(list)
    for row in actual_rows:
        k, f = _split(row)
        actual[k].append(f)
    for row in expected_rows:
        k, f = _split(row)
        expected[k].append(f)
    n_a, n_e = sum(map(len, actual.values())), sum(map(len, expected.values()))
    missing = [k for k in expected if len(expected[k]) != len(actual.get(k, []))]
    extra = [k for k in actual if k not in expected]
    assert not missing and not extra, f"{n_a} rows vs {n_e} expected; missing {missing[:3]}; extra {extra[:3]}"
    for k, floats in expected.items():
        key_sorted = lambda fs: sorted(fs, key=lambda t: tuple(-1e308 if math.isnan(x) else x for x in t))
        for got, want in zip(key_sorted(actual[k]), key_sorted(floats)):
            assert all(_close(g, w) for g, w in zip(got, want)), f"{k}: {got} != {want}"
