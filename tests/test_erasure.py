"""Erasing subscribers: which rows go, what stays as it is, and reruns after a failure halfway."""

import os

import pytest

from netpulse.plans import erasure

SCHEMA = "msg_value string, n int, day date"
# Made-up messages and numbers.
STAYING = [None, "", "{bad", '{"msisdn":"1999400000001"}', '{"msisdn":"9994000000012"}', '{"msisdn":"5"}', '{"msisdn":"5"}']
LEAVING = ['{"msisdn":"999400000001"}', '{"msisdn":" 999400000001"}', '{"msisdn":"+999500000007"}', '{"msisdn":999400000001}',
           '{"msisdn":"\\u0039\\u00399400000001"}', '{"msisdn":"999400000001', '{"trace":"a999500000007b"}', "999500000007"]
NUMBERS = ["999400000001", "999500000007"]


@pytest.fixture
def table(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"landed-{os.urandom(4).hex()}")
    rows = [(t, i, f"2026-03-0{1 + i % 2}") for i, t in enumerate(STAYING + LEAVING)]
    rows += [(LEAVING[0], 90, "2026-03-03"), (STAYING[5], 91, "2026-03-04")]  # a day that becomes empty, and one that isn't touched
    spark.createDataFrame(rows, "msg_value string, n int, day string").selectExpr("msg_value", "n", "date(day) day").write.partitionBy("day").parquet(path)
    return path


def numbers_left(spark, path):
    return sorted(r.n for r in spark.read.schema(SCHEMA).parquet(path).collect())


EXPECTED = [*range(len(STAYING)), 91]


def test_listed_subscribers_go_and_all_else_stays(spark, table):
    untouched = sorted(os.listdir(f"{table}/day=2026-03-04"))
    for _ in range(2):
        erasure.erase_subscribers(spark, table, SCHEMA, ["day"], "msg_value", NUMBERS)
        assert numbers_left(spark, table) == EXPECTED
    assert sorted(os.listdir(f"{table}/day=2026-03-04")) == untouched
    assert numbers_left(spark, f"{table}-rewritten") == []


@pytest.mark.parametrize("failing_write", [1, 2, 3])
def test_rerun_after_a_failure_loses_nothing(spark, table, monkeypatch, failing_write):
    write, calls = erasure._write, []

    def failing(rows, path, layout, mode):
        calls.append(path)
        if len(calls) == failing_write:
            if mode == "dynamic":  # the old rows of a day are gone, the new ones not yet in place
                spark.createDataFrame([], "msg_value string, n int").write.mode("overwrite").parquet(f"{table}/day=2026-03-01")
            raise OSError("lost")
        write(rows, path, layout, mode)

    monkeypatch.setattr(erasure, "_write", failing)
    with pytest.raises(OSError):
        erasure.erase_subscribers(spark, table, SCHEMA, ["day"], "msg_value", NUMBERS)
    monkeypatch.setattr(erasure, "_write", write)
    erasure.erase_subscribers(spark, table, SCHEMA, ["day"], "msg_value", NUMBERS)
    assert numbers_left(spark, table) == EXPECTED


@pytest.mark.parametrize("numbers", [[], [""], ["99|1"]])
def test_numbers_must_be_digits(spark, table, numbers):
    with pytest.raises(ValueError):
        erasure.erase_subscribers(spark, table, SCHEMA, ["day"], "msg_value", numbers)
