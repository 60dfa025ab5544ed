"""Scalar helpers for window metrics: keys, units and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used to sum money and volumes: validated measures are below
# 1e14, so 18 integer digits always fit, and a sum widens to DECIMAL(38,12).
# Summing decimals makes totals independent of how rows are split across
# batches and partitions, unlike floating-point sums.
EXACT_MEASURE = "decimal(30,12)"

MB_PER_GB = 1024


def metric_key(event_type: Column, event_subtype: Column) -> Column:
    """``type_subtype``, or the bare type when the subtype is null ('' gives 'call_')."""
    return F.concat_ws("_", event_type, event_subtype)


def measure_unit(event_type: Column) -> Column:
    """Which measure a type key reports: 'gb' for data, 'money' for top-ups, else 'count'."""
    return (F.when(event_type == "data_session", F.lit("gb"))
            .when(event_type == "balance_recharge", F.lit("money"))
            .otherwise(F.lit("count")))


def exact(c: Column) -> Column:
    """A validated measure as an exact decimal."""
    return c.cast(EXACT_MEASURE)


def exact_sum(c: Column) -> Column:
    """Sum of non-null values, exact, returned as double; null when none."""
    return F.sum(exact(c)).cast("double")


def mb_to_gb(mb: Column) -> Column:
    """Megabytes to binary gigabytes, unrounded."""
    return mb / F.lit(MB_PER_GB)


def window_start(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(size_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(start: Column, size_seconds: int) -> Column:
    """Exclusive end of a window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(size_seconds * 1_000_000))


def parse_duration(size: str) -> int:
    """Seconds in a duration such as '5 minutes', '10 minutes' or '1 hour'."""
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor
