"""Operators over stored window metrics: consolidation and daily roll-ups.

The metrics table holds per-micro-batch partial rows, so every total here is
a sum over all rows of a group, identical repeats included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.operators.windows import REGION_METRIC, TYPE_METRIC

TOTAL_METRIC = "total_events_count"
TOTAL_KEY = "all_regions"
REGION_TOTAL_METRIC = "region_total_events"
DAILY_COLUMNS = ["stat_date", "metric_type", "metric_key", "metric_value"]
WINDOW_KEY = ["window_start", "window_end", "metric_type", "metric_key"]


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants [day 00:00, next day 00:00)."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def for_day(metrics: DataFrame, day: dt.date, column: str = "window_start") -> DataFrame:
    """Rows whose ``column`` lies on ``day`` (UTC), as a half-open range filter.

    A range on the raw column (not ``to_date`` of it) is pushed into the scan
    and prunes row groups and date partitions.
    """
    start, end = day_bounds(day)
    c = F.col(column)
    return metrics.filter((c >= F.lit(start)) & (c < F.lit(end)))


def of_type(metrics: DataFrame, metric_type: str) -> DataFrame:
    """Rows of one metric family (exact, case-sensitive)."""
    return metrics.filter(F.col("metric_type") == F.lit(metric_type))


def consolidate(metrics: DataFrame) -> DataFrame:
    """One row per window and key: summed value, number of parts, latest load time.

    Nulls are skipped, the sum is null only when every part is null, and a NaN
    part makes the sum NaN. Consolidating again changes no value.
    """
    return (metrics.groupBy(*WINDOW_KEY)
            .agg(F.sum("metric_value").alias("metric_value"), F.count(F.lit(1)).alias("parts"),
                 F.max("created_at").alias("created_at")))


def daily_total(metrics: DataFrame) -> DataFrame:
    """Total events per day over all regions; a day without region rows gives no row."""
    return (of_type(metrics, REGION_METRIC)
            .groupBy(F.to_date("window_start").alias("stat_date"))
            .agg(F.sum("metric_value").alias("metric_value"))
            .select("stat_date", F.lit(TOTAL_METRIC).alias("metric_type"), F.lit(TOTAL_KEY).alias("metric_key"),
                    "metric_value"))


def daily_by_region(metrics: DataFrame) -> DataFrame:
    """Total events per day and region (a null region stays null)."""
    return (of_type(metrics, REGION_METRIC)
            .groupBy(F.to_date("window_start").alias("stat_date"), F.col("metric_key"))
            .agg(F.sum("metric_value").alias("metric_value"))
            .select("stat_date", F.lit(REGION_TOTAL_METRIC).alias("metric_type"), "metric_key", "metric_value"))


def daily_stats_from_counts(rows: DataFrame, date_col: str, region_col: str, value: str | None) -> DataFrame:
    """Day totals and per-region totals in one aggregation.

    A rollup over (date, region) computes both in a single scan and shuffle;
    ``grouping()`` tells the all-regions total from a null region. ``value``
    names the column to sum, or None to count rows.
    """
    measure = F.sum(value) if value else F.count(F.lit(1))
    named = rows.select(F.col(date_col).alias("stat_date"), F.col(region_col).alias("region"),
                        *([F.col(value)] if value else []))
    agg = (named.rollup("stat_date", "region")
           .agg(measure.cast("double").alias("metric_value"), F.grouping("stat_date").alias("_gd"),
                F.grouping("region").alias("_gr"))
           .filter(F.col("_gd") == 0))
    is_total = F.col("_gr") == 1
    return agg.select(
        "stat_date",
        F.when(is_total, F.lit(TOTAL_METRIC)).otherwise(F.lit(REGION_TOTAL_METRIC)).alias("metric_type"),
        F.when(is_total, F.lit(TOTAL_KEY)).otherwise(F.col("region")).alias("metric_key"),
        "metric_value",
    )


def daily_stats(metrics: DataFrame) -> DataFrame:
    """Daily total and per-region totals for every date, from region metrics."""
    region_rows = of_type(metrics, REGION_METRIC).select(
        F.to_date("window_start").alias("day"), F.col("metric_key"), F.col("metric_value"))
    return daily_stats_from_counts(region_rows, "day", "metric_key", "metric_value")


def count_for_day(metrics: DataFrame, day: dt.date) -> DataFrame:
    """Number of metric rows whose window starts on ``day``; 0 when none."""
    return for_day(metrics, day).agg(F.count(F.lit(1)).alias("metric_rows")).select(
        F.lit(day).alias("stat_date"), "metric_rows")


def count_rows(metrics: DataFrame) -> DataFrame:
    """Number of stored metric rows."""
    return metrics.agg(F.count(F.lit(1)).alias("metric_rows"))


def daily_usage_by_type(metrics: DataFrame) -> DataFrame:
    """Daily totals per type key from the 5-minute metrics, with the number of parts."""
    return (of_type(metrics, TYPE_METRIC)
            .groupBy(F.to_date("window_start").alias("stat_date"), F.col("metric_key"))
            .agg(F.sum("metric_value").alias("metric_value"), F.count(F.lit(1)).alias("parts")))


def hourly_region_counts(metrics: DataFrame) -> DataFrame:
    """10-minute region counts rolled up to UTC hours."""
    return (of_type(metrics, REGION_METRIC)
            .groupBy(F.date_trunc("hour", "window_start").alias("hour_start"), F.col("metric_key"))
            .agg(F.sum("metric_value").alias("metric_value"), F.count(F.lit(1)).alias("parts")))


def drop_repeated_rows(metrics: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (null equals null, NaN equals NaN)."""
    return metrics.dropDuplicates()


def compact_day(metrics: DataFrame, day: dt.date) -> DataFrame:
    """A day's partial rows merged into one row per window and key; other days unchanged."""
    start, end = day_bounds(day)
    ws = F.col("window_start")
    on_day = (ws >= F.lit(start)) & (ws < F.lit(end))
    compacted = consolidate(metrics.filter(on_day)).drop("parts")
    return metrics.filter(~on_day).unionByName(compacted)


def stats_drift(stored: DataFrame, computed: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare stored daily statistics with recomputed ones, key by key.

    ``dates`` lists the days that count. Both sides are aggregated to one row
    per (date, type, key) before a null-safe full outer join, so the join
    only ever sees one row per key on each side.
    """
    key = ["stat_date", "metric_type", "metric_key"]
    s = (stored.join(dates, "stat_date", "left_semi").groupBy(*key)
         .agg(F.count(F.lit(1)).alias("stored_rows"), F.min("metric_value").alias("stored_min"),
              F.max("metric_value").alias("stored_max")))
    c = computed.select(*[F.col(k).alias(f"_c_{k}") for k in key], F.col("metric_value").alias("computed"),
                        F.lit(True).alias("_computed"))
    cond = [s[k].eqNullSafe(c[f"_c_{k}"]) for k in key]
    joined = s.join(c, cond, "full_outer").select(
        *[F.coalesce(s[k], c[f"_c_{k}"]).alias(k) for k in key],
        F.coalesce(s["stored_rows"], F.lit(0)).alias("stored_rows"), s["stored_min"], s["stored_max"], c["computed"],
        c["_computed"])
    status = (F.when(F.col("stored_rows") == 0, F.lit("missing"))
              .when(F.col("_computed").isNull(), F.lit("extra"))
              .when((F.col("stored_rows") == 1) & (F.col("stored_min") == F.col("computed")), F.lit("match"))
              .otherwise(F.lit("differs")))
    return joined.withColumn("status", status).drop("_computed")


def completeness(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """How much of its day each roll-up run could see: ``runs`` has request_id, stat_date and requested_at.

    A run sees the rows loaded until it was requested. Metrics are reduced to one row per
    day and load time before they meet the runs. Null and NaN values add nothing.
    """
    value = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    loads = (of_type(metrics, REGION_METRIC).groupBy(F.to_date("window_start").alias("stat_date"), "created_at").agg(F.sum(value).alias("events")))
    seen = F.when(F.col("created_at") <= F.col("requested_at"), F.col("events"))
    sums = (runs.join(loads, "stat_date", "left").groupBy("request_id", "stat_date", "requested_at")
            .agg(F.coalesce(F.sum(seen), F.lit(0.0)).alias("seen_events"), F.coalesce(F.sum("events"), F.lit(0.0)).alias("final_events")))
    missed = F.try_divide(F.col("final_events") - F.col("seen_events"), F.col("final_events"))
    return sums.withColumn("missed_share", missed)
