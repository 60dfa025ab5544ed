"""Event-time window metrics: usage by type (5 min) and counts by region (10 min).

Windows are tumbling, half-open and aligned to the Unix epoch; a window with no
events gives no row. Volumes and money are summed as exact decimals, so any
split of the input into batches sums to the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.metrics import (EXACT_MEASURE, exact, exact_sum, measure_unit, metric_key,
                                        parse_duration, window_end, window_start)

TYPE_METRIC = "event_type_agg"
REGION_METRIC = "region_agg"
METRIC_COLUMNS = ["window_start", "window_end", "metric_type", "metric_key", "metric_value"]


def _windowed(events: DataFrame, size: str) -> DataFrame:
    seconds = parse_duration(size)
    start = window_start(F.col("timestamp"), seconds)
    return events.withColumn("window_start", start).withColumn("window_end", window_end(F.col("window_start"), seconds))


def usage_by_type(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Event count, total data volume and total amount per window, type and subtype."""
    return (_windowed(events, size)
            .groupBy("window_start", "window_end", "event_type", "event_subtype")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 exact_sum(F.col("data_mb")).alias("total_data_mb"),
                 exact_sum(F.col("amount")).alias("total_amount")))


def type_metrics_from_usage(usage: DataFrame) -> DataFrame:
    """Long-format rows from ``usage_by_type``: one value per type key.

    Gigabytes for data sessions, the amount for top-ups, the count otherwise.
    """
    t = F.col("event_type")
    value = (F.when(t == "data_session", F.col("total_data_mb") / F.lit(1024))
             .when(t == "balance_recharge", F.col("total_amount"))
             .otherwise(F.col("event_count").cast("double")))
    return usage.select("window_start", "window_end", F.lit(TYPE_METRIC).alias("metric_type"),
                        metric_key(t, F.col("event_subtype")).alias("metric_key"), value.alias("metric_value"))


def event_type_metrics(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """5-minute usage by type as metric rows."""
    return type_metrics_from_usage(usage_by_type(events, size))


def region_window_counts(events: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Valid events per window and region (exact text; null is its own group)."""
    return (_windowed(events, size).groupBy("window_start", "window_end", "region")
            .agg(F.count(F.lit(1)).alias("event_count")))


def region_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Long-format rows from ``region_window_counts``."""
    return counts.select("window_start", "window_end", F.lit(REGION_METRIC).alias("metric_type"),
                         F.col("region").alias("metric_key"), F.col("event_count").cast("double").alias("metric_value"))


def region_metrics(events: DataFrame, size: str = "10 minutes") -> DataFrame:
    """10-minute region counts as metric rows."""
    return region_metrics_from_counts(region_window_counts(events, size))


def metric_rows(events: DataFrame, type_size: str = "5 minutes", region_size: str = "10 minutes",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Each event expanded into its type-key row and its region row, before aggregation.

    Columns: window_start, size (seconds), metric_type, metric_key, unit and
    the exact measure summed for 'gb' and 'money' units, after those in ``keep``.
    """
    t_secs, r_secs = parse_duration(type_size), parse_duration(region_size)
    ts = F.col("timestamp")
    t = F.col("event_type")
    measure = exact(F.when(t == "data_session", F.col("data_mb")).when(t == "balance_recharge", F.col("amount")))
    rows = F.array(
        F.struct(window_start(ts, t_secs).alias("window_start"), F.lit(t_secs).alias("size"),
                 F.lit(TYPE_METRIC).alias("metric_type"), metric_key(t, F.col("event_subtype")).alias("metric_key"),
                 measure_unit(t).alias("unit"), measure.alias("measure")),
        F.struct(window_start(ts, r_secs).alias("window_start"), F.lit(r_secs).alias("size"),
                 F.lit(REGION_METRIC).alias("metric_type"), F.col("region").alias("metric_key"),
                 F.lit("count").alias("unit"), F.lit(None).cast(EXACT_MEASURE).alias("measure")),
    )
    return events.select(*keep, F.inline(rows))


METRIC_GROUP = ["window_start", "size", "metric_type", "metric_key", "unit"]


def aggregate_metric_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Count and exact total per window, family, key and unit, and per value of the columns in ``keep``."""
    return rows.groupBy(*keep, *METRIC_GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum("measure").alias("total"))


def metric_values(agg: DataFrame, keep_exact: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final metric rows from aggregated counts and totals.

    With ``keep_exact`` the rows also carry ``unit`` and the exact decimal
    ``exact_total`` behind a gigabyte or money value, so partial rows can
    later be summed without floating-point error (see ``merge_partials``).
    """
    unit = F.col("unit")
    total = F.col("total").cast("double")
    value = (F.when(unit == "gb", total / F.lit(1024)).when(unit == "money", total)
             .otherwise(F.col("n").cast("double")))
    end = F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.col("size") * F.lit(1_000_000))
    extra = [F.col("unit"), F.col("total").alias("exact_total")] if keep_exact else []
    return agg.select(F.col("window_start"), end.alias("window_end"), F.col("metric_type"), F.col("metric_key"),
                      value.alias("metric_value"), *extra, *keep)


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per window, type and key from partial rows, some of which carry ``unit`` and ``exact_total``.

    Exact decimals are summed as such, so any split of the input into batches
    gives the same values as one pass; rows without one add their value. The
    result keeps the exact total where every row of the key had one.
    """
    total, unit = F.col("exact_total"), F.col("unit")
    measured = [F.sum(F.when(unit == u, total)).alias(f"_{u}") for u in ("gb", "money")]
    merged = partials.groupBy("window_start", "window_end", "metric_type", "metric_key").agg(
        *measured, F.sum(F.when(total.isNull(), F.col("metric_value"))).alias("_rest"),
        F.count_if(total.isNull()).alias("_inexact"), F.max("created_at").alias("created_at"))
    parts = [F.col("_gb").cast("double") / F.lit(1024), F.col("_money").cast("double"), F.col("_rest")]
    value = F.when(F.coalesce(*parts).isNotNull(), sum((F.coalesce(p, F.lit(0.0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0.0))))
    exact_only = F.col("_inexact") == 0
    return merged.select("window_start", "window_end", "metric_type", "metric_key", value.alias("metric_value"), "created_at",
                         F.when(exact_only & F.col("_gb").isNotNull(), "gb").when(exact_only, "money").alias("unit"),
                         F.when(exact_only, F.coalesce("_gb", "_money")).alias("exact_total"))


def window_metrics(events: DataFrame, type_size: str = "5 minutes", region_size: str = "10 minutes",
                   keep_exact: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both metric families in one aggregation.

    Each event is expanded into its type-key row and its region row, and a
    single grouped aggregation computes every metric: one scan and one shuffle
    instead of two aggregations over the same decoded input. The result has
    the same rows as ``event_type_metrics`` stacked on ``region_metrics``. Events
    that differ in a column of ``keep`` are aggregated apart.
    """
    return metric_values(aggregate_metric_rows(metric_rows(events, type_size, region_size, keep), keep), keep_exact, keep)
