"""Reports over the stored tables: latest loads, samples, the daily report, stored anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.codec import EVENT_COLUMNS, decode_events
from netpulse.functions.rules import Rule, default_rules, failed_rule_names

METRIC_TABLE_COLUMNS = ["window_start", "window_end", "metric_type", "metric_key", "metric_value", "created_at"]


def latest_metrics(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently loaded metric rows in a repeatable order, numbered from 1.

    Ties on the load time (a micro-batch shares one stamp) are broken by the
    window, type, key and value, so reruns list the same rows. ``limit`` after
    ``orderBy`` runs as a per-partition top-n, not a global sort.
    """
    order = [F.col("created_at").desc(), F.col("window_start").desc(), F.col("metric_type").asc_nulls_last(),
             F.col("metric_key").asc_nulls_last(), F.col("metric_value").asc_nulls_last()]
    top = metrics.select(*METRIC_TABLE_COLUMNS).orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *METRIC_TABLE_COLUMNS)


def sample_anomalies(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """A small, repeatable sample of stored anomalies: the first ``n`` in a fixed order."""
    cols = ["event_data", "reason", "created_at"]
    return anomalies.select(*cols).orderBy(
        F.col("created_at").asc_nulls_last(), F.col("event_data").asc_nulls_last(),
        F.col("reason").asc_nulls_last()).limit(n)


def daily_report(stats: DataFrame) -> DataFrame:
    """All daily statistics, newest day first, then key, type and value, numbered from 1.

    Rows are numbered within their day by a window partitioned by date, and
    each day's offset is the running count of rows on newer days, computed
    over one small row per date. No step brings the whole table into one task.
    """
    cols = ["stat_date", "metric_type", "metric_key", "metric_value"]
    within = Window.partitionBy("stat_date").orderBy(
        F.col("metric_key").asc_nulls_last(), F.col("metric_type").asc_nulls_last(),
        F.col("metric_value").asc_nulls_last())
    numbered = stats.select(*cols).withColumn("_rn", F.row_number().over(within))
    per_day = stats.groupBy("stat_date").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.orderBy(F.col("stat_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("stat_date", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, "stat_date")
            .select((F.col("_offset") + F.col("_rn")).cast("long").alias("position"), *cols))


def stored_anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Stored anomalies per load date and reason: rows, distinct payloads, empty payloads."""
    return (anomalies.groupBy(F.to_date("created_at").alias("load_date"), F.col("reason"))
            .agg(F.count(F.lit(1)).alias("stored_rows"), F.countDistinct("event_data").alias("distinct_payloads"),
                 F.count(F.when(F.col("event_data") == F.lit("{}"), F.lit(1))).alias("empty_payloads")))


def stored_anomaly_fields(anomalies: DataFrame) -> DataFrame:
    """Stored payloads decoded back into the ten typed event fields."""
    decoded = decode_events(anomalies, value_col="event_data", keep=["reason", "created_at"])
    return decoded.select(*EVENT_COLUMNS, "reason", "created_at")


def revalidate_stored_anomalies(anomalies: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Stored anomalies re-checked by the current rules; null ``failed_rules`` means now accepted."""
    decoded = decode_events(anomalies, value_col="event_data", keep=["event_data", "reason", "created_at"])
    return decoded.select("event_data", "reason", "created_at",
                          failed_rule_names(rules or default_rules()).alias("failed_rules"))
