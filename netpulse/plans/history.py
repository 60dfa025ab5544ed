"""Queries over the stored tables: window metrics, daily statistics and anomalies.

Each function takes a session and the folder holding the tables. ``*_SQL``
constants give the same results in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators import daily, reports, traffic
from netpulse.plans.messages import checked_sql
from netpulse.operators.windows import REGION_METRIC
from netpulse.session import configure
from netpulse.sources.tables import read_anomaly_history, read_daily_stats, read_metric_history

DEFAULT_DAY = dt.date(2026, 3, 15)
FORECAST_FROM = dt.date(2026, 3, 25)


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_metric_history(spark, base_dir)


def consolidate_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored partial rows merged into one row per window, type and key."""
    return daily.consolidate(_metrics(spark, base_dir)).select(
        *daily.WINDOW_KEY, "metric_value", "parts", "created_at")


def metrics_for_day(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Stored metric rows whose window starts on ``day`` (UTC)."""
    return daily.for_day(_metrics(spark, base_dir), day)


def metrics_of_type(spark: SparkSession, base_dir: str, metric_type: str = REGION_METRIC) -> DataFrame:
    """Stored metric rows of one family."""
    return daily.of_type(_metrics(spark, base_dir), metric_type)


def daily_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total events per day over all regions."""
    return daily.daily_total(_metrics(spark, base_dir))


def daily_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total events per day and region."""
    return daily.daily_by_region(_metrics(spark, base_dir))


def daily_stats_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals and per-region totals for every day."""
    return daily.daily_stats(_metrics(spark, base_dir))


def count_for_day(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Number of stored metric rows whose window starts on ``day``."""
    return daily.count_for_day(_metrics(spark, base_dir), day)


def count_metric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stored metric rows."""
    return daily.count_rows(_metrics(spark, base_dir))


def daily_usage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per type key from the 5-minute metrics."""
    return daily.daily_usage_by_type(_metrics(spark, base_dir))


def hourly_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute region counts rolled up to hours."""
    return daily.hourly_region_counts(_metrics(spark, base_dir))


def latest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recently loaded metric rows."""
    return reports.latest_metrics(_metrics(spark, base_dir))


def daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily statistics table, newest day first."""
    configure(spark)
    return reports.daily_report(read_daily_stats(spark, base_dir))


def daily_stats_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily statistics against those recomputed from the stored metrics."""
    computed = daily.daily_stats(_metrics(spark, base_dir))
    dates = computed.filter(F.col("metric_type") == F.lit(daily.TOTAL_METRIC)).select("stat_date")
    return daily.stats_drift(read_daily_stats(spark, base_dir), computed, dates)


def stored_anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored anomalies per load date and reason."""
    configure(spark)
    return reports.stored_anomaly_summary(read_anomaly_history(spark, base_dir))


def stored_anomaly_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored anomaly payloads decoded into typed event fields."""
    configure(spark)
    return reports.stored_anomaly_fields(read_anomaly_history(spark, base_dir))


def revalidate_stored_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored anomalies checked again by the current rules."""
    configure(spark)
    return reports.revalidate_stored_anomalies(read_anomaly_history(spark, base_dir))


def sample_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """A small repeatable sample of stored anomalies."""
    configure(spark)
    return reports.sample_anomalies(read_anomaly_history(spark, base_dir))


def region_traffic_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a region had far fewer or far more events than usual."""
    return traffic.traffic_anomalies(_metrics(spark, base_dir))


def region_traffic_forecast(spark: SparkSession, base_dir: str, from_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Each region's hourly events forecast for the week from ``from_day``."""
    return traffic.traffic_forecast(_metrics(spark, base_dir), from_day)


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL, used by the tests.

_DAY = "CAST(timezone('UTC', window_start) AS DATE)"

CONSOLIDATE_METRICS_SQL = """SELECT window_start, window_end, metric_type, metric_key, sum(metric_value) AS metric_value,
  count(*) AS parts, max(created_at) AS created_at
FROM metric_history GROUP BY window_start, window_end, metric_type, metric_key"""

METRICS_FOR_DAY_SQL = """SELECT * FROM metric_history
WHERE window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

METRICS_OF_TYPE_SQL = "SELECT * FROM metric_history WHERE metric_type = 'region_agg'"

DAILY_TOTAL_SQL = f"""SELECT {_DAY} AS stat_date, 'total_events_count' AS metric_type, 'all_regions' AS metric_key,
  sum(metric_value) AS metric_value FROM metric_history WHERE metric_type = 'region_agg' GROUP BY 1"""

DAILY_BY_REGION_SQL = f"""SELECT {_DAY} AS stat_date, 'region_total_events' AS metric_type, metric_key,
  sum(metric_value) AS metric_value FROM metric_history WHERE metric_type = 'region_agg' GROUP BY 1, 3"""

DAILY_STATS_ALL_DAYS_SQL = f"SELECT * FROM ({DAILY_TOTAL_SQL}) UNION ALL SELECT * FROM ({DAILY_BY_REGION_SQL})"

COUNT_FOR_DAY_SQL = """SELECT DATE '2026-03-15' AS stat_date, count(*) AS metric_rows FROM metric_history
WHERE window_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

COUNT_METRIC_ROWS_SQL = "SELECT count(*) AS metric_rows FROM metric_history"

DAILY_USAGE_BY_TYPE_SQL = f"""SELECT {_DAY} AS stat_date, metric_key, sum(metric_value) AS metric_value,
  count(*) AS parts FROM metric_history WHERE metric_type = 'event_type_agg' GROUP BY 1, 2"""

HOURLY_REGION_COUNTS_SQL = """SELECT date_trunc('hour', timezone('UTC', window_start)) AS hour_start, metric_key,
  sum(metric_value) AS metric_value, count(*) AS parts
FROM metric_history WHERE metric_type = 'region_agg' GROUP BY 1, 2"""

LATEST_METRICS_SQL = """SELECT CAST(row_number() OVER (ORDER BY created_at DESC, window_start DESC,
    metric_type ASC NULLS LAST, metric_key ASC NULLS LAST, metric_value ASC NULLS LAST) AS INTEGER) AS position, *
FROM metric_history
ORDER BY created_at DESC, window_start DESC, metric_type ASC NULLS LAST, metric_key ASC NULLS LAST,
  metric_value ASC NULLS LAST LIMIT 10"""

DAILY_REPORT_SQL = """SELECT row_number() OVER (ORDER BY stat_date DESC, metric_key ASC NULLS LAST,
    metric_type ASC NULLS LAST, metric_value ASC NULLS LAST) AS position, stat_date, metric_type, metric_key,
  metric_value FROM daily_stats_current"""

DAILY_STATS_DRIFT_SQL = f"""WITH computed AS ({DAILY_STATS_ALL_DAYS_SQL}),
dates AS (SELECT DISTINCT {_DAY} AS stat_date FROM metric_history WHERE metric_type = 'region_agg'),
stored AS (SELECT stat_date, metric_type, metric_key, count(*) AS stored_rows, min(metric_value) AS stored_min,
             max(metric_value) AS stored_max
           FROM daily_stats_current WHERE stat_date IN (SELECT stat_date FROM dates) GROUP BY ALL)
SELECT COALESCE(s.stat_date, c.stat_date) AS stat_date, COALESCE(s.metric_type, c.metric_type) AS metric_type,
  COALESCE(s.metric_key, c.metric_key) AS metric_key, COALESCE(s.stored_rows, 0) AS stored_rows,
  s.stored_min, s.stored_max, c.metric_value AS computed,
  CASE WHEN s.stored_rows IS NULL THEN 'missing' WHEN c.stat_date IS NULL THEN 'extra'
       WHEN s.stored_rows = 1 AND s.stored_min = c.metric_value THEN 'match' ELSE 'differs' END AS status
FROM stored s FULL OUTER JOIN computed c ON s.stat_date = c.stat_date AND s.metric_type = c.metric_type
  AND s.metric_key IS NOT DISTINCT FROM c.metric_key"""

STORED_ANOMALY_SUMMARY_SQL = """SELECT CAST(timezone('UTC', created_at) AS DATE) AS load_date, reason,
  count(*) AS stored_rows, count(DISTINCT event_data) AS distinct_payloads,
  count(*) FILTER (WHERE event_data = '{}') AS empty_payloads
FROM anomaly_history GROUP BY 1, 2"""

_STORED = checked_sql("anomaly_history", "event_data", "event_data, reason, created_at")

STORED_ANOMALY_FIELDS_SQL = _STORED + """SELECT event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb,
  amount, region, cell_tower_id, timestamp, reason, created_at FROM ruled"""

REVALIDATE_STORED_ANOMALIES_SQL = _STORED + "SELECT event_data, reason, created_at, failed_rules FROM ruled"
