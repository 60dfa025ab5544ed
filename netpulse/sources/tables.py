"""Reading the stored tables (Parquet files named after the table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table, optionally keeping only ``columns``.

    Selecting the columns here lets the Parquet scan read only those column
    chunks; filters applied later are pushed into the scan by the optimizer.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message table: msg_partition, msg_offset, broker_ts, msg_value."""
    columns = ["msg_partition", "msg_offset", "broker_ts", "msg_value"]
    return read_table(spark, base_dir, "usage_messages", columns)


def read_metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored window-metric partial rows, as appended by the metrics stream."""
    return read_table(spark, base_dir, "metric_history",
                      ["window_start", "window_end", "metric_type", "metric_key", "metric_value", "created_at"])


def read_anomaly_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored quarantined events."""
    return read_table(spark, base_dir, "anomaly_history", ["event_data", "reason", "created_at"])


def read_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily statistics table as it stands."""
    return read_table(spark, base_dir, "daily_stats_current", ["stat_date", "metric_type", "metric_key", "metric_value"])


def read_rollup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date arguments given to the daily roll-up."""
    return read_table(spark, base_dir, "rollup_requests", ["request_id", "ds", "requested_at"])
