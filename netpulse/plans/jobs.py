"""Batch jobs that write tables: daily roll-up, backfill, compaction and landed-file jobs.

Stored tables are Parquet folders laid out by a date column
(``stat_date`` for daily statistics, ``window_date`` for window metrics), so
every job replaces only the days it recomputes and leaves the others alone.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.codec import decode_events
from netpulse.operators import daily, summaries, validation, windows
from netpulse.plans.history import daily_stats_all_days
from netpulse.plans.messages import valid_events
from netpulse.session import configure, run_dir
from netpulse.sources import metric_store
from netpulse.sources.jdbc import DatabaseTable
from netpulse.sources.messages import publish_events as publish
from netpulse.sources.messages import read_landed
from netpulse.sources.metric_store import METRIC_COLUMNS
from netpulse.sources.sinks import append_batch, read_partitioned, replace_partitions, staged, with_created_at
from netpulse.sources.tables import read_metric_history, read_rollup_requests

DAILY_TABLE_SCHEMA = "metric_type string, metric_key string, metric_value double, stat_date date"
ANOMALY_TABLE_SCHEMA = "event_data string, reason string, raw_payload string, failed_rules string, created_at timestamp"
QUARANTINE_SCHEMA = f"{ANOMALY_TABLE_SCHEMA}, stream_id string, batch_id long"
RECOVERED = "recovered-"  # how the source of metrics recovered from quarantine starts
DAILY_COLUMNS = ["stat_date", "metric_type", "metric_key", "metric_value"]

# A day argument: 4-digit year, 1- or 2-digit month and day, joined by '-'.
DAY_ARGUMENT = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
DAY_ARGUMENT_SQL = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


class InvalidDayArgument(ValueError):
    """A date argument that is not year-month-day or names no real date."""


def parse_day_argument(ds: str | None) -> dt.date:
    """The date named by ``ds`` ('2026-3-07' means 2026-03-07); raises on anything else."""
    if ds is None or not DAY_ARGUMENT.fullmatch(ds):
        raise InvalidDayArgument(f"date argument must be YYYY-MM-DD, got {ds!r}")
    year, month, day = (int(part) for part in ds.split("-"))
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise InvalidDayArgument(f"no such date: {ds!r}") from exc


def day_argument(ds: Column) -> Column:
    """Spark version of ``parse_day_argument``: the date, or null when rejected."""
    return F.when(ds.rlike(DAY_ARGUMENT_SQL), ds.try_cast("date"))


def days_filter(column: str, days: list[dt.date]) -> Column:
    """Rows of ``column`` on any of ``days``, as UTC ranges the scan can use to skip data."""
    ranges = []
    for day in sorted(set(days)):
        start, end = daily.day_bounds(day)
        ranges.append((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
    return reduce(lambda a, b: a | b, ranges) if ranges else F.lit(False)


def daily_stats_for_days(metrics: DataFrame, days: list[dt.date]) -> DataFrame:
    """Daily statistics of the given days only, reading only their metric rows.

    The window-start ranges skip row groups of any Parquet input; when the
    metrics carry their ``window_date`` layout column, the days also prune
    whole date folders.
    """
    if "window_date" in metrics.columns:
        metrics = metrics.filter(F.col("window_date").isin(sorted(set(days))))
    return daily.daily_stats(metrics.filter(days_filter("window_start", days)))


def write_daily_stats(stats: DataFrame, table_path: str, days: list[dt.date] | None = None) -> None:
    """Write daily statistics laid out by date, replacing exactly the days written or listed.

    A day holds one row per region, so each day's rows are gathered into one
    task and written as one file.
    """
    rows = stats.select(*DAILY_COLUMNS)
    replace_partitions(rows.repartition("stat_date"), table_path, "stat_date", days)


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The date-partitioned daily statistics table, in its usual column order."""
    return read_partitioned(spark, table_path, DAILY_TABLE_SCHEMA).select(*DAILY_COLUMNS)


@dataclass(frozen=True)
class RollupRun:
    """What one daily roll-up did: the day and how many metric rows of that day it read."""

    day: dt.date
    metric_rows: int


def run_daily_rollup(spark: SparkSession, metrics: DataFrame, table_path: str | DatabaseTable, ds: str | None) -> RollupRun:
    """Recompute one day's statistics and replace that day in the daily table.

    The argument is checked before anything is read or written. The day's old
    rows, duplicate versions included, are replaced by the new ones; a day
    without region metrics is left empty. Running again gives the same table.
    Errors propagate. The day's metric rows (both families) are counted for
    the run report; the count reads only that day's data.
    """
    configure(spark)
    day = parse_day_argument(ds)
    day_metrics = metrics.filter(days_filter("window_start", [day]))
    if "window_date" in metrics.columns:
        day_metrics = day_metrics.filter(F.col("window_date") == F.lit(day))
    metric_rows = day_metrics.count()
    stats = daily.daily_stats(day_metrics)
    if isinstance(table_path, DatabaseTable):
        table_path.replace_day(stats.select(*DAILY_COLUMNS), day)
    else:
        write_daily_stats(stats, table_path, [day])
    return RollupRun(day, metric_rows)


def run_all_rollups(spark: SparkSession, metrics: DataFrame, table_path: str) -> None:
    """Recompute and replace every day that has region metrics, in one pass; all other days stay as they are."""
    configure(spark)
    write_daily_stats(daily.daily_stats(metrics), table_path)


def run_rollup_requests(spark: SparkSession, metrics: DataFrame, requests: DataFrame, table_path: str,
                        log_path: str) -> DataFrame:
    """Run the daily roll-up for every accepted request and log each as done or rejected.

    Requests run in the order they were made, each replacing its day. Should one fail,
    the log still gets those before it, and the error is raised. The list of requests is
    brought to the driver. Returns the request log.
    """
    configure(spark)
    asked = requests.orderBy("requested_at", "request_id").select("request_id", "ds", "requested_at", day_argument(F.col("ds")).isNotNull()).collect()
    log: list[tuple] = []
    try:
        for request_id, ds, requested_at, accepted in asked:
            day = run_daily_rollup(spark, metrics, table_path, ds).day if accepted else None
            log.append((request_id, ds, requested_at, day, "done" if accepted else "rejected", dt.datetime.now(dt.timezone.utc)))
    finally:
        schema = "request_id long, ds string, requested_at timestamp, day date, status string, processed_at timestamp"
        spark.createDataFrame(log, schema).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).orderBy("requested_at", "request_id")


def write_metric_table(metrics: DataFrame, table_path: str) -> bool:
    """Add metric rows to the stored metrics table as one batch; whether there were any."""
    return metric_store.append(metrics, table_path)


def read_metric_table(spark: SparkSession, table_path: str, with_date: bool = False) -> DataFrame:
    """The stored metrics table, in its usual column order.

    ``with_date`` keeps the ``window_date`` layout column, so later day
    filters prune whole date folders.
    """
    columns = METRIC_COLUMNS + (["window_date"] if with_date else [])
    return metric_store.read(spark, table_path).select(*columns)


def compact_partials(spark: SparkSession, table_path: str, days: list[dt.date] | None = None) -> None:
    """Replace the partial rows of ``days``, or of all days, by one row per window and key.

    Totals stay as they are and ``created_at`` is the latest of the group. Each stream's
    latest batch is left for the next run, so that the stream can repeat it. Streams may add
    to these days before and afterwards, but not meanwhile.
    """
    configure(spark)
    table = metric_store.read(spark, table_path)
    if days is None:
        days = [r[0] for r in table.select("window_date").distinct().collect()]
    partials, latest = metric_store.finished(table)
    metric_store.replace(windows.merge_partials(partials.filter(F.col("window_date").isin(days))), latest, table_path, days)


def compact_day_partials(spark: SparkSession, table_path: str, day: dt.date) -> None:
    """``compact_partials`` of one day."""
    compact_partials(spark, table_path, [day])


def drop_repeated_metric_rows(spark: SparkSession, table_path: str) -> None:
    """Remove identical repeated rows from the stored metrics table.

    Only days that have repeats are written anew; rows that differ in value or load time stay.
    """
    configure(spark)
    table, latest = metric_store.finished(metric_store.read(spark, table_path))
    columns = [c for c in table.columns if c not in metric_store.SOURCE]
    days = [r[0] for r in table.groupBy(columns).count().filter("count > 1").select("window_date").distinct().collect()]
    if days:
        rows = table.filter(F.col("window_date").isin(days)).select(columns).distinct()
        metric_store.replace(rows, latest, table_path, days)


def backfill_window_metrics(spark: SparkSession, messages: DataFrame, table_path: str, from_day: dt.date,
                            to_day: dt.date) -> None:
    """Recompute the window metrics of [from_day, to_day) from messages and replace those days.

    Every day of the range is replaced, also with nothing, so no earlier
    partial row of the range survives and a rerun leaves the same rows.
    """
    configure(spark)
    days = [from_day + dt.timedelta(days=i) for i in range((to_day - from_day).days)]
    events = validation.valid_events(decode_events(messages))
    in_range = events.filter(days_filter("timestamp", days))
    metrics = with_created_at(windows.window_metrics(in_range, keep_exact=True))
    metric_store.replace(metrics, metric_store.read(spark, table_path).limit(0), table_path, days)


def recover_anomalies(spark: SparkSession, anomalies_table: str, metrics_table: str) -> None:
    """Move quarantined events that the current rules accept out of a stream's quarantine table into the stored metrics.

    The metrics of each quarantined batch are filed under its name, so a rerun after a
    failure puts them in the same place. Then each of these batches is written anew with
    the events that stay.
    """
    configure(spark)
    batch = ["stream_id", "batch_id"]
    stored = read_partitioned(spark, anomalies_table, QUARANTINE_SCHEMA)
    rows = stored.withColumn("row", F.struct(*[c for c in stored.columns if c not in batch]))
    events = decode_events(rows, value_col="event_data", keep=[*batch, "row"])
    accepted = validation.valid_events(events)
    touched = [tuple(r) for r in accepted.select(*batch).distinct().collect()]  # one per quarantined batch
    if not touched:
        return
    metrics = with_created_at(windows.window_metrics(accepted, keep_exact=True, keep=tuple(batch)))
    metric_store.append_by_source(metrics.withColumn("stream_id", F.concat(F.lit(RECOVERED), "stream_id")), metrics_table, RECOVERED)
    rest = validation.invalid_events(events).join(F.broadcast(spark.createDataFrame(touched, "stream_id string, batch_id long")), batch, "left_semi")
    with staged(rest.select("row.*", *batch), "quarantine") as kept:
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*batch).parquet(anomalies_table)
        for stream_id, batch_id in set(touched) - {tuple(r) for r in kept.select(*batch).distinct().collect()}:
            append_batch(kept.drop(*batch).limit(0), anomalies_table, stream_id, batch_id)


def run_landed_batch(spark: SparkSession, landed_path: str, metrics_table: str | None, anomalies_table: str | None,
                     layout: str = "lines") -> dict[str, bool]:
    """The streaming jobs' work run once over landed message files.

    Valid events become window-metric rows appended to ``metrics_table``
    (laid out by window date); invalid messages become quarantine records
    appended to ``anomalies_table`` (laid out by load date). Undecodable lines
    are quarantined, never dropped. Each output is one pass over the input,
    rather than caching the whole decoded input between them. An empty input
    writes nothing, and an output without rows creates no folder. Returns
    which tables received rows from this run.
    """
    configure(spark)
    now = dt.datetime.now(dt.timezone.utc)
    landed = read_landed(spark, landed_path, layout)
    written = {"metrics": False, "anomalies": False}
    if landed.isEmpty():
        return written
    if metrics_table:
        valid = validation.valid_events(decode_events(landed))
        written["metrics"] = write_metric_table(with_created_at(windows.window_metrics(valid, keep_exact=True), now), metrics_table)
    if anomalies_table:
        invalid = validation.invalid_events(decode_events(landed, keep=["msg_value"]))
        records = with_created_at(validation.anomaly_records(invalid), now).withColumn("load_date", F.to_date("created_at")).persist()
        try:
            written["anomalies"] = not records.isEmpty()
            if written["anomalies"]:
                records.write.mode("append").partitionBy("load_date").parquet(anomalies_table)
        finally:
            records.unpersist()
    return written


def read_anomaly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantine table written by ``run_landed_batch``."""
    return read_partitioned(spark, table_path, ANOMALY_TABLE_SCHEMA + ", load_date date").drop("load_date")


def partitioned_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics of the stored metrics written laid out by date, read back.

    One folder per ``stat_date``; a later write of one date replaces only
    that folder (see ``write_daily_stats``).
    """
    table_path = run_dir(spark, "daily_stats")
    write_daily_stats(daily_stats_all_days(spark, base_dir), table_path)
    return read_daily_table(spark, table_path)


def publish_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events encoded as JSON messages and written as JSON-lines files, read back."""
    path = run_dir(spark, "published")
    publish(valid_events(spark, base_dir), "lines", path)
    return spark.read.text(path)


def rollup_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of its day each accepted roll-up request missed because metrics were loaded later."""
    configure(spark)
    runs = read_rollup_requests(spark, base_dir).select("request_id", day_argument(F.col("ds")).alias("stat_date"), "requested_at").dropna()
    return daily.completeness(read_metric_history(spark, base_dir), runs)


def store_summaries(events: DataFrame, table_path: str) -> None:
    """Write the mergeable summaries of the days that ``events`` holds in full, replacing these days alone."""
    replace_partitions(summaries.daily_summaries(events), table_path, "event_date")


def usage_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers and call-duration percentiles per region for each week and month, merged from stored daily summaries."""
    table_path = run_dir(spark, "summaries")
    store_summaries(valid_events(spark, base_dir), table_path)
    stored = read_partitioned(spark, table_path, summaries.SUMMARY_SCHEMA)
    periods = stored.withColumn("period", F.explode(F.array(F.lit("week"), F.lit("month"))))
    start = F.when(F.col("period") == "week", F.trunc("event_date", "week")).otherwise(F.trunc("event_date", "month"))
    return summaries.merge_summaries(periods, "period", start.alias("period_start"), "region")
