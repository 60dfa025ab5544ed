"""The stored window metrics: one table that streams append to and batch jobs maintain.

Rows lie in one folder per ``window_date`` and name the stream and batch that added them.
A stream's batch is appended without looking at what the table holds; only the first one
after a start may be a repetition, whose earlier rows are then removed. Jobs that replace
rows write whole days anew from a staged copy, through Spark's partition overwrite. They
leave each stream's latest batch as it is, so a repetition still finds its own rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.sources.sinks import path_exists, read_partitioned, replace_partitions, staged

METRIC_COLUMNS = ["window_start", "window_end", "metric_type", "metric_key", "metric_value", "created_at"]
EXACT_COLUMNS = ["unit", "exact_total"]
SOURCE = ["stream_id", "batch_id"]
TABLE_SCHEMA = ("window_start timestamp, window_end timestamp, metric_type string, metric_key string, metric_value double, "
                "created_at timestamp, unit string, exact_total decimal(38,12), stream_id string, batch_id long, window_date date")
BATCH = "batch-"  # how the ids of batch jobs start, which never repeat a batch


def _rows(metrics: DataFrame, stream_id: str | None = None, batch_id: int = 0) -> DataFrame:
    """Table rows of ``metrics``; exact totals are null where it has none. Without a ``stream_id`` rows name their own source."""
    exact = [F.col(c) if c in metrics.columns else F.lit(None).cast(t).alias(c)
             for c, t in zip(EXACT_COLUMNS, ("string", "decimal(38,12)"))]
    source = [F.lit(stream_id).alias("stream_id"), F.lit(batch_id).cast("long").alias("batch_id")] if stream_id else SOURCE
    return metrics.select(*METRIC_COLUMNS, *exact, *source, F.to_date("window_start").alias("window_date"))


def _add(rows: DataFrame, table_path: str) -> None:
    """Append rows; large days are split over several files and small ones gathered."""
    rows.hint("rebalance", "window_date").write.mode("append").partitionBy("window_date").parquet(table_path)


def _rewrite(rows: DataFrame, table_path: str, days: list[dt.date]) -> None:
    """Let ``rows``, computed from the table itself, take the place of all its rows on ``days``."""
    with staged(rows, "metrics-rewrite") as copy:
        replace_partitions(copy.hint("rebalance", "window_date"), table_path, "window_date", days)


def append(metrics: DataFrame, table_path: str, stream_id: str | None = None, batch_id: int = 0, repeated: bool = False) -> bool:
    """Add one batch's rows; whether there were any.

    ``repeated`` says that the batch may have been written before, in whole or in part; its
    earlier rows then go first. Without a ``stream_id`` the rows are a batch of their own.
    """
    rows = _rows(metrics, stream_id or f"{BATCH}{uuid.uuid4().hex}", batch_id).persist()
    try:
        if repeated:
            _remove(rows.sparkSession, table_path, (F.col("stream_id") == stream_id) & (F.col("batch_id") == batch_id))
        some = not rows.isEmpty()
        if some:
            _add(rows, table_path)
        return some
    finally:
        rows.unpersist()


def append_by_source(metrics: DataFrame, table_path: str, prefix: str) -> None:
    """Add rows that name their own ``stream_id``, which starts with ``prefix``, and ``batch_id``, in place of those filed there before."""
    rows = _rows(metrics).persist()
    try:
        sources = [tuple(r) for r in rows.select(*SOURCE).distinct().collect()]  # one per batch
        _remove(rows.sparkSession, table_path, F.col("stream_id").startswith(prefix) & F.concat_ws("/", *SOURCE).isin([f"{s}/{b}" for s, b in sources]))
        _add(rows, table_path)
    finally:
        rows.unpersist()


def _remove(spark: SparkSession, table_path: str, which: F.Column) -> None:
    """Write the days that hold any of these rows anew without them."""
    if path_exists(spark, table_path):
        table = read(spark, table_path)
        days = [r[0] for r in table.filter(which).select("window_date").distinct().collect()]
        if days:
            _rewrite(table.filter(F.col("window_date").isin(days) & ~which), table_path, days)


def read(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's rows as they stand, with exact totals, their source and ``window_date``."""
    return read_partitioned(spark, table_path, TABLE_SCHEMA)


def finished(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table's rows without each stream's latest batch, and that batch's rows."""
    latest = {r[0]: r[1] for r in table.filter(~F.col("stream_id").startswith(BATCH)).groupBy("stream_id").agg(F.max("batch_id")).collect()}  # one per stream
    open_batch = F.concat_ws("/", *SOURCE).isin([f"{s}/{b}" for s, b in latest.items()])
    return table.filter(~open_batch), table.filter(open_batch)


def replace(metrics: DataFrame, kept: DataFrame, table_path: str, days: list[dt.date]) -> None:
    """Put ``metrics``, and those rows of ``kept`` that lie on ``days``, in the place of all rows of these days.

    Both may be computed from the table. Run it on days that no stream is adding to at the
    moment: a batch written between reading and replacing a day would be lost. Should it fail
    halfway, the error names the folder that holds the new rows.
    """
    if days:
        rows = _rows(metrics, f"{BATCH}{uuid.uuid4().hex}")
        _rewrite(rows.unionByName(kept.filter(F.col("window_date").isin(days)).select(rows.columns)), table_path, days)
