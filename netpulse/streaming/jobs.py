"""Structured Streaming jobs over the message stream.

Incremental jobs (metrics, quarantine) aggregate or wrap each micro-batch on
its own in ``foreachBatch`` and write it under the name of the stream and the
batch id, so a replayed batch replaces its own earlier rows and a restart from the checkpoint neither skips nor double-counts a message.
Stateful jobs keep running totals or seen ids in Spark's checkpointed state
store: update mode into keyed tables, append mode with a watermark, and
de-duplication by event id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netpulse.functions.codec import EVENT_COLUMNS, decode_events
from netpulse.functions.metrics import exact
from netpulse.operators import daily, traffic, validation, windows
from netpulse.operators.quality import event_date
from netpulse.plans import jobs
from netpulse.session import configure
from netpulse.sources import metric_store
from netpulse.sources.jdbc import DatabaseTable
from netpulse.sources.sinks import append_batch, read_partitioned, upsert_by_key, with_created_at

METRICS_TRIGGER = "30 seconds"
ANOMALIES_TRIGGER = "1 minute"
ENVELOPE = ["msg_partition", "msg_offset", "broker_ts"]
SUBSCRIBER_GROUPS = 256

ANOMALIES_SCHEMA = jobs.QUARANTINE_SCHEMA
ROUTING_SCHEMA = "msg_partition int, msg_offset long, routed_to string, stream_id string, batch_id long"
WINDOW_TOTALS_SCHEMA = ("window_start timestamp, window_end timestamp, metric_type string, metric_key string, "
                        "metric_value double, updated_at timestamp, window_date date")
SPELLS_SCHEMA = "region string, first timestamp, last timestamp, written_by long"
RULE_COUNTS_SCHEMA = "rule string, failing long, event_date date"
DAILY_TOTALS_SCHEMA = "metric_type string, metric_key string, metric_value double, stat_date date"


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark stored in the checkpoint: stable across restarts, new for a new checkpoint."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _writer(stream: DataFrame, checkpoint: str, trigger: str | None, available_now: bool, name: str | None):
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        return w.trigger(availableNow=True)
    return w.trigger(processingTime=trigger) if trigger else w


def _batch_handler(spark: SparkSession, checkpoint: str, work: Callable[..., None], tell_first: bool = False):
    """A ``foreachBatch`` function that also passes the stream's id on; with ``tell_first``, and whether this is the first batch since the start."""
    identity: dict[str, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = "id" not in identity
        if first:
            identity["id"] = stream_identity(spark, checkpoint)
        work(batch, identity["id"], batch_id, *[first] * tell_first)

    return handle


def _checked(batch: DataFrame, reused: bool) -> DataFrame:
    """A raw micro-batch decoded, with failed rule names.

    Persisted only when ``reused`` by a second output, so the batch is read
    and decoded once.
    """
    decoded = validation.with_failed_rules(decode_events(batch, keep=[*ENVELOPE, "msg_value"]))
    return decoded.persist(StorageLevel.MEMORY_AND_DISK) if reused else decoded


def start_metrics(messages: DataFrame, table_path: str | DatabaseTable, checkpoint: str, trigger: str = METRICS_TRIGGER,
                  available_now: bool = False, routing_log: str | None = None, name: str | None = None) -> StreamingQuery:
    """The metrics stream: each micro-batch's valid events as appended window-metric partial rows.

    Rows are stamped with the batch's load time. Late events add partial rows
    to their old windows; consolidating the table gives the window totals. An
    empty batch writes nothing. Only the first batch after a start can be a repetition;
    it replaces the rows of the earlier attempt.
    ``routing_log`` optionally records which messages the job consumed.
    """
    spark = messages.sparkSession
    configure(spark)

    def work(batch: DataFrame, stream_id: str, batch_id: int, first: bool) -> None:
        checked = _checked(batch, reused=routing_log is not None)
        try:
            valid = checked.filter(F.col("failed_rules").isNull())
            partials = with_created_at(windows.window_metrics(valid, keep_exact=True))
            if isinstance(table_path, DatabaseTable):
                table_path.append_batch(partials.select(metric_store.METRIC_COLUMNS), stream_id, batch_id)
            else:
                metric_store.append(partials, table_path, stream_id, batch_id, repeated=first)
            if routing_log:
                routed = valid.select("msg_partition", "msg_offset", F.lit("metrics").alias("routed_to"))
                append_batch(routed, f"{routing_log}/query=metrics", stream_id, batch_id)
        finally:
            checked.unpersist()

    handler = _batch_handler(spark, checkpoint, work, tell_first=True)
    return _writer(messages, checkpoint, trigger, available_now, name).foreachBatch(handler).start()


def start_quarantine(messages: DataFrame, table_path: str | DatabaseTable, checkpoint: str, trigger: str = ANOMALIES_TRIGGER,
                     available_now: bool = False, routing_log: str | None = None,
                     name: str | None = None) -> StreamingQuery:
    """The quarantine stream: each micro-batch's invalid messages appended as quarantine records.

    Undecodable messages and null event types are quarantined, never lost.
    Replay-safe and silent for an empty batch, as ``start_metrics``.
    """
    spark = messages.sparkSession
    configure(spark)

    def work(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        checked = _checked(batch, reused=routing_log is not None)
        try:
            invalid = checked.filter(F.col("failed_rules").isNotNull())
            records = with_created_at(validation.anomaly_records(invalid))
            if isinstance(table_path, DatabaseTable):
                table_path.append_batch(records, stream_id, batch_id)
            else:
                append_batch(records, table_path, stream_id, batch_id)
            if routing_log:
                routed = invalid.select("msg_partition", "msg_offset", F.lit("anomalies").alias("routed_to"))
                append_batch(routed, f"{routing_log}/query=anomalies", stream_id, batch_id)
        finally:
            checked.unpersist()

    handler = _batch_handler(spark, checkpoint, work)
    return _writer(messages, checkpoint, trigger, available_now, name).foreachBatch(handler).start()


def start_pipeline(messages: DataFrame, metrics_table: str, anomalies_table: str, checkpoint_dir: str,
                   available_now: bool = False, routing_log: str | None = None) -> list[StreamingQuery]:
    """Metrics and quarantine over one message stream as two concurrent queries with their own checkpoints."""
    base = checkpoint_dir.rstrip("/")
    return [
        start_metrics(messages, metrics_table, f"{base}/metrics", available_now=available_now,
                      routing_log=routing_log),
        start_quarantine(messages, anomalies_table, f"{base}/anomalies", available_now=available_now,
                         routing_log=routing_log),
    ]


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for the queries; if any fails, stop the others and raise its error.

    Every query is watched, so a failure of the second query is noticed even
    while the first is still running.
    """
    deadline = None if timeout_seconds is None else dt.datetime.now() + dt.timedelta(seconds=timeout_seconds)
    pending = list(queries)
    while pending:
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                error = q.exception()
                if error is not None:
                    for other in queries:
                        if other.isActive:
                            other.stop()
                    raise RuntimeError(f"streaming query {q.name or q.id} failed") from error
        if pending:
            if deadline is not None and dt.datetime.now() > deadline:
                raise TimeoutError("streaming queries did not finish in time")
            pending[0].awaitTermination(1)


def consolidated_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Window totals from the stored partial rows: one row per window, type and key, summed exactly."""
    return windows.merge_partials(metric_store.read(spark, table_path)).select(windows.METRIC_COLUMNS)


def read_anomalies(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantine table written by ``start_quarantine``, without events recovered since."""
    return read_partitioned(spark, table_path, ANOMALIES_SCHEMA).drop("stream_id", "batch_id")


def read_routing(spark: SparkSession, routing_log: str) -> DataFrame:
    """Which query consumed each message."""
    return (spark.read.schema(ROUTING_SCHEMA + ", query string").option("basePath", routing_log).parquet(routing_log)
            .select("msg_partition", "msg_offset", "routed_to"))


# Stateful jobs keep state that grows with the data (every seen event id, every
# window total), so it lives in RocksDB on local disk rather than in executor
# memory. A query restarted from a checkpoint keeps the provider it began with.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stateful(spark: SparkSession) -> None:
    configure(spark)
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)


def _decoded_stream(messages: DataFrame) -> DataFrame:
    return validation.with_failed_rules(decode_events(messages, keep=ENVELOPE))


def start_window_totals(messages: DataFrame, table_path: str, checkpoint: str, trigger: str = METRICS_TRIGGER,
                        available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Running window-metric totals kept in state and upserted into a keyed table.

    A streaming aggregation in update mode emits, per micro-batch, the new
    totals of the keys it touched; each replaces the stored row of its
    (window_start, metric_type, metric_key). No watermark is set, so nothing
    is dropped and state keeps every window; the state and progress live in
    the checkpoint and survive a restart.
    """
    spark = messages.sparkSession
    _stateful(spark)
    valid = _decoded_stream(messages).filter(F.col("failed_rules").isNull())
    totals = windows.aggregate_metric_rows(windows.metric_rows(valid))

    def work(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        rows = with_created_at(windows.metric_values(batch), column="updated_at")
        rows = rows.withColumn("window_date", F.to_date("window_start"))
        upsert_by_key(spark, rows, table_path, ["window_start", "metric_type", "metric_key"], "window_date",
                      WINDOW_TOTALS_SCHEMA)

    handler = _batch_handler(spark, checkpoint, work)
    return (_writer(totals, checkpoint, trigger, available_now, name).outputMode("update")
            .foreachBatch(handler).start())


def start_rule_counts(messages: DataFrame, table_path: str, checkpoint: str, trigger: str = ANOMALIES_TRIGGER,
                      available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Running counts of rule failures per event date, upserted by (event_date, rule)."""
    spark = messages.sparkSession
    _stateful(spark)
    invalid = _decoded_stream(messages).filter(F.col("failed_rules").isNotNull())
    counts = (invalid.select(event_date().alias("event_date"), F.explode(F.split("failed_rules", ",")).alias("rule"))
              .groupBy("event_date", "rule").agg(F.count(F.lit(1)).alias("failing")))

    def work(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        upsert_by_key(spark, batch, table_path, ["event_date", "rule"], "event_date", RULE_COUNTS_SCHEMA)

    handler = _batch_handler(spark, checkpoint, work)
    return (_writer(counts, checkpoint, trigger, available_now, name).outputMode("update")
            .foreachBatch(handler).start())


def start_daily_totals(messages: DataFrame, table_path: str, checkpoint: str, trigger: str = METRICS_TRIGGER,
                       available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Running daily statistics (day total and per-region totals), upserted by key.

    Each valid event counts once under its day's total and once under its
    region; late events update their own, older day.
    """
    spark = messages.sparkSession
    _stateful(spark)
    valid = _decoded_stream(messages).filter(F.col("failed_rules").isNull())
    day = event_date()
    keyed = valid.select(F.inline(F.array(
        F.struct(day.alias("stat_date"), F.lit(daily.TOTAL_METRIC).alias("metric_type"),
                 F.lit(daily.TOTAL_KEY).alias("metric_key")),
        F.struct(day.alias("stat_date"), F.lit(daily.REGION_TOTAL_METRIC).alias("metric_type"),
                 F.col("region").alias("metric_key")))))
    counts = keyed.groupBy("stat_date", "metric_type", "metric_key").agg(
        F.count(F.lit(1)).cast("double").alias("metric_value"))

    def work(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        upsert_by_key(spark, batch, table_path, ["stat_date", "metric_type", "metric_key"], "stat_date",
                      DAILY_TOTALS_SCHEMA)

    handler = _batch_handler(spark, checkpoint, work)
    return (_writer(counts, checkpoint, trigger, available_now, name).outputMode("update")
            .foreachBatch(handler).start())


def start_watermark_metrics(messages: DataFrame, path: str, checkpoint: str, delay: str = "1 minute",
                            trigger: str = METRICS_TRIGGER, available_now: bool = False,
                            name: str | None = None) -> StreamingQuery:
    """Window metrics in append mode behind a watermark.

    Each window is emitted once, after the watermark (latest event time minus
    ``delay``) passes its end; events older than the watermark are dropped
    and their windows' state is freed. Output goes to a Parquet file sink,
    whose commit log makes the output exactly-once across restarts.
    """
    spark = messages.sparkSession
    _stateful(spark)
    valid = _decoded_stream(messages).filter(F.col("failed_rules").isNull()).withWatermark("timestamp", delay)
    t = F.col("event_type")
    by_type = (valid.groupBy(F.window("timestamp", "5 minutes").alias("w"), "event_type", "event_subtype")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(windows.exact(F.col("data_mb"))).alias("mb"),
                    F.sum(windows.exact(F.col("amount"))).alias("amount"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       F.lit(windows.TYPE_METRIC).alias("metric_type"),
                       windows.metric_key(t, F.col("event_subtype")).alias("metric_key"),
                       F.when(t == "data_session", F.col("mb").cast("double") / F.lit(1024))
                       .when(t == "balance_recharge", F.col("amount").cast("double"))
                       .otherwise(F.col("n").cast("double")).alias("metric_value")))
    by_region = (valid.groupBy(F.window("timestamp", "10 minutes").alias("w"), "region")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.lit(windows.REGION_METRIC).alias("metric_type"), F.col("region").alias("metric_key"),
                         F.col("n").cast("double").alias("metric_value")))
    closed = by_type.unionByName(by_region)
    return (_writer(closed, checkpoint, trigger, available_now, name).outputMode("append")
            .format("parquet").option("path", path).start())


def start_dedup(messages: DataFrame, path: str, checkpoint: str, trigger: str = METRICS_TRIGGER,
                available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Valid events passed on once per event id; redeliveries dropped.

    The seen ids live in checkpointed state and never expire. Events without
    an id all pass, an exact repeat (same partition and offset) once; those
    without a position too are never taken for repeats.
    """
    spark = messages.sparkSession
    _stateful(spark)
    valid = _decoded_stream(messages).filter(F.col("failed_rules").isNull())
    position = F.concat(F.lit("at:"), F.col("msg_partition").cast("string"), F.lit(":"),
                        F.col("msg_offset").cast("string"))
    key = F.coalesce(F.concat(F.lit("id:"), F.col("event_id")), position, F.expr("uuid()"))
    unique = valid.withColumn("_event_key", key).dropDuplicates(["_event_key"]).select(*ENVELOPE, *EVENT_COLUMNS)
    return (_writer(unique, checkpoint, trigger, available_now, name).outputMode("append")
            .format("parquet").option("path", path).start())


def start_data_limit_alerts(messages: DataFrame, path: str, checkpoint: str, limit_mb: float = 1024, trigger: str = METRICS_TRIGGER,
                            available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """One alert per subscriber and day, once the data volume used exceeds ``limit_mb``.

    Exact running totals and the alerts raised live in checkpointed state, so neither a
    restart nor a replayed batch raises an alert twice. Late events count towards their own
    day. Tasks add up their rows per subscriber and day before the shuffle. Subscribers are dealt
    over ``SUBSCRIBER_GROUPS`` groups a day, each with one state, as a Python call per subscriber
    would cost far more than the sums. An alert holds the total at the time it was raised.
    """
    spark = messages.sparkSession
    _stateful(spark)
    used = (_decoded_stream(messages).filter(F.col("failed_rules").isNull() & (F.col("event_type") == "data_session") & F.col("data_mb").isNotNull())
            .select("msisdn", event_date().alias("event_date"), exact(F.col("data_mb")).alias("mb")))
    limit = pa.scalar(Decimal(str(limit_mb)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = pa.Table.from_batches([batch]).group_by(["msisdn", "event_date"]).aggregate([("mb", "sum")])
            yield from totals.select(["msisdn", "event_date", "mb_sum"]).rename_columns(["msisdn", "event_date", "mb"]).combine_chunks().to_batches()

    def alert(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        columns = pa.schema([("msisdn", pa.string()), ("mb", pa.decimal128(38, 12)), ("raised", pa.bool_())])
        parts = [pa.Table.from_pandas(batch[["msisdn", "mb"]].assign(raised=False), columns, preserve_index=False) for batch in batches]
        if state.exists:
            parts.append(pa.ipc.open_stream(state.get[0]).read_all())
        totals = pa.concat_tables(parts).group_by("msisdn", use_threads=False).aggregate([("mb", "sum"), ("raised", "max")])
        over = pc.greater(totals["mb_sum"], limit)
        fresh = totals.filter(pc.and_not(over, totals["raised_max"]))
        totals = pa.table([totals["msisdn"], totals["mb_sum"].cast(columns.field("mb").type), pc.or_(over, totals["raised_max"])], schema=columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, columns) as writer:
            writer.write_table(totals)
        state.update((sink.getvalue().to_pybytes(),))
        if len(fresh):
            yield pd.DataFrame({"msisdn": fresh["msisdn"].to_pylist(), "event_date": key[0], "data_mb": [float(mb) for mb in fresh["mb_sum"].to_pylist()]})

    alerts = (used.mapInArrow(add_up, "msisdn string, event_date date, mb decimal(38,12)")
              .withColumn("subscribers", F.pmod(F.xxhash64("msisdn"), F.lit(SUBSCRIBER_GROUPS))).groupBy("event_date", "subscribers")
              .applyInPandasWithState(alert, "msisdn string, event_date date, data_mb double", "totals binary", "append", GroupStateTimeout.NoTimeout))
    return (_writer(alerts, checkpoint, trigger, available_now, name).outputMode("append")
            .format("parquet").option("path", path).start())


def start_silence_alerts(messages: DataFrame, table_path: str, checkpoint: str, silence_minutes: int = 30, trigger: str = METRICS_TRIGGER,
                         available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Keep track of when each region sends events, so that ``read_silences`` can tell which are or were silent.

    Each batch is reduced to spells of activity and merged with those stored so far; late
    events lengthen or join spells, repeated ones change nothing. Batches write to two
    folders in turn and read the other one, so a batch that failed halfway starts again from whole data.
    """
    spark = messages.sparkSession
    _stateful(spark)
    valid = _decoded_stream(messages).filter(F.col("failed_rules").isNull()).select("region", "timestamp")

    def work(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        spells = traffic.activity_spells(batch, silence_minutes)
        if batch_id:
            stored = spark.read.schema(SPELLS_SCHEMA).parquet(f"{table_path}/turn={(batch_id - 1) % 2}")
            spells = traffic.merged_spells(spells.unionByName(stored.select(spells.columns)), silence_minutes)
        (spells.withColumn("written_by", F.lit(batch_id).cast("long")).coalesce(1)  # a few rows per region and outage
         .write.mode("overwrite").parquet(f"{table_path}/turn={batch_id % 2}"))

    return _writer(valid, checkpoint, trigger, available_now, name).foreachBatch(_batch_handler(spark, checkpoint, work)).start()


def read_silences(spark: SparkSession, table_path: str, silence_minutes: int = 30) -> DataFrame:
    """Each region's silences as ``start_silence_alerts`` knows them; one that still lasts has no end."""
    spells = spark.read.schema(f"{SPELLS_SCHEMA}, turn int").option("basePath", table_path).parquet(table_path)
    latest = spells.agg(F.max("written_by")).first()[0]
    return traffic.silences(spells.filter(F.col("written_by") == F.lit(latest)), silence_minutes)
