"""Subscriber, tower and event-mix analytics over valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.metrics import exact, exact_sum, parse_duration, window_start
from netpulse.operators.quality import event_date


def subscriber_daily_usage(valid: DataFrame) -> DataFrame:
    """Per subscriber and day: calls and seconds, messages, sessions and volume, top-ups and amount.

    A plain grouped aggregation: partial aggregation combines a very active
    subscriber's rows inside each task before the shuffle.
    """
    t = F.col("event_type")

    def count_of(kind: str):
        return F.count(F.when(t == kind, F.lit(1)))

    return (valid.groupBy(F.col("msisdn"), event_date().alias("event_date"))
            .agg(count_of("call").alias("calls"),
                 F.coalesce(F.sum(F.when(t == "call", F.col("duration_seconds").cast("long"))), F.lit(0)).alias("call_seconds"),
                 count_of("sms").alias("sms"),
                 count_of("data_session").alias("data_sessions"),
                 F.coalesce(exact_sum(F.when(t == "data_session", F.col("data_mb"))), F.lit(0.0)).alias("data_mb"),
                 count_of("balance_recharge").alias("recharges"),
                 F.coalesce(exact_sum(F.when(t == "balance_recharge", F.col("amount"))), F.lit(0.0)).alias("recharge_amount")))


def top_subscribers_by_data(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` subscribers with the largest total data volume.

    Ordering and limiting compiles to a per-partition top-n followed by one
    merge of at most ``n`` rows per partition, never a global sort.
    """
    totals = (valid.filter((F.col("event_type") == "data_session") & F.col("msisdn").isNotNull())
              .groupBy("msisdn")
              .agg(exact_sum(F.col("data_mb")).alias("total_data_mb"), F.count(F.lit(1)).alias("sessions"))
              .filter(F.col("total_data_mb").isNotNull()))
    top = totals.orderBy(F.col("total_data_mb").desc(), F.col("msisdn").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_data_mb").desc(), F.col("msisdn").asc()))
    return top.select(rank.cast("int").alias("subscriber_rank"), "msisdn", "total_data_mb", "sessions")


def event_mix_daily(valid: DataFrame) -> DataFrame:
    """Share of each event type among a day's valid events."""
    per_type = valid.groupBy(event_date().alias("event_date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    return per_type.withColumn("share", F.col("events") / day_total)


def busiest_towers_daily(valid: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cell towers with most valid events per day, ties to the lower tower id.

    Counts are aggregated first, so the ranking window sees one row per day
    and tower (bounded by the number of towers), not the events themselves.
    """
    counts = (valid.filter(F.col("cell_tower_id").isNotNull())
              .groupBy(event_date().alias("event_date"), F.col("cell_tower_id"))
              .agg(F.count(F.lit(1)).alias("events")))
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("cell_tower_id")))
    return (counts.withColumn("tower_rank", rank.cast("int")).filter(F.col("tower_rank") <= n)
            .select("event_date", "tower_rank", "cell_tower_id", "events"))


def call_duration_percentiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per day and region.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, with a
    rank error of at most calls / ``accuracy``; the group and call counts are exact.
    """
    calls = valid.filter((F.col("event_type") == "call") & F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (calls.groupBy(event_date().alias("event_date"), F.col("region"))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("event_date", "region", "calls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def distinct_subscribers_daily(valid: DataFrame) -> DataFrame:
    """Exact distinct subscribers (msisdn text) per day and region."""
    return (valid.groupBy(event_date().alias("event_date"), F.col("region"))
            .agg(F.countDistinct("msisdn").alias("subscribers")))


def distinct_subscribers_daily_approx(valid: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct subscribers per day and region.

    A sketch per group replaces the exact distinct's shuffle of every
    (day, region, subscriber) key. With 2**14 buckets the standard error is
    under 1%, and small groups are counted exactly.
    """
    return (valid.groupBy(event_date().alias("event_date"), F.col("region"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("msisdn", log_buckets)).alias("subscribers")))


def tower_hourly_load(valid: DataFrame) -> DataFrame:
    """Per cell tower and UTC hour: events, calls and their seconds, data sessions and volume.

    Events without a tower id are left out. A grouped aggregation with a
    map-side partial step; the volume is an exact sum (0 when nothing to sum).
    """
    t = F.col("event_type")
    return (valid.filter(F.col("cell_tower_id").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), F.col("cell_tower_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(t == "call", F.lit(1))).alias("calls"),
                 F.coalesce(F.sum(F.when(t == "call", F.col("duration_seconds").cast("long"))), F.lit(0)).alias("call_seconds"),
                 F.count(F.when(t == "data_session", F.lit(1))).alias("data_sessions"),
                 F.coalesce(exact_sum(F.when(t == "data_session", F.col("data_mb"))), F.lit(0.0)).alias("data_mb")))


def subscriber_sessions(valid: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of activity per subscriber: events closer than ``gap`` belong together.

    Same sessions as ``session_window(timestamp, gap)``: a session starts at
    its first event and ends ``gap`` after its last one. Built in three
    steps so a very active subscriber is never one task's whole input:

    1. Events are pre-aggregated per subscriber and gap-sized time bucket
       (map-side partial aggregation). Two events in one bucket are less than
       ``gap`` apart, so they always share a session and the summary is exact.
    2. Bucket summaries are ordered per subscriber; a bucket opens a new
       session when its first event is at least ``gap`` after the previous
       bucket's last event. A subscriber has at most one summary per bucket of
       the time span, however many events it sends.
    3. Summaries are merged per session.
    """
    gap_seconds = parse_duration(gap)
    gap_micros = gap_seconds * 1_000_000
    t = F.col("event_type")
    buckets = (valid.filter(F.col("msisdn").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("msisdn", window_start(F.col("timestamp"), gap_seconds).alias("bucket"))
               .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                    F.count(F.lit(1)).alias("events"),
                    F.count(F.when(t == "call", F.lit(1))).alias("calls"),
                    F.sum(F.when(t == "call", F.col("duration_seconds").cast("long"))).alias("call_seconds"),
                    F.count(F.when(t == "data_session", F.lit(1))).alias("data_sessions"),
                    F.sum(exact(F.when(t == "data_session", F.col("data_mb")))).alias("data_mb")))
    order = Window.partitionBy("msisdn").orderBy("bucket")
    previous_last = F.lag("last_ts").over(order)
    opens = F.when(previous_last.isNull()
                   | (F.unix_micros("first_ts") >= F.unix_micros(previous_last) + F.lit(gap_micros)), 1).otherwise(0)
    numbered = (buckets.withColumn("_opens", opens)
                .withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("msisdn", "_session")
            .agg(F.min("first_ts").alias("session_start"),
                 F.timestamp_micros(F.unix_micros(F.max("last_ts")) + F.lit(gap_micros)).alias("session_end"),
                 F.sum("events").alias("events"), F.sum("calls").alias("calls"),
                 F.coalesce(F.sum("call_seconds"), F.lit(0)).alias("call_seconds"),
                 F.sum("data_sessions").alias("data_sessions"),
                 F.coalesce(F.sum("data_mb").cast("double"), F.lit(0.0)).alias("data_mb"))
            .drop("_session"))
