"""Data-quality measures over decoded messages: validation counts, lateness, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.codec import EVENT_COLUMNS
from netpulse.functions.rules import Rule, all_pass, default_rules
from netpulse.functions.text import canonical_name


def event_date(column: str = "timestamp"):
    """UTC date of the event time (the session zone is UTC)."""
    return F.to_date(F.col(column))


def validation_summary(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Messages, valid and invalid events per event date and region."""
    ok = all_pass(rules or default_rules())
    return (events.groupBy(event_date().alias("event_date"), F.col("region"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(ok, F.lit(1))).alias("valid_events"),
                 F.count(F.when(~ok, F.lit(1))).alias("invalid_events")))


def failures_by_rule(invalid: DataFrame) -> DataFrame:
    """Failures of each rule per event date; a row failing two rules counts under both."""
    return (invalid.select(event_date().alias("event_date"),
                           F.explode(F.split(F.col("failed_rules"), ",")).alias("rule"))
            .groupBy("event_date", "rule").agg(F.count(F.lit(1)).alias("failing")))


def lateness_seconds(arrival: str = "broker_ts", event: str = "timestamp"):
    """Arrival minus event time in seconds, with microsecond precision (may be negative)."""
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(1_000_000.0)


def late_arrivals(valid: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Per event date: valid events, those later than the watermark delay, and the largest lateness."""
    late = lateness_seconds()
    return (valid.groupBy(event_date().alias("event_date"))
            .agg(F.count(F.lit(1)).alias("valid_events"),
                 F.count(F.when(late > F.lit(delay_seconds), F.lit(1))).alias("late_events"),
                 F.max(late).alias("max_lateness_seconds")))


def repeated_event_ids(valid: DataFrame, raw_col: str = "msg_value") -> DataFrame:
    """Event ids carried by two or more valid rows.

    ``distinct_values`` of 1 means one message delivered again; more means
    different events share the id. Distinct texts are counted by their
    SHA-256 digests, so the shuffle carries 32 bytes per row instead of
    message texts that can be many kilobytes long. Aggregated per id with
    partial aggregation, so a hot id is combined map-side before the shuffle.
    """
    return (valid.filter(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct(F.sha2(F.col(raw_col), 256)).alias("distinct_values"),
                 F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"))
            .filter(F.col("occurrences") >= 2))


def first_arrivals(valid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event id: the earliest arrival, then lowest partition, then offset.

    ``min`` over a struct led by the ordering keys picks the whole first row
    in one aggregation with a map-side partial step, so an id holding a large
    share of rows never lands in one task as a whole group. Rows without an id
    are keyed by their message position instead, so all of them are kept and
    exact repeats (same partition and offset) once, in the same single pass.
    """
    columns = columns or ["msg_partition", "msg_offset", "broker_ts", *EVENT_COLUMNS]
    order = ["broker_ts", "msg_partition", "msg_offset"]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    key = F.when(F.col("event_id").isNotNull(), F.struct(F.lit(True).alias("has_id"), F.col("event_id"),
                                                         F.lit(None).cast("int").alias("p"),
                                                         F.lit(None).cast("long").alias("o"))) \
        .otherwise(F.struct(F.lit(False).alias("has_id"), F.lit(None).cast("string").alias("event_id"),
                            F.col("msg_partition").alias("p"), F.col("msg_offset").alias("o")))
    # Without an id and a position nothing shows that two rows are one event: each gets a key of its own.
    apart = F.when(F.coalesce(F.col("event_id"), F.col("msg_offset").cast("string")).isNull(), F.expr("uuid()"))
    return (valid.withColumn("_apart", apart).groupBy(key.alias("_key"), "_apart").agg(F.min(packed).alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in columns]))


def region_spelling_variants(valid: DataFrame) -> DataFrame:
    """Region texts grouped by their canonical spelling, with event counts.

    Regions are kept as exact text everywhere else, so 'Riverton',
    ' Riverton' and 'riverton' are separate groups in the metrics; this
    report shows which spellings belong together and how many events each
    carries. Events are counted per exact text first, so the Python
    normalisation runs only on the distinct texts, never per event.
    """
    per_text = valid.filter(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("events"))
    named = per_text.withColumn("canonical_region", canonical_name(F.col("region")))
    group = Window.partitionBy("canonical_region")
    return named.select(
        "canonical_region", "region", "events",
        F.count(F.lit(1)).over(group).alias("variants"),
        (F.col("events") / F.sum("events").over(group)).alias("share"),
    )


def field_profile(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """The top-level fields that messages carry, with the JSON type of their values.

    Only texts that are one JSON object count, as in decoding. ``known`` tells whether the name
    is one of the event fields, compared exactly. Each message counts once per name and type.
    """
    # Read as the first of two elements, as in ``decode_events``.
    listed = F.from_json(F.concat(F.lit("["), F.col(value_col), F.lit(", null]")), "array<map<string, variant>>", {"allowSingleQuotes": "false"})
    fields = (messages.select("broker_ts", F.inline(F.array(F.struct(listed.alias("listed"))))).filter(F.size("listed") == 2)
              .select("broker_ts", F.explode(F.array_distinct(F.transform(F.map_entries(F.col("listed")[0]), lambda f: F.struct(
                  f["key"].alias("field"), F.regexp_extract(F.schema_of_variant(f["value"]), "^[A-Z]+", 0).alias("kind"))))).alias("f"))
              .select("broker_ts", "f.*"))
    kind = F.col("kind")
    json_type = F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).otherwise("number")
    return (fields.groupBy("field", json_type.alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
            .select("field", "json_type", F.col("field").isin(EVENT_COLUMNS).alias("known"), "messages", "first_seen", "last_seen"))
