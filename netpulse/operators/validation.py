"""Validation of decoded events: rule results, valid events and quarantine records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.codec import EVENT_COLUMNS, event_json
from netpulse.functions.rules import Rule, all_pass, default_rules, failed_rule_names

ENVELOPE_COLUMNS = ["msg_partition", "msg_offset", "broker_ts"]
INVALID_REASON = "invalid_data"


def rule_results(events: DataFrame, rules: list[Rule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One ``<rule>_ok`` flag per rule and the comma-joined names of failed rules."""
    rules = rules or default_rules()
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    flags = [rule.passes.alias(f"{rule.name}_ok") for rule in rules]
    return events.select(*keep, *flags, failed_rule_names(rules).alias("failed_rules"))


def with_failed_rules(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The events with a ``failed_rules`` column (null for a valid event)."""
    return events.withColumn("failed_rules", failed_rule_names(rules or default_rules()))


def valid_events(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Events that pass every rule; nothing is de-duplicated."""
    return events.filter(all_pass(rules or default_rules()))


def invalid_events(events: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Events that fail at least one rule, with the names of the failed rules.

    Rules never yield null, so valid and invalid events partition the input.
    """
    rules = rules or default_rules()
    return events.filter(~all_pass(rules)).withColumn("failed_rules", failed_rule_names(rules))


def anomaly_records(invalid: DataFrame, raw_col: str | None = "msg_value") -> DataFrame:
    """Quarantine records: parsed payload as JSON, reason, raw text and failed rules.

    ``event_data`` holds the non-null decoded fields ('{}' when all are null);
    ``raw_payload`` is the message exactly as read.
    """
    raw = F.col(raw_col) if raw_col else F.lit(None).cast("string")
    return invalid.select(
        event_json().alias("event_data"),
        F.lit(INVALID_REASON).alias("reason"),
        raw.alias("raw_payload"),
        F.col("failed_rules"),
    )


def event_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the envelope and the ten event fields."""
    keep = ENVELOPE_COLUMNS if keep is None else keep
    return df.select(*keep, *EVENT_COLUMNS)
