"""Declarative validation rules for decoded events.

A rule is a name and a Boolean column that is never null: a null check result
counts as a failure, so every event is either valid or quarantined and none is
silently lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types accepted by validation, compared exactly (case and spaces count).
VALID_EVENT_TYPES = ["call", "sms", "data_session", "balance_recharge"]

# Measures must stay below this bound: it rejects NaN, infinities and values
# too large for the exact decimal sums of the window metrics.
MEASURE_UPPER_BOUND = 1e14


@dataclass(frozen=True)
class Rule:
    """A named check; ``passes`` is true or false for every row."""

    name: str
    passes: Column


def required(column: str) -> Rule:
    """The text is present and not empty (no trimming or format check)."""
    c = F.col(column)
    return Rule(column, F.coalesce(c.isNotNull() & (c != F.lit("")), F.lit(False)))


def one_of(column: str, values: list[str]) -> Rule:
    """The text equals one of ``values`` exactly; null fails."""
    return Rule(column, F.coalesce(F.col(column).isin(values), F.lit(False)))


def bounded_non_negative(column: str, upper: float = MEASURE_UPPER_BOUND) -> Rule:
    """The number is absent, or at least 0 and below ``upper``; NaN fails."""
    c = F.col(column)
    return Rule(column, F.coalesce(c.isNull() | ((c >= F.lit(0)) & (c < F.lit(upper))), F.lit(False)))


def present(column: str) -> Rule:
    """The value is not null (for the event time: it was readable)."""
    return Rule(column, F.col(column).isNotNull())


def default_rules() -> list[Rule]:
    """The six event rules, in the order their names are reported."""
    return [
        required("msisdn"),
        one_of("event_type", VALID_EVENT_TYPES),
        bounded_non_negative("duration_seconds"),
        bounded_non_negative("data_mb"),
        bounded_non_negative("amount"),
        present("timestamp"),
    ]


def all_pass(rules: list[Rule]) -> Column:
    """True when every rule passes."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes
    return cond


def failed_rule_names(rules: list[Rule]) -> Column:
    """Names of the failed rules joined by ',' in rule order; null when all pass."""
    joined = F.concat_ws(",", *[F.when(~rule.passes, F.lit(rule.name)) for rule in rules])
    return F.nullif(joined, F.lit(""))
