"""Wire format of usage events: JSON decoding, event time and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

# The ten fields of an event message, in schema order, with their decoded types.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("event_id", StringType()),
    ("msisdn", StringType()),
    ("event_type", StringType()),
    ("event_subtype", StringType()),
    ("duration_seconds", IntegerType()),
    ("data_mb", DoubleType()),
    ("amount", DoubleType()),
    ("region", StringType()),
    ("cell_tower_id", IntegerType()),
    ("timestamp", StringType()),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]

# Schema applied on read. The event time stays text here and is converted by
# ``event_time`` so that an unreadable time becomes null instead of an error.
WIRE_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in EVENT_FIELDS])

# Accepted event-time text: ISO-8601 date and time with 'T' or a space between
# them, seconds, 0-6 fraction digits, and 'Z', a +hh:mm/-hh:mm offset or no zone.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# JSON writing options: instants as UTC text with microseconds, null fields left out.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def event_time(text: Column) -> Column:
    """Event-time instant of an ISO-8601 text, null when unreadable.

    Text without a zone is read as UTC (a 'Z' is appended before the cast, so
    the session zone never matters). Impossible dates such as 2026-02-30 give
    null through ``try_cast``; no input makes the job fail.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def decode_events(messages: DataFrame, value_col: str = "msg_value", keep: list[str] | None = None,
                  time_text_as: str | None = None) -> DataFrame:
    """Decode JSON message text into the ten typed event fields.

    Missing, JSON-null and mistyped fields become null while the other fields
    of the message stay intact; text that is not a JSON object, and a null
    message, give a row of nulls, so no message is ever dropped. Fields that are
    not in the schema are ignored. ``keep`` lists input columns to carry along,
    and ``time_text_as`` optionally keeps the raw event-time text.

    The parsed struct is produced by a generator (``inline`` of a one-element
    array). Filters on the decoded fields cannot be pushed below a generator,
    so each message is parsed exactly once; pushed through a plain projection,
    every reference to a field in a filter would parse the text again. Carried
    columns stay outside the generator, so unused ones are pruned from the scan.
    """
    keep = list(keep or [])
    # Read as the first of two elements, the second of which names the text's hash: anything but one object
    # breaks the list, changes its length or closes it before that element.
    text = F.col(value_col)
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), _without_odd_infinities(text), F.lit(', {"event_id": "'), mark, F.lit('"}]')), ArrayType(WIRE_SCHEMA),
                         {"allowSingleQuotes": "false"})
    parsed = messages.select(*keep, F.inline(F.array(F.struct(listed.alias("_events"), mark.alias("_mark")))))
    event = F.when((F.size("_events") == 2) & (F.col("_events")[1]["event_id"] == F.col("_mark")), F.col("_events")[0])
    fields = [event[name].alias(name) for name in EVENT_COLUMNS if name != "timestamp"]
    time_text = event["timestamp"]
    extra = [time_text.alias(time_text_as)] if time_text_as else []
    return parsed.select(*keep, *fields, event_time(time_text).alias("timestamp"), *extra)


def _without_odd_infinities(text: Column) -> Column:
    """JSON text in which a quoted number such as "+INF" is null; only NaN, Infinity and -Infinity may be quoted."""
    odd = F.regexp_replace(text, r'("(?:data_mb|amount)"\s*:\s*)"(?:[+-]?INF|\+Infinity)"', "$1null")
    return F.when(text.contains('INF"') | text.contains('"+Infinity"'), odd).otherwise(text)


def event_struct(df: DataFrame | None = None) -> Column:
    """The ten event fields as one struct, in schema order."""
    return F.struct(*[F.col(name) for name in EVENT_COLUMNS])


def event_json(event: Column | None = None) -> Column:
    """JSON object text of an event, holding only its non-null fields.

    The timestamp is written as UTC text with microseconds; NaN and infinities
    are written by name, so decoding the text gives back the same values.
    """
    return F.to_json(event if event is not None else event_struct(), JSON_WRITE_OPTIONS)
