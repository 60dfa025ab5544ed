"""Queries over the raw message table: decoding, validation, window metrics, analytics.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Alongside, ``*_SQL`` constants state the same results in DuckDB SQL
over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from netpulse.functions.codec import EVENT_COLUMNS, decode_events
from netpulse.operators import quality, subscribers, usage, validation, windows
from netpulse.operators.daily import daily_stats_from_counts
from netpulse.session import configure
from netpulse.sources.tables import read_messages

CHURN_FROM = dt.date(2026, 3, 25)
ENVELOPE = ["msg_partition", "msg_offset", "broker_ts"]
EVENT_TABLE_COLUMNS = [*ENVELOPE, *EVENT_COLUMNS]


def decoded(spark: SparkSession, base_dir: str, keep_raw: bool = False) -> DataFrame:
    """Every message decoded, with its envelope (and raw text when asked)."""
    configure(spark)
    keep = ENVELOPE + (["msg_value"] if keep_raw else [])
    return decode_events(read_messages(spark, base_dir), keep=keep)


def valid(spark: SparkSession, base_dir: str, keep_raw: bool = False) -> DataFrame:
    return validation.valid_events(decoded(spark, base_dir, keep_raw))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message decoded into the ten typed event fields."""
    return decoded(spark, base_dir).select(*EVENT_TABLE_COLUMNS)


def parse_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's event-time text and the instant read from it."""
    configure(spark)
    df = decode_events(read_messages(spark, base_dir), keep=["msg_partition", "msg_offset"],
                       time_text_as="timestamp_text")
    return df.select("msg_partition", "msg_offset", "timestamp_text", "timestamp")


def rule_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six rule flags and failed rule names of every message."""
    return validation.rule_results(decoded(spark, base_dir))


def valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events that pass every rule."""
    return valid(spark, base_dir).select(*EVENT_TABLE_COLUMNS)


def invalid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events that fail a rule, with the failed rule names."""
    return validation.invalid_events(decoded(spark, base_dir)).select(*EVENT_TABLE_COLUMNS, "failed_rules")


def anomaly_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine records of the invalid messages."""
    return validation.anomaly_records(validation.invalid_events(decoded(spark, base_dir, keep_raw=True)))


def validation_summary_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, valid and invalid events per event date and region."""
    return quality.validation_summary(decoded(spark, base_dir))


def anomaly_counts_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule failures per event date and rule."""
    return quality.failures_by_rule(validation.invalid_events(decoded(spark, base_dir)))


def repeated_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids carried by more than one valid event."""
    return quality.repeated_event_ids(valid(spark, base_dir, keep_raw=True))


def dedup_valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events, the first arrival kept per event id."""
    return quality.first_arrivals(valid(spark, base_dir), EVENT_TABLE_COLUMNS)


def late_arrivals_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events later than the one-minute watermark delay, per event date."""
    return quality.late_arrivals(valid(spark, base_dir))


def usage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, data volume and amount per 5-minute window, type and subtype."""
    return windows.usage_by_type(valid(spark, base_dir))


def event_type_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-minute usage by type as long-format metric rows."""
    return windows.event_type_metrics(valid(spark, base_dir))


def region_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per 10-minute window and region."""
    return windows.region_window_counts(valid(spark, base_dir)).select(
        "window_start", "window_end", "region", "event_count")


def region_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-minute region counts as long-format metric rows."""
    return windows.region_metrics(valid(spark, base_dir))


def window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All window metrics of both families, as stored in the metrics table."""
    return windows.window_metrics(valid(spark, base_dir))


def messages_to_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events per day, in total and per region, as daily statistics rows."""
    v = valid(spark, base_dir).select(quality.event_date().alias("day"), "region")
    return daily_stats_from_counts(v, "day", "region", None)


def top_subscribers_by_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten subscribers with the largest total data volume."""
    return usage.top_subscribers_by_data(valid(spark, base_dir))


def subscriber_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily usage record per subscriber."""
    return usage.subscriber_daily_usage(valid(spark, base_dir))


def event_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each event type among a day's valid events."""
    return usage.event_mix_daily(valid(spark, base_dir))


def busiest_towers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five busiest cell towers per day."""
    return usage.busiest_towers_daily(valid(spark, base_dir))


def call_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate call-duration percentiles per day and region."""
    return usage.call_duration_percentiles(valid(spark, base_dir))


def distinct_subscribers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct subscribers per day and region."""
    return usage.distinct_subscribers_daily(valid(spark, base_dir))


def subscriber_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of activity per subscriber (30-minute inactivity gap)."""
    return usage.subscriber_sessions(valid(spark, base_dir))


def tower_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly load per cell tower from valid events."""
    return usage.tower_hourly_load(valid(spark, base_dir))


def region_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region spellings of valid events grouped by canonical name, with their event counts."""
    return quality.region_spelling_variants(valid(spark, base_dir))


def distinct_subscribers_daily_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers per day and region."""
    return usage.distinct_subscribers_daily_approx(valid(spark, base_dir))


def message_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that messages carry and their value types, to spot misspelt, new or mistyped ones."""
    configure(spark)
    return quality.field_profile(read_messages(spark, base_dir))


def subscriber_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many subscribers stay active in the weeks after their first activity."""
    return subscribers.weekly_retention(valid(spark, base_dir))


def region_moves_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often subscribers moved from each region to each other region per day."""
    return subscribers.region_moves(dedup_valid_events(spark, base_dir))


def cloned_sim_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers with calls running at the same time on different cell towers."""
    return subscribers.overlapping_calls(dedup_valid_events(spark, base_dir))


def active_subscribers_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active subscribers per region and overall."""
    return subscribers.active_rolling(valid(spark, base_dir))


def invalid_event_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invalid message with the same subscriber's last valid one before it."""
    return subscribers.invalid_context(validation.with_failed_rules(decoded(spark, base_dir)))


def subscriber_churn_risk(spark: SparkSession, base_dir: str, from_day: dt.date = CHURN_FROM) -> DataFrame:
    """How likely each recently active subscriber is to fall silent in the week from ``from_day``, and whether that came true."""
    return subscribers.churn_risk(valid(spark, base_dir), from_day)


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL over the tables registered as views, used by the tests.

_TEXT = ("CASE json_type(j, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{f}') WHEN 'NULL' THEN NULL "
         "ELSE CAST(json_extract(j, '$.{f}') AS VARCHAR) END")
_INT = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(CAST(json_extract(j, '$.{f}') AS VARCHAR) AS INTEGER) END")
_DOUBLE = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
           "THEN CAST(CAST(json_extract(j, '$.{f}') AS VARCHAR) AS DOUBLE) "
           "WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN CASE json_extract_string(j, '$.{f}') "
           "WHEN 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE) "
           "WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END END")
_KINDS = {"event_id": _TEXT, "msisdn": _TEXT, "event_type": _TEXT, "event_subtype": _TEXT,
          "duration_seconds": _INT, "data_mb": _DOUBLE, "amount": _DOUBLE, "region": _TEXT,
          "cell_tower_id": _INT, "timestamp": _TEXT}
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _decode_sql(table: str, value: str, keep: str) -> str:
    fields = ",\n    ".join(f"{_KINDS[name].format(f=name)} AS {'timestamp_text' if name == 'timestamp' else name}"
                           for name in EVENT_COLUMNS)
    return f"""
  SELECT {keep}, {fields}
  FROM (SELECT *, CASE WHEN (CASE WHEN json_valid({value}) THEN json_type({value}) END) = 'OBJECT'
                       THEN CAST({value} AS JSON) END AS j
        FROM {table}) s"""


def checked_sql(table: str, value: str, keep: str) -> str:
    """DuckDB CTEs decoding ``value`` of ``table`` and applying the six rules.

    Defines ``parsed``, ``decoded``, ``checked``, ``ruled`` (with
    ``failed_rules`` and ``event_date``) and ``valid``.
    """
    return f"""
WITH parsed AS ({_decode_sql(table, value, keep)}
), decoded AS (
  SELECT * EXCLUDE (timestamp_text), timestamp_text,
    CASE WHEN regexp_full_match(timestamp_text, '{_TIME_PATTERN}')
         THEN TRY_CAST(CASE WHEN regexp_matches(timestamp_text, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN timestamp_text
                            ELSE timestamp_text || 'Z' END AS TIMESTAMPTZ) END AS timestamp
  FROM parsed
), checked AS (
  SELECT *,
    COALESCE(msisdn IS NOT NULL AND msisdn <> '', false) AS msisdn_ok,
    COALESCE(event_type IN ('call', 'sms', 'data_session', 'balance_recharge'), false) AS event_type_ok,
    COALESCE(duration_seconds IS NULL OR (duration_seconds >= 0 AND duration_seconds < 1e14), false) AS duration_seconds_ok,
    COALESCE(data_mb IS NULL OR (data_mb >= 0 AND data_mb < 1e14), false) AS data_mb_ok,
    COALESCE(amount IS NULL OR (amount >= 0 AND amount < 1e14), false) AS amount_ok,
    timestamp IS NOT NULL AS timestamp_ok
  FROM decoded
), ruled AS (
  SELECT *, NULLIF(concat_ws(',',
      CASE WHEN NOT msisdn_ok THEN 'msisdn' END, CASE WHEN NOT event_type_ok THEN 'event_type' END,
      CASE WHEN NOT duration_seconds_ok THEN 'duration_seconds' END, CASE WHEN NOT data_mb_ok THEN 'data_mb' END,
      CASE WHEN NOT amount_ok THEN 'amount' END, CASE WHEN NOT timestamp_ok THEN 'timestamp' END), '') AS failed_rules,
    CAST(timezone('UTC', timestamp) AS DATE) AS event_date
  FROM checked
), valid AS (SELECT * FROM ruled WHERE failed_rules IS NULL)
"""


DECODED_SQL = checked_sql("usage_messages", "msg_value", "msg_partition, msg_offset, broker_ts, msg_value")

_EVENT_COLS_SQL = ("msg_partition, msg_offset, broker_ts, event_id, msisdn, event_type, event_subtype, "
                   "duration_seconds, data_mb, amount, region, cell_tower_id, timestamp")

DECODE_MESSAGES_SQL = DECODED_SQL + f"SELECT {_EVENT_COLS_SQL} FROM ruled"

PARSE_EVENT_TIME_SQL = DECODED_SQL + "SELECT msg_partition, msg_offset, timestamp_text, timestamp FROM ruled"

RULE_RESULTS_SQL = DECODED_SQL + """SELECT msg_partition, msg_offset, msisdn_ok, event_type_ok, duration_seconds_ok,
  data_mb_ok, amount_ok, timestamp_ok, failed_rules FROM ruled"""

VALID_EVENTS_SQL = DECODED_SQL + f"SELECT {_EVENT_COLS_SQL} FROM valid"

INVALID_EVENTS_SQL = DECODED_SQL + f"SELECT {_EVENT_COLS_SQL}, failed_rules FROM ruled WHERE failed_rules IS NOT NULL"

VALIDATION_SUMMARY_DAILY_SQL = DECODED_SQL + """SELECT event_date, region, count(*) AS messages,
  count(*) FILTER (WHERE failed_rules IS NULL) AS valid_events,
  count(*) FILTER (WHERE failed_rules IS NOT NULL) AS invalid_events
FROM ruled GROUP BY ALL"""

ANOMALY_COUNTS_BY_RULE_SQL = DECODED_SQL + """SELECT event_date, rule, count(*) AS failing
FROM (SELECT event_date, unnest(string_split(failed_rules, ',')) AS rule FROM ruled WHERE failed_rules IS NOT NULL)
GROUP BY ALL"""

REPEATED_EVENT_IDS_SQL = DECODED_SQL + """SELECT event_id, count(*) AS occurrences,
  count(DISTINCT msg_value) AS distinct_values, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM valid WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""

DEDUP_VALID_EVENTS_SQL = DECODED_SQL + f"""SELECT {_EVENT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, msg_partition, msg_offset) AS rn
  FROM valid WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT {_EVENT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset) AS rn
  FROM valid WHERE event_id IS NULL) WHERE rn = 1"""

LATE_ARRIVALS_BY_DAY_SQL = DECODED_SQL + """SELECT event_date, count(*) AS valid_events,
  count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(timestamp)) / 1e6 > 60) AS late_events,
  max((epoch_us(broker_ts) - epoch_us(timestamp)) / 1e6) AS max_lateness_seconds
FROM valid GROUP BY event_date"""

_W5 = "make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 300000000)"
_W10 = "make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 600000000)"

USAGE_BY_TYPE_SQL = DECODED_SQL + f"""SELECT {_W5} AS window_start, {_W5} + INTERVAL 5 MINUTE AS window_end,
  event_type, event_subtype, count(*) AS event_count,
  CAST(sum(CAST(data_mb AS DECIMAL(30, 12))) AS DOUBLE) AS total_data_mb,
  CAST(sum(CAST(amount AS DECIMAL(30, 12))) AS DOUBLE) AS total_amount
FROM valid GROUP BY ALL"""

EVENT_TYPE_METRICS_SQL = f"""WITH u AS ({USAGE_BY_TYPE_SQL})
SELECT window_start, window_end, 'event_type_agg' AS metric_type,
  CASE WHEN event_subtype IS NULL THEN event_type ELSE event_type || '_' || event_subtype END AS metric_key,
  CASE event_type WHEN 'data_session' THEN total_data_mb / 1024 WHEN 'balance_recharge' THEN total_amount
       ELSE CAST(event_count AS DOUBLE) END AS metric_value
FROM u"""

REGION_WINDOW_COUNTS_SQL = DECODED_SQL + f"""SELECT {_W10} AS window_start, {_W10} + INTERVAL 10 MINUTE AS window_end,
  region, count(*) AS event_count FROM valid GROUP BY ALL"""

REGION_METRICS_SQL = f"""WITH r AS ({REGION_WINDOW_COUNTS_SQL})
SELECT window_start, window_end, 'region_agg' AS metric_type, region AS metric_key,
  CAST(event_count AS DOUBLE) AS metric_value FROM r"""

WINDOW_METRICS_SQL = f"""SELECT * FROM ({EVENT_TYPE_METRICS_SQL}) UNION ALL SELECT * FROM ({REGION_METRICS_SQL})"""

MESSAGES_TO_DAILY_STATS_SQL = DECODED_SQL + """SELECT event_date AS stat_date, 'total_events_count' AS metric_type,
  'all_regions' AS metric_key, CAST(count(*) AS DOUBLE) AS metric_value FROM valid GROUP BY event_date
UNION ALL
SELECT event_date, 'region_total_events', region, CAST(count(*) AS DOUBLE) FROM valid GROUP BY event_date, region"""

TOP_SUBSCRIBERS_BY_DATA_SQL = DECODED_SQL + """SELECT CAST(row_number() OVER (ORDER BY total_data_mb DESC, msisdn) AS INTEGER)
  AS subscriber_rank, msisdn, total_data_mb, sessions FROM (
  SELECT msisdn, CAST(sum(CAST(data_mb AS DECIMAL(30, 12))) AS DOUBLE) AS total_data_mb, count(*) AS sessions
  FROM valid WHERE event_type = 'data_session' AND msisdn IS NOT NULL GROUP BY msisdn)
WHERE total_data_mb IS NOT NULL ORDER BY total_data_mb DESC, msisdn LIMIT 10"""

SUBSCRIBER_DAILY_USAGE_SQL = DECODED_SQL + """SELECT msisdn, event_date,
  count(*) FILTER (WHERE event_type = 'call') AS calls,
  COALESCE(sum(duration_seconds) FILTER (WHERE event_type = 'call'), 0)::BIGINT AS call_seconds,
  count(*) FILTER (WHERE event_type = 'sms') AS sms,
  count(*) FILTER (WHERE event_type = 'data_session') AS data_sessions,
  COALESCE(CAST(sum(CAST(data_mb AS DECIMAL(30, 12))) FILTER (WHERE event_type = 'data_session') AS DOUBLE), 0) AS data_mb,
  count(*) FILTER (WHERE event_type = 'balance_recharge') AS recharges,
  COALESCE(CAST(sum(CAST(amount AS DECIMAL(30, 12))) FILTER (WHERE event_type = 'balance_recharge') AS DOUBLE), 0)
    AS recharge_amount
FROM valid GROUP BY msisdn, event_date"""

EVENT_MIX_DAILY_SQL = DECODED_SQL + """SELECT event_date, event_type, count(*) AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM valid GROUP BY event_date, event_type"""

BUSIEST_TOWERS_DAILY_SQL = DECODED_SQL + """SELECT event_date, tower_rank, cell_tower_id, events FROM (
  SELECT event_date, cell_tower_id, count(*) AS events,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, cell_tower_id) AS INTEGER) AS tower_rank
  FROM valid WHERE cell_tower_id IS NOT NULL GROUP BY event_date, cell_tower_id) WHERE tower_rank <= 5"""

DISTINCT_SUBSCRIBERS_DAILY_SQL = DECODED_SQL + """SELECT event_date, region, count(DISTINCT msisdn) AS subscribers
FROM valid GROUP BY event_date, region"""

TOWER_HOURLY_LOAD_SQL = DECODED_SQL + """SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start, cell_tower_id,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'call') AS calls,
  COALESCE(sum(duration_seconds) FILTER (WHERE event_type = 'call'), 0)::BIGINT AS call_seconds,
  count(*) FILTER (WHERE event_type = 'data_session') AS data_sessions,
  COALESCE(CAST(sum(CAST(data_mb AS DECIMAL(30, 12))) FILTER (WHERE event_type = 'data_session') AS DOUBLE), 0) AS data_mb
FROM valid WHERE cell_tower_id IS NOT NULL GROUP BY 1, 2"""

SUBSCRIBER_SESSIONS_SQL = DECODED_SQL + """, flagged AS (
  SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL OR timestamp >= lag(timestamp) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS opens
  FROM valid WHERE msisdn IS NOT NULL WINDOW w AS (PARTITION BY msisdn ORDER BY timestamp)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY msisdn ORDER BY timestamp, opens DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT msisdn, min(timestamp) AS session_start, max(timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'call') AS calls,
  COALESCE(sum(duration_seconds) FILTER (WHERE event_type = 'call'), 0)::BIGINT AS call_seconds,
  count(*) FILTER (WHERE event_type = 'data_session') AS data_sessions,
  COALESCE(CAST(sum(CAST(data_mb AS DECIMAL(30, 12))) FILTER (WHERE event_type = 'data_session') AS DOUBLE), 0) AS data_mb
FROM numbered GROUP BY msisdn, session"""

MESSAGE_FIELD_PROFILE_SQL = f"""WITH objects AS (
  SELECT broker_ts, CASE WHEN (CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END) = 'OBJECT' THEN msg_value ELSE '{{}}' END AS j
  FROM usage_messages)
SELECT f.key AS field, CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  f.key IN ({", ".join(f"'{name}'" for name in EVENT_COLUMNS)}) AS known,
  count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM objects, json_each(objects.j) f GROUP BY ALL"""

SUBSCRIBER_WEEKLY_RETENTION_SQL = DECODED_SQL + """, active AS (
  SELECT DISTINCT msisdn, CAST(date_trunc('week', event_date) AS DATE) AS week FROM valid
), cohorts AS (SELECT msisdn, min(week) AS cohort_week FROM active GROUP BY msisdn),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
weeks AS (SELECT cohort_week, cohort_size, CAST(unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) // 7 AS INTEGER) AS weeks_later
          FROM sizes),
seen AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n FROM active JOIN cohorts USING (msisdn) GROUP BY ALL)
SELECT cohort_week, weeks_later, cohort_size, COALESCE(n, 0) AS active_subscribers, COALESCE(n, 0) / cohort_size AS retention
FROM weeks LEFT JOIN seen USING (cohort_week, weeks_later)"""

CLONED_SIM_SUSPECTS_SQL = f"""WITH calls AS (
  SELECT msisdn, msg_partition, msg_offset, cell_tower_id AS tower, epoch_us(timestamp) AS s,
    epoch_us(timestamp) + duration_seconds::BIGINT * 1000000 AS e
  FROM ({DEDUP_VALID_EVENTS_SQL}) WHERE event_type = 'call' AND duration_seconds > 0 AND cell_tower_id IS NOT NULL
), meets AS (
  SELECT a.*, greatest(a.s, b.s) AS since FROM calls a JOIN calls b ON a.msisdn = b.msisdn AND a.tower <> b.tower AND a.s < b.e AND b.s < a.e)
SELECT msisdn, count(DISTINCT (msg_partition, msg_offset)) AS conflicting_calls, count(DISTINCT tower) AS towers,
  make_timestamp(min(since)) AS first_conflict
FROM meets GROUP BY msisdn"""
