"""Daily summaries that merge: distinct subscribers and call durations over any days without reading the events again.

Neither distinct counts nor percentiles of single days add up. Each day therefore keeps
a small sketch of both per region, and a report over any set of days merges the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_BUCKETS = 14  # log2 of a HyperLogLog sketch's buckets: a standard error under 1%
RANK_SIZE = 800  # size of a KLL sketch: percentile ranks within 0.5%
SUMMARY_SCHEMA = "region string, events long, subscribers binary, calls long, durations binary, event_date date"


def daily_summaries(valid: DataFrame) -> DataFrame:
    """Per day and region of valid events: their number, that of calls with a duration, and the two sketches."""
    duration = F.when(F.col("event_type") == "call", F.col("duration_seconds").cast("long"))
    return (valid.groupBy("region", F.to_date("timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("msisdn", DISTINCT_BUCKETS).alias("subscribers"),
                 F.count(duration).alias("calls"), F.kll_sketch_agg_bigint(duration, RANK_SIZE).alias("durations"))
            .select("region", "events", "subscribers", "calls", "durations", "event_date"))


def merge_summaries(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """One row per group ``by`` of daily summaries: events, distinct subscribers, calls and percentiles of their durations.

    Filter the days first. Percentiles are null where a group has no call.
    """
    merged = summaries.groupBy(*by).agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("subscribers")).alias("subscribers"),
        F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("durations").alias("_durations"))
    percentiles = [F.when(F.col("calls") > 0, F.kll_sketch_get_quantile_bigint("_durations", F.lit(rank))).alias(name)
                   for name, rank in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("*", *percentiles).drop("_durations")
