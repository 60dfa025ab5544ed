"""Hourly traffic per region from the stored window metrics: outages, surges and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.text import canonical_name
from netpulse.operators.daily import day_bounds, of_type
from netpulse.operators.windows import REGION_METRIC

HISTORY_DAYS = 7
DEVIATIONS = 3
FORECAST_DAYS = 7


def hourly_events(metrics: DataFrame) -> DataFrame:
    """Events per region, in one spelling, and UTC hour; rows without a region are left out, null and NaN values skipped.

    Values are summed per exact text first, so names are normalised once per text and hour.
    """
    value = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    return (of_type(metrics, REGION_METRIC).groupBy("metric_key", F.date_trunc("hour", "window_start").alias("hour_start"))
            .agg(F.sum(value).alias("events"))
            .withColumn("region", canonical_name(F.col("metric_key"))).filter(F.col("region") != "")
            .groupBy("region", "hour_start").agg(F.coalesce(F.sum("events"), F.lit(0.0)).alias("events")))


def _every_hour(regions: DataFrame, first, last) -> DataFrame:
    """``regions`` with a row for each hour from ``first`` to ``last`` (seconds since 1970), none where these are null."""
    return regions.withColumn("hour_start", F.explode(F.sequence(F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last)),
                                                                 F.expr("interval 1 hour"))))


def traffic_anomalies(metrics: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Hours in which a region's events lie over ``deviations`` standard deviations from the same hour of the week before.

    An hour without rows has 0 events, so outages show. Only hours with all seven days before
    them in the table's time span are judged.
    """
    hourly = hourly_events(metrics)
    first, last = hourly.agg(F.min("hour_start").cast("long"), F.max("hour_start").cast("long")).first()
    whole = (_every_hour(hourly.select("region").distinct(), first, last).join(hourly, ["region", "hour_start"], "left")
             .withColumn("events", F.coalesce("events", F.lit(0.0))))
    week = (Window.partitionBy("region", F.hour("hour_start")).orderBy("hour_start").rowsBetween(-HISTORY_DAYS, -1))
    judged = whole.select("region", "hour_start", "events", F.avg("events").over(week).alias("expected"),
                          F.stddev_pop("events").over(week).alias("deviation"), F.count("events").over(week).alias("days"))
    return (judged.filter((F.col("days") == HISTORY_DAYS) & (F.abs(F.col("events") - F.col("expected")) > deviations * F.col("deviation")))
            .drop("days").withColumn("alert", F.when(F.col("events") > F.col("expected"), "surge").otherwise("drop")))


def traffic_forecast(metrics: DataFrame, from_day: dt.date) -> DataFrame:
    """Each region's expected events for every hour of the week from ``from_day``, beside what the table has for them.

    Learns from earlier hours alone. The forecast is the mean of the same hour of all
    earlier days, drawn towards the region's overall mean by as much as the difference
    between hours can be chance, so a region without a daily rhythm gets its mean.
    """
    start, _ = day_bounds(from_day)
    end = start + dt.timedelta(days=FORECAST_DAYS)
    earlier = hourly_events(metrics.filter(F.col("window_start") < F.lit(start)))
    first = earlier.agg(F.min("hour_start").cast("long")).first()[0]
    history = (_every_hour(earlier.select("region").distinct(), first, int(start.timestamp()) - 3600)
               .join(earlier, ["region", "hour_start"], "left").withColumn("events", F.coalesce("events", F.lit(0.0))))
    # One row per region and hour of the day from here on.
    hours = history.groupBy("region", F.hour("hour_start").alias("hour")).agg(
        F.avg("events").alias("usual"), F.coalesce(F.var_samp("events") / F.count("events"), F.lit(0.0)).alias("chance"))
    region = Window.partitionBy("region")
    spread = F.var_pop("usual").over(region)
    trust = F.when(spread > 0, F.greatest(F.lit(0.0), 1 - F.avg("chance").over(region) / spread)).otherwise(F.lit(0.0))
    mean = F.avg("usual").over(region)
    rhythm = hours.select("region", "hour", F.greatest(F.lit(0.0), mean + trust * (F.col("usual") - mean)).alias("forecast_events"),
                          mean.alias("mean"))
    ahead = _every_hour(earlier.select("region").distinct(), int(start.timestamp()), int(end.timestamp()) - 3600).withColumn("hour", F.hour("hour_start"))
    actual = hourly_events(metrics.filter((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))))
    return (ahead.join(rhythm, ["region", "hour"], "left").join(actual, ["region", "hour_start"], "left")
            .select("region", "hour_start", F.coalesce("forecast_events", F.max("mean").over(region), F.lit(0.0)).alias("forecast_events"),
                    F.coalesce("events", F.lit(0.0)).alias("actual_events")))


def merged_spells(spells: DataFrame, silence_minutes: int) -> DataFrame:
    """Spells of activity per region, joined where no more than ``silence_minutes`` lie between them."""
    earlier = Window.partitionBy("region").orderBy("first", "last")
    reach = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("first") <= reach + F.make_dt_interval(mins=F.lit(silence_minutes)), 0).otherwise(1)
    return (spells.withColumn("fresh", fresh).withColumn("spell", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("region", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell"))


def activity_spells(events: DataFrame, silence_minutes: int) -> DataFrame:
    """When each region, in one spelling, sends events: region, first and last event of each spell without a silence.

    A null region stands for all events, those without a region included. Tasks reduce events to
    the first and last one of short time slots, so a busy region is a few rows after the shuffle.
    """
    slot = F.floor(F.col("timestamp").cast("double") / (60 * silence_minutes))
    slots = events.groupBy("region", slot.alias("slot")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    named = slots.withColumn("name", canonical_name(F.col("region")))
    both = named.select("first", "last", F.explode(F.array(F.lit(None), F.when(F.col("name") != "", F.col("name")))).alias("region")).distinct()
    return merged_spells(both, silence_minutes)


def silences(spells: DataFrame, silence_minutes: int) -> DataFrame:
    """Times between a region's spells, and after its last one if other events came over ``silence_minutes`` later."""
    present = F.max("last").over(Window.partitionBy(F.lit(0)))  # over a few rows per region
    following = F.lead("first").over(Window.partitionBy("region").orderBy("first"))
    lasting = F.col("present") > F.col("last") + F.make_dt_interval(mins=F.lit(silence_minutes))
    return (spells.select("region", "last", present.alias("present"), following.alias("silent_to"))
            .filter(F.col("region").isNotNull() & (F.col("silent_to").isNotNull() | lasting))
            .select("region", F.col("last").alias("silent_from"), "silent_to"))
