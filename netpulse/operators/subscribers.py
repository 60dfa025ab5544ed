"""Subscriber behaviour over time: retention, moves between regions and overlapping calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.metrics import parse_duration, window_start
from netpulse.functions.text import canonical_name
from netpulse.session import work_dir

ARRIVAL = ["broker_ts", "msg_partition", "msg_offset"]


def weekly_retention(valid: DataFrame) -> DataFrame:
    """Per cohort, the subscribers first active in one week, how many are active in each week since.

    Weeks are named by their Monday (UTC) and run to the last one with any event, also
    where nobody of a cohort was active. Events are reduced to one row per subscriber and
    week before they are ordered; what is left after counting is one row per cohort.
    """
    active = valid.select("msisdn", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("msisdn"))
    counts = active.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    cohorts = (counts.groupBy("cohort_week")
               .agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("active"), F.max("week").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0)))))
    weeks = F.sequence(F.lit(0), F.floor(F.date_diff("last", "cohort_week") / 7).cast("int"))
    size = F.col("active")[F.col("cohort_week")]
    seen = F.coalesce(F.col("active")[F.date_add("cohort_week", F.col("weeks_later") * 7)], F.lit(0))
    return (cohorts.withColumn("weeks_later", F.explode(weeks))
            .select("cohort_week", "weeks_later", size.alias("cohort_size"), seen.alias("active_subscribers"),
                    (seen / size).alias("retention")))


def region_moves(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Moves of subscribers between regions per day: each pair of neighbouring events in different regions.

    Regions are compared in one spelling; events without one are skipped. Events are
    ordered within a subscriber's time ``bucket``; only its first and last event then
    meet those of other buckets, so a very active subscriber is spread over many tasks.
    """
    placed = (events.select("msisdn", "timestamp", *ARRIVAL, canonical_name(F.col("region")).alias("region"))
              .filter(F.col("region") != "")
              .withColumn("bucket", window_start(F.col("timestamp"), parse_duration(bucket))))
    order = ["timestamp", *ARRIVAL]
    inside = Window.partitionBy("msisdn", "bucket").orderBy(*order)
    stepped = (placed.withColumn("before", F.lag("region").over(inside)).withColumn("after", F.lead("region").over(inside))
               .withColumn("edge", F.col("before").isNull() | F.col("after").isNull())
               .filter(F.col("edge") | (F.col("before") != F.col("region"))))
    # The rows at bucket edges form one sequence per subscriber; the others stay with their bucket.
    edges = Window.partitionBy("msisdn", F.when(~F.col("edge"), F.col("bucket"))).orderBy(*order)
    moves = (stepped.withColumn("from_region", F.coalesce("before", F.lag("region").over(edges)))
             .filter(F.col("from_region") != F.col("region")))
    return (moves.groupBy(F.to_date("timestamp").alias("event_date"), "from_region", F.col("region").alias("to_region"), "msisdn")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("event_date", "from_region", "to_region")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("subscribers")))


def overlapping_calls(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Subscribers with calls running at the same time on different towers, a sign of a cloned SIM card.

    Calls are sorted by start, never paired. A call conflicts with an earlier one if the latest
    end so far on another tower lies after its start, and with a later one if the next
    start on another tower lies before its end. Each call is looked at in every time
    ``bucket`` that it runs in, up to the last one in which a call starts.
    """
    start = F.col("timestamp")
    end = F.timestamp_micros(F.unix_micros(start) + F.col("duration_seconds").cast("long") * 1_000_000)
    work_dir(events.sparkSession)
    calls = (events.filter((F.col("event_type") == "call") & (F.col("duration_seconds") > 0) & F.col("cell_tower_id").isNotNull())
             .select("msisdn", "msg_partition", "msg_offset", F.col("cell_tower_id").alias("tower"), start.alias("start"), end.alias("end"))
             .checkpoint())
    last_start = calls.agg(F.unix_micros(F.max("start"))).first()[0]
    size = parse_duration(bucket) * 1_000_000
    first, last = F.unix_micros("start"), F.least(F.unix_micros("end") - 1, F.lit(last_start))
    running = calls.withColumn("bucket", F.explode(F.sequence(F.floor(first / size), F.floor(last / size))))

    by_start = Window.partitionBy("msisdn", "bucket").orderBy("start", "msg_partition", "msg_offset")
    from_end = Window.partitionBy("msisdn", "bucket").orderBy(*[F.col(c).desc() for c in ("start", "msg_partition", "msg_offset")])
    so_far, later = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (by_start, from_end))
    # The tower with the latest end so far, and the latest end on any other. The latter is the greatest end that lost
    # to another tower's: whatever lost before the present leader took over ended no later than the one it replaced.
    swept = (running.withColumn("leader", F.max(F.struct("end", "tower")).over(so_far))
             .withColumn("lost", F.when(F.col("leader.tower") != F.col("tower"), F.least("end", "leader.end")))
             .withColumn("second", F.max("lost").over(so_far))
             .withColumn("switch", F.when(F.lag("tower").over(by_start) != F.col("tower"), F.col("start")))
             .withColumn("next", F.min("switch").over(later)))
    other_end = F.when(F.col("leader.tower") != F.col("tower"), F.col("leader.end")).otherwise(F.col("second"))
    joins = F.coalesce(other_end > F.col("start"), F.lit(False))
    return (swept.withColumn("joins", joins).filter(F.col("joins") | (F.col("next") < F.col("end")))
            .groupBy("msisdn", "msg_partition", "msg_offset", "tower").agg(F.min(F.when(F.col("joins"), F.col("start"))).alias("since"))
            .groupBy("msisdn").agg(F.count(F.lit(1)).alias("conflicting_calls"), F.count_distinct("tower").alias("towers"),
                                   F.min("since").alias("first_conflict")))


def active_rolling(valid: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct subscribers active on each day and in the days before, per region in one spelling and, with a null region, overall.

    Returns event_date, region and one ``active_<n>d`` per span, for days with any event and
    regions with one in the longest span. A subscriber's active day counts until its span
    ends or the next active day begins, so each span adds one to a running total and takes it
    off again, and no day is compared with those before it.
    """
    days = valid.select("region", "msisdn", F.to_date("timestamp").alias("day")).distinct()
    named = days.withColumn("name", canonical_name(F.col("region")))
    placed = named.select("msisdn", "day", F.inline(F.array(F.struct(F.lit(True).alias("overall"), F.lit("").alias("region")),
                                                            F.struct(F.lit(False).alias("overall"), F.coalesce("name", F.lit("")).alias("region"))))).filter("overall or region != ''").distinct()
    group = ["overall", "region"]
    following = F.lead("day").over(Window.partitionBy(*group, "msisdn").orderBy("day"))
    ends = [F.least(F.date_add("day", n), F.coalesce("following", F.date_add("day", n))) for n in spans]
    nothing = [F.lit(0)] * len(spans)

    def change(day, steps):
        return F.struct(day.alias("day"), *[step.alias(f"active_{n}d") for n, step in zip(spans, steps)])

    steps = F.array(change(F.col("day"), [F.lit(1)] * len(spans)),
                    *[change(end, [*nothing[:i], F.lit(-1), *nothing[i + 1:]]) for i, end in enumerate(ends)])
    changes = (placed.withColumn("following", following).select(*group, F.inline(steps)).groupBy(*group, "day")
               .agg(*[F.sum(f"active_{n}d").alias(f"active_{n}d") for n in spans]))
    # One row per region and day from here on.
    order = Window.partitionBy(*group).orderBy("day")
    totals = changes.select(*group, "day", F.lead("day").over(order).alias("until"),
                            *[F.sum(f"active_{n}d").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"active_{n}d") for n in spans])
    each_day = (totals.filter(F.col(f"active_{max(spans)}d") > 0)
                .withColumn("event_date", F.explode(F.sequence("day", F.date_sub("until", 1)))))
    return (each_day.join(days.select(F.col("day").alias("event_date")).distinct(), "event_date", "left_semi")
            .select("event_date", F.when(~F.col("overall"), F.col("region")).alias("region"), *[f"active_{n}d" for n in spans]))


def invalid_context(checked: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each invalid message with the last valid one of its subscriber that arrived before it.

    Reads decoded messages with ``failed_rules``. Messages are ordered within a subscriber's
    hour of arrival; what earlier hours end with is found from one row per subscriber and hour, so
    a very active subscriber is spread over many tasks. Messages without a number have no context.
    """
    order = ["broker_ts", "msg_partition", "msg_offset"]
    nobody = F.coalesce(F.col("msisdn") == "", F.lit(True))
    # Nothing is looked up for messages without a number, so they are dealt evenly.
    hour = F.when(nobody, F.timestamp_seconds(F.pmod(F.xxhash64(*order), F.lit(1024)))).otherwise(window_start(F.col("broker_ts"), parse_duration(bucket)))
    seen = F.struct(*order, *[F.col(c) for c in ("event_type", "region", "cell_tower_id")])
    rows = checked.select(*order, "msisdn", "failed_rules", hour.alias("hour"), F.when(F.col("failed_rules").isNull(), seen).alias("seen"))
    inside = Window.partitionBy("msisdn", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    invalid = rows.withColumn("own", F.last("seen", ignorenulls=True).over(inside)).filter(F.col("failed_rules").isNotNull())
    ends = rows.filter(~nobody).groupBy("msisdn", "hour").agg(F.max("seen").alias("seen"))
    earlier = Window.partitionBy("msisdn").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("msisdn", "hour", F.last("seen", ignorenulls=True).over(earlier).alias("before"))
    last = F.coalesce("own", "before")
    return (invalid.join(before, ["msisdn", "hour"], "left")
            .select("msg_partition", "msg_offset", "broker_ts", "msisdn", "failed_rules",
                    *[last[c].alias(f"last_{c}") for c in ("broker_ts", "event_type", "region", "cell_tower_id")]))


def churn_risk(valid: DataFrame, from_day: dt.date, history_days: int = 14, horizon_days: int = 7) -> DataFrame:
    """Each subscriber active in the ``history_days`` before ``from_day``: churn_risk, and churned if silent in the ``horizon_days`` from it.

    The risk is the share of subscribers who fell silent one horizon earlier, among those
    with as many active days and as long since the last one. Shares of few subscribers are
    drawn towards those with the same last day alone, and these towards all. Only events before
    ``from_day`` count for it; with none to learn from, everybody's risk is a half.
    """
    days = valid.select("msisdn", F.to_date("timestamp").alias("day")).distinct()

    def habits(name: str, start: dt.date) -> list:
        """Days since the last active one, number of active days and whether any follows ``start``."""
        cut = F.lit(start)
        before = (F.col("day") >= F.date_sub(cut, history_days)) & (F.col("day") < cut)
        after = (F.col("day") >= cut) & (F.col("day") < F.date_add(cut, horizon_days))
        return [F.min(F.when(before, F.date_diff(cut, "day"))).alias(f"{name}_since"), F.count(F.when(before, 1)).alias(f"{name}_days"),
                F.count(F.when(after, 1)).alias(f"{name}_after")]

    known = days.groupBy("msisdn").agg(*habits("past", from_day - dt.timedelta(days=horizon_days)), *habits("now", from_day))
    past = (known.filter(F.col("past_since").isNotNull()).groupBy(F.col("past_since").alias("since"), F.col("past_days").alias("days"))
            .agg(F.count("*").alias("n"), F.count(F.when(F.col("past_after") == 0, 1)).alias("lost")))
    # Every possible habit, a number of rows that depends on history_days alone.
    grid = (valid.sparkSession.range(history_days ** 2)
            .select((F.floor(F.col("id") / history_days) + 1).cast("int").alias("since"), (F.col("id") % history_days + 1).alias("days"))
            .join(past, ["since", "days"], "left").fillna(0, ["n", "lost"]))

    def share(window, towards):
        return (F.sum("lost").over(window) + 5 * towards) / (F.sum("n").over(window) + 5)

    everyone = (F.sum("lost").over(Window.partitionBy(F.lit(0))) + 0.5) / (F.sum("n").over(Window.partitionBy(F.lit(0))) + 1)
    risks = (grid.withColumn("everyone", everyone).withColumn("recent", share(Window.partitionBy("since"), F.col("everyone")))
             .select("since", "days", share(Window.partitionBy("since", "days"), F.col("recent")).alias("churn_risk")))
    now = known.filter(F.col("now_since").isNotNull()).select("msisdn", F.col("now_since").alias("since"), F.col("now_days").alias("days"),
                                                              (F.col("now_after") == 0).alias("churned"))
    return now.join(F.broadcast(risks), ["since", "days"]).select("msisdn", "churn_risk", "churned")
