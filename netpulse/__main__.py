"""Command line of the jobs: ``python -m netpulse JOB ...`` (or through spark-submit)."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from netpulse.plans import erasure, jobs


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="netpulse", description="Batch and streaming jobs over usage events.")
    commands = top.add_subparsers(dest="job", required=True)

    def command(name: str, text: str, *arguments: str) -> None:
        sub = commands.add_parser(name, help=text)
        for argument in arguments:
            sub.add_argument(argument)

    command("rollup", "recompute one day's statistics from the stored metrics", "metrics_table", "daily_table", "day")
    command("rollup-requests", "run the roll-up for a Parquet table of requests", "metrics_table", "daily_table", "requests", "log")
    command("compact", "merge one day's partial metric rows", "metrics_table", "day")
    command("backfill", "recompute the metrics of [from_day, to_day) from landed messages", "landed", "metrics_table", "from_day", "to_day")
    command("recover", "move quarantined events that the rules now accept into the stored metrics", "anomalies_table", "metrics_table")
    command("erase", "remove subscribers (numbers joined by commas) from a table laid out by a column, such as a day",
            "table", "layout_column", "text_column", "numbers")
    command("stream", "metrics and quarantine over kafka://servers/topic or a folder of landed messages", "source", "metrics_table", "anomalies_table", "checkpoints")
    return top


def main(arguments: list[str] | None = None) -> int:
    """Run one job; a bad date ends with a message and status 2 before anything is read or written."""
    args = parser().parse_args(arguments)
    try:
        days = {name: jobs.parse_day_argument(getattr(args, name)) for name in ("day", "from_day", "to_day") if hasattr(args, name)}
    except jobs.InvalidDayArgument as error:
        print(f"netpulse: {error}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"netpulse {args.job}").getOrCreate()
    if args.job == "rollup":
        run = jobs.run_daily_rollup(spark, jobs.read_metric_table(spark, args.metrics_table, with_date=True), args.daily_table, args.day)
        print(f"{run.day}: {run.metric_rows} metric rows")
    elif args.job == "rollup-requests":
        jobs.run_rollup_requests(spark, jobs.read_metric_table(spark, args.metrics_table, with_date=True),
                                 spark.read.parquet(args.requests), args.daily_table, args.log)
    elif args.job == "compact":
        jobs.compact_day_partials(spark, args.metrics_table, days["day"])
    elif args.job == "backfill":
        jobs.backfill_window_metrics(spark, jobs.read_landed(spark, args.landed), args.metrics_table, days["from_day"], days["to_day"])
    elif args.job == "recover":
        jobs.recover_anomalies(spark, args.anomalies_table, args.metrics_table)
    elif args.job == "erase":
        schema = ", ".join(f"`{name}` {kind}" for name, kind in spark.read.parquet(args.table).dtypes)
        erasure.erase_subscribers(spark, args.table, schema, [args.layout_column], args.text_column, args.numbers.split(","))
    else:
        from netpulse.sources.messages import read_stream_at
        from netpulse.streaming import jobs as streams

        streams.await_all(streams.start_pipeline(read_stream_at(spark, args.source), args.metrics_table,
                                                 args.anomalies_table, args.checkpoints))
    return 0


if __name__ == "__main__":
    sys.exit(main())
