"""Erasing subscribers from stored tables, as privacy requests demand.

Messages and quarantined events hold subscriber numbers as text, sometimes broken or
escaped, so rows are found by text rather than by a decoded field alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.codec import decode_events
from netpulse.session import configure
from netpulse.sources.sinks import partition_path, path_exists, read_partitioned


def names_any(text: Column, numbers: list[str]) -> Column:
    """Whether a text holds one of the numbers with no digit next to it; null holds none."""
    listed = "|".join(re.escape(n) for n in numbers)
    return F.coalesce(text.rlike(f"(?<![0-9])(?:{listed})(?![0-9])"), F.lit(False))


def mark_subscribers(rows: DataFrame, text_column: str, numbers: list[str]) -> DataFrame:
    """``row`` (all columns of ``rows``) and ``listed``: whether its message text, or the number decoded from it, names one of them."""
    if not numbers or not all(re.fullmatch("[0-9]+", n) for n in numbers):
        raise ValueError("subscriber numbers must be given, and hold digits only")
    packed = rows.select(F.struct(*rows.columns).alias("row"), F.col(text_column).alias("_text"))
    events = decode_events(packed, value_col="_text", keep=["row", "_text"])
    return events.select("row", (names_any(F.col("_text"), numbers) | names_any(F.col("msisdn"), numbers)).alias("listed"))


def erase_subscribers(spark: SparkSession, table_path: str, schema: str, layout: list[str], text_column: str, numbers: list[str]) -> None:
    """Remove every row that names one of the subscribers from a table laid out by the columns ``layout`` (never null).

    Only partitions with such rows are written anew. What stays of them is first written in
    full to the folder ``<table>-rewritten`` and then put in place; a run that finds rows
    there, left by one that failed halfway, puts them in place before anything else. No
    erased row is ever copied, and the folder is empty afterwards. Nothing else may write to
    the table meanwhile, nor between a failure and the rerun. A stream that reads the table's
    files would take the rewritten ones for new, so erase from tables that streams have done with.
    """
    configure(spark)
    rewritten = f"{table_path.rstrip('/')}-rewritten"
    if path_exists(spark, f"{rewritten}/_SUCCESS"):
        _put_in_place(spark, rewritten, table_path, schema, layout)
    marked = mark_subscribers(read_partitioned(spark, table_path, schema), text_column, numbers)
    touched = (marked.groupBy(*[F.col("row")[c].alias(c) for c in layout])
               .agg(F.count_if(~F.col("listed")).alias("staying"), F.count_if("listed").alias("leaving")).filter("leaving > 0").persist())
    try:
        emptied = touched.filter("staying = 0").select(*[F.col(c).cast("string") for c in layout]).collect()  # partitions, not rows
        staying = marked.filter(~F.col("listed")).select("row.*").join(touched.select(*layout), layout, "left_semi")
        _write(staying, rewritten, layout, "static")
    finally:
        touched.unpersist()
    _put_in_place(spark, rewritten, table_path, schema, layout)
    nothing = read_partitioned(spark, rewritten, schema).drop(*layout).limit(0)
    for values in emptied:
        folder = table_path
        for column, value in zip(layout, values):
            folder = partition_path(folder, column, value)
        nothing.write.mode("overwrite").parquet(folder)


def _write(rows: DataFrame, path: str, layout: list[str], mode: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*layout).parquet(path)


def _put_in_place(spark: SparkSession, rewritten: str, table_path: str, schema: str, layout: list[str]) -> None:
    """Replace the partitions that ``rewritten`` has rows for, then empty it."""
    _write(read_partitioned(spark, rewritten, schema), table_path, layout, "dynamic")
    _write(spark.createDataFrame([], schema), rewritten, layout, "static")
