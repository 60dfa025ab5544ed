"""Writing tables: day replacement, batch-tagged appends and keyed upserts.

Tables are Parquet folders laid out by a date column, so one day can be
replaced alone and readers of a day prune every other folder.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@contextlib.contextmanager
def staged(df: DataFrame, name: str = "staging") -> Iterator[DataFrame]:
    """``df`` written to a new folder under the shared work directory and read back.

    Cuts the lineage to the tables ``df`` was computed from, so the result
    can be written over them. The folder is created by this call and removed
    once the block succeeded. If it fails, the rows stay there and the error
    names the folder: the table may have lost its own copy by then.
    """
    from netpulse.session import run_dir

    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    except BaseException as error:
        error.add_note(f"The rows to be written are kept in {path}")
        raise
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_created_at(df: DataFrame, now: dt.datetime | None = None, column: str = "created_at") -> DataFrame:
    """Stamp every row with one load time (the same value for the whole write)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return df.withColumn(column, F.lit(now).cast("timestamp"))


def partition_path(table_path: str, column: str, value: dt.date | str) -> str:
    """Folder of one partition of a table laid out by ``column``."""
    return f"{table_path.rstrip('/')}/{column}={value}"


def replace_partitions(df: DataFrame, table_path: str, column: str, values: list | None = None) -> None:
    """Replace the partitions of ``table_path`` that ``df`` has rows for.

    A dynamic partition overwrite rewrites only the partitions present in the
    data. Partitions listed in ``values`` that get no rows are cleared too, so
    replacing a day with nothing leaves the day empty instead of stale.
    ``df`` must not read from ``table_path`` itself; cut its lineage first
    (with ``staged``) when it does.
    """
    if not values:
        _overwrite_present(df, table_path, column)
        return
    rows = df.persist()  # the rows written; computed once for both the write and the list of days
    try:
        _overwrite_present(rows, table_path, column)
        present = {r[0] for r in rows.select(column).distinct().collect()}
        empty = rows.drop(column).limit(0)
        for value in values:
            if value not in present:
                empty.write.mode("overwrite").parquet(partition_path(table_path, column, value))
    finally:
        rows.unpersist()


def _overwrite_present(df: DataFrame, table_path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))


def read_partitioned(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    """Read a date-partitioned table with a fixed schema (partition column included)."""
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


def append_batch(df: DataFrame, table_path: str, stream_id: str, batch_id: int) -> bool:
    """Write one micro-batch's rows into its own folder, replacing a replay's earlier rows.

    Rows land in ``stream_id=<id>/batch_id=<n>``: a replayed batch overwrites
    exactly its own earlier output, and a new stream (a new checkpoint) never
    reuses an earlier run's folders. An empty batch writes nothing. Returns
    whether rows were written.
    """
    rows = df.persist()
    try:
        target = f"{table_path.rstrip('/')}/stream_id={stream_id}/batch_id={batch_id}"
        if rows.isEmpty():
            if path_exists(df.sparkSession, target):  # an earlier attempt had rows
                rows.write.mode("overwrite").parquet(target)
            return False
        rows.write.mode("overwrite").parquet(target)
        return True
    finally:
        rows.unpersist()


def upsert_by_key(spark: SparkSession, updates: DataFrame, table_path: str, key: list[str], partition_column: str,
                  schema: StructType | str) -> None:
    """Replace the stored rows of the keys in ``updates`` with the new rows.

    Only the partitions touched by the update are read and rewritten: their
    rows minus the updated keys (compared null-safely) plus the new rows. The
    merged partitions are staged in a folder of their own before being
    written back over the folders they were read from. ``updates`` is computed once.
    """
    updates = updates.persist()
    try:
        _merge(spark, updates, table_path, key, partition_column, schema)
    finally:
        updates.unpersist()


def _merge(spark: SparkSession, updates: DataFrame, table_path: str, key: list[str], partition_column: str,
           schema: StructType | str) -> None:
    if not path_exists(spark, table_path):
        merged = updates
    else:
        # One row per touched date: a handful per micro-batch.
        touched = updates.select(F.col(partition_column).alias("_touched")).distinct()
        stored = read_partitioned(spark, table_path, schema)
        current = stored.join(touched, stored[partition_column].eqNullSafe(touched["_touched"]),
                              "left_semi")
        cond = [current[k].eqNullSafe(updates[k]) for k in key]
        kept = current.join(updates.select(*key), cond, "left_anti")
        merged = kept.unionByName(updates.select(*kept.columns))
    with staged(merged, "upsert") as rows:
        replace_partitions(rows, table_path, partition_column)
