"""Relational tables over JDBC: parallel range reads and transactional replaces.

Spark's JDBC writer appends or overwrites whole tables; it has no conditional
delete. A replace is therefore done in two steps: the executors load the new
rows into a staging table in parallel (with a bounded number of
connections), then one transaction on the driver deletes the old rows and
copies the staged ones in. Readers see either all old rows or all new ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_properties(user: str, password: str, driver: str, json_as_text: bool = True) -> dict[str, str]:
    """JDBC properties; ``json_as_text`` lets PostgreSQL cast text parameters into JSON columns."""
    props = {"user": user, "password": password, "driver": driver}
    if json_as_text and "postgresql" in driver.lower():
        props["stringtype"] = "unspecified"
    return props


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper, partitions: int,
                properties: dict[str, str], predicate: str | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``column`` between the bounds.

    Filters applied to the result are pushed into each range query where the
    database supports them.
    """
    source = f"(SELECT * FROM {table} WHERE {predicate}) AS src" if predicate else table
    return spark.read.jdbc(url, source, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def stage(df: DataFrame, url: str, properties: dict[str, str], max_connections: int = 8) -> str:
    """Load ``df`` into a new staging table from the executors; returns its name."""
    name = f"staging_{uuid.uuid4().hex[:16]}"
    df.coalesce(max_connections).write.jdbc(url, name, mode="overwrite",
                                            properties={**properties, "numPartitions": str(max_connections)})
    return name


def _connect(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(properties["driver"])
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def swap_in(spark: SparkSession, url: str, properties: dict[str, str], table: str, staging: str, columns: list[str],
            delete_where: str, parameters: list, casts: dict[str, str] | None = None) -> None:
    """In one transaction: delete the rows matching ``delete_where`` and copy in the staged rows.

    ``casts`` names the types of columns that the database doesn't take as text, such as JSON.

    Any database error rolls the transaction back and is raised; the staging
    table is dropped afterwards either way.
    """
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        try:
            delete = conn.prepareStatement(f"DELETE FROM {table} WHERE {delete_where}")
            for i, value in enumerate(parameters, start=1):
                delete.setObject(i, value)
            delete.executeUpdate()
            cols = ", ".join(columns)
            values = ", ".join(f"CAST({c} AS {casts[c]})" if casts and c in casts else c for c in columns)
            conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {values} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
    finally:
        conn.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A relational table that jobs can write to instead of a folder.

    Tables of streams also need the columns ``stream_id`` and ``batch_id``. ``casts`` gives the
    type of JSON columns, for instance ``{"event_data": "jsonb"}``.
    """

    url: str
    name: str
    properties: dict[str, str]
    casts: dict[str, str] = field(default_factory=dict)

    def replace_day(self, rows: DataFrame, day, date_column: str = "stat_date") -> None:
        """Replace one day's rows in one transaction."""
        spark = rows.sparkSession
        date = spark.sparkContext._jvm.java.sql.Date.valueOf(str(day))
        swap_in(spark, self.url, self.properties, self.name, stage(rows, self.url, self.properties), rows.columns, f"{date_column} = ?", [date], self.casts)

    def append_batch(self, rows: DataFrame, stream_id: str, batch_id: int) -> None:
        """Write one micro-batch in one transaction, in place of the rows of an earlier attempt."""
        spark, rows = rows.sparkSession, rows.withColumns({"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("long")})
        swap_in(spark, self.url, self.properties, self.name, stage(rows, self.url, self.properties), rows.columns, "stream_id = ? AND batch_id = ?",
                [stream_id, int(batch_id)], self.casts)
