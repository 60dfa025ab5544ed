"""Message sources and the message publisher.

A message source yields the four envelope columns of the event topic:
``msg_partition``, ``msg_offset``, ``broker_ts`` and ``msg_value``. It can be
the topic itself, landed Parquet message files, or landed JSON-lines files,
either one message text per line or one envelope object per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from netpulse.functions.codec import JSON_WRITE_OPTIONS, event_json

MESSAGE_SCHEMA = StructType([
    StructField("msg_partition", IntegerType(), True),
    StructField("msg_offset", LongType(), True),
    StructField("broker_ts", TimestampType(), True),
    StructField("msg_value", StringType(), True),
])
ENVELOPE_READ_OPTIONS = {"timestampFormat": JSON_WRITE_OPTIONS["timestampFormat"], "mode": "PERMISSIVE"}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("msg_value"))


def _from_lines(df: DataFrame) -> DataFrame:
    return df.select(F.lit(None).cast("int").alias("msg_partition"), F.lit(None).cast("long").alias("msg_offset"),
                     F.lit(None).cast("timestamp").alias("broker_ts"), F.col("value").alias("msg_value"))


def read_landed(spark: SparkSession, path: str, layout: str = "envelope") -> DataFrame:
    """Batch read of landed messages.

    ``layout`` is 'parquet' (envelope columns), 'envelope' (JSON lines, one
    envelope object per line: keeps null messages and message positions) or
    'lines' (one message text per line).
    """
    if layout == "parquet":
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if layout == "envelope":
        return spark.read.schema(MESSAGE_SCHEMA).options(**ENVELOPE_READ_OPTIONS).json(path)
    if layout == "lines":
        return _from_lines(spark.read.text(path))
    raise ValueError(f"unknown layout {layout!r}")


def read_message_stream(spark: SparkSession, source: str = "parquet", path: str | None = None,
                        max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Streaming read of messages with the envelope columns.

    ``source`` is 'kafka' (options such as ``kafka.bootstrap.servers``,
    ``subscribe``, ``maxOffsetsPerTrigger``; starts from the earliest offset
    unless told otherwise, and a checkpoint resumes from its own offsets), or
    a landed-file layout as in ``read_landed`` for a folder that receives
    new files.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options)
        return _from_kafka(reader.load())
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.options(**options)
    if source == "parquet":
        return reader.schema(MESSAGE_SCHEMA).parquet(path)
    if source == "envelope":
        return reader.schema(MESSAGE_SCHEMA).options(**ENVELOPE_READ_OPTIONS).json(path)
    if source == "lines":
        return _from_lines(reader.text(path))
    raise ValueError(f"unknown source {source!r}")


def read_stream_at(spark: SparkSession, place: str) -> DataFrame:
    """The message stream at ``kafka://servers/topic``, or landed as JSON envelope lines in a folder.

    The topic needs the Kafka connector on the class path.
    """
    if place.startswith("kafka://"):
        servers, _, topic = place.removeprefix("kafka://").partition("/")
        return read_message_stream(spark, "kafka", **{"kafka.bootstrap.servers": servers, "subscribe": topic})
    return read_message_stream(spark, "envelope", place)


def envelope_lines(messages: DataFrame) -> DataFrame:
    """Each message as one JSON envelope line (``value``), for landing as JSON lines."""
    return messages.select(F.to_json(F.struct("msg_partition", "msg_offset", "broker_ts", "msg_value"),
                                     JSON_WRITE_OPTIONS).alias("value"))


def encode_events(events: DataFrame) -> DataFrame:
    """Events as JSON message text (``value``) holding their non-null fields; messages carry no key."""
    return events.select(event_json().alias("value"))


def publish_events(events: DataFrame, target: str = "lines", path: str | None = None, **options: str) -> None:
    """Publish events as JSON messages to the event topic or to JSON-lines files.

    'kafka' needs the Kafka connector on the classpath (options
    ``kafka.bootstrap.servers`` and ``topic``); 'lines' appends text files
    under ``path``.
    """
    encoded = encode_events(events)
    if target == "kafka":
        encoded.write.format("kafka").options(**options).save()
    elif target == "lines":
        encoded.write.mode("append").text(path)
    else:
        raise ValueError(f"unknown target {target!r}")
