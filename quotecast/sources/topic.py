"""The quote topic: publishing records and reading them back, batch or stream.

Two transports share one interface:

* ``kafka``: Spark's Kafka source and sink (``broker`` is the bootstrap
  server list).  Needs the Kafka connector on the classpath.
* ``files``: a folder of Parquet files per topic stands in for the broker
  (``broker`` is the root folder, the topic a sub-folder).  Publishing
  appends files; a stream reads new files as they arrive.  A topic may also be
  one exported file inside ``broker``.

``options`` are passed to the connector, such as Kafka's security settings.
Records read from either transport have the topic reader's seven columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.messages import MESSAGE_SCHEMA
from quotecast.session import is_folder, path_exists

TRANSPORTS = ("kafka", "files")


def _check(broker: str | None, topic: str | None, transport: str) -> None:
    if not broker or not str(broker).strip():
        raise ValueError("broker must be a non-empty string")
    if not topic or not str(topic).strip():
        raise ValueError("topic must be a non-empty string")
    if transport not in TRANSPORTS:
        raise ValueError(f"transport must be one of {TRANSPORTS}")


def topic_path(broker: str, topic: str) -> str:
    return f"{broker.rstrip('/')}/{topic}"


def publish(
    records: DataFrame,
    broker: str,
    topic: str,
    transport: str = "files",
    max_records_per_file: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Append one record per row (columns ``key`` and ``value``) to a topic.

    Records are appended, never replaced, so publishing twice doubles every
    record.  Null or empty ``broker``/``topic`` raise before any data moves;
    a failed write raises.  With the files transport, rows that already
    carry the topic reader's columns keep them (an export republished as is);
    other rows get their publish time as ``timestamp`` and an offset of their own
    in a partition that stands for this call.
    """
    _check(broker, topic, transport)
    for name in ("key", "value"):
        if name not in records.columns:
            raise ValueError(f"records lack column {name!r}")
    if transport == "kafka":
        (
            records.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
            .write.format("kafka")
            .options(**(options or {}))
            .option("kafka.bootstrap.servers", broker)
            .option("topic", topic)
            .save()
        )
        return
    if all(c in records.columns for c in MESSAGE_SCHEMA.fieldNames()):
        out = records.select(*MESSAGE_SCHEMA.fieldNames())
    else:
        out = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(uuid.uuid4().int % (1 << 31)).cast("int").alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
        )
    writer = out.write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(topic_path(broker, topic))


def _complete(df: DataFrame, topic: str) -> DataFrame:
    """Fill the reader columns a stand-in file may lack."""
    name = topic[: -len(".parquet")] if topic.endswith(".parquet") else topic
    return df.select(
        "key",
        "value",
        F.coalesce(F.col("topic"), F.lit(name)).alias("topic"),
        F.coalesce(F.col("partition"), F.lit(0)).alias("partition"),
        "offset",
        "timestamp",
        F.coalesce(F.col("timestampType"), F.lit(0)).alias("timestampType"),
    )


def _file_reader(spark: SparkSession, reader, broker: str, topic: str):
    reader = reader.schema(MESSAGE_SCHEMA)
    path = topic_path(broker, topic)
    if path_exists(spark, path) and not is_folder(spark, path):
        # A stream watches folders only, so a single file is picked from its own.
        return reader.option("pathGlobFilter", topic).parquet(broker)
    return reader.parquet(path)


def read_topic(
    spark: SparkSession, broker: str, topic: str, transport: str = "files", options: dict[str, str] | None = None
) -> DataFrame:
    """Every record currently in the topic, from the earliest, as a batch."""
    _check(broker, topic, transport)
    if transport == "kafka":
        return (
            spark.read.format("kafka")
            .options(**(options or {}))
            .option("kafka.bootstrap.servers", broker)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*MESSAGE_SCHEMA.fieldNames())
        )
    return _complete(_file_reader(spark, spark.read, broker, topic), topic)


def read_message_stream(
    spark: SparkSession,
    broker: str | None,
    topic: str | None,
    transport: str = "files",
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 10 << 30,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream, starting from its earliest record.

    ``max_records_per_trigger`` caps each micro-batch for Kafka
    (``maxOffsetsPerTrigger``); the files transport caps by files per
    trigger, so publish with ``max_records_per_file`` to cap records.  Without
    such a cap a micro-batch of files takes about ``max_bytes_per_trigger``, and
    the rest waits for the next one.
    """
    _check(broker, topic, transport)
    if transport == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .options(**(options or {}))
            .option("kafka.bootstrap.servers", broker)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_trigger))
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _complete(_file_reader(spark, reader, broker, topic), topic)
