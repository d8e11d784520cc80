"""Message logs: the order and shipment topics.

A log delivers ``key, value, topic, partition, offset, timestamp``. In production the
source is Kafka; offline it is a folder of Parquet files with the same columns, which
a file stream source reads incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import MESSAGE_SCHEMA, ORDERS_TOPIC, SHIPMENTS_TOPIC
from orderlake.session import use_utc
from orderlake.sources.tables import table_path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A message log at rest, as a batch DataFrame, scanned as it is stored."""
    use_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, source: str, topic: str | None = None,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest offset.

    With ``fmt="kafka"`` ``source`` is the bootstrap server list; offsets that no
    longer exist are skipped rather than failing the query, and ``minPartitions`` in
    ``options`` splits large topic partitions over more tasks than the topic has
    partitions. With ``fmt="parquet"`` ``source`` is a message-log folder.
    """
    use_utc(spark)
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        return reader.options(**(options or {})).load() \
            .select("key", "value", "topic", "partition", "offset", "timestamp")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(source)


def read_stored_topic_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored topic table of ``folder`` as a stream, read where it lies.

    File streams start from folders. A pattern that only this table matches lets the table
    be a single file as well.
    """
    return read_topic_stream(spark, table_path(folder, f"{{{table}}}"))


def read_order_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """The order topic as a stream, from its earliest offset."""
    return read_topic_stream(spark, source, ORDERS_TOPIC, fmt, options)


def read_shipment_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                         options: dict[str, str] | None = None) -> DataFrame:
    """The shipment topic as a stream, from its earliest offset."""
    return read_topic_stream(spark, source, SHIPMENTS_TOPIC, fmt, options)
