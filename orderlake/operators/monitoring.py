"""Stream consumer analytics from the message logs and stored consumer positions."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

POSITION_SCHEMA = ("group_id string, batch_id bigint, topic string, partition int, next_offset bigint, "
                   "committed_at timestamp")


def log_ends(messages: DataFrame) -> DataFrame:
    """Per topic and partition, the next offset to be written: greatest offset plus one."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def committed_positions(positions: DataFrame) -> DataFrame:
    """Per group, topic and partition: ``next_offset`` of the greatest committed batch.

    Batches never committed (null ``committed_at``) do not count; a partition the
    group knows only from such batches gets position 0.
    """
    committed = F.col("committed_at").isNotNull()
    return (positions.groupBy("group_id", "topic", "partition")
            .agg(F.coalesce(F.max_by(F.when(committed, F.col("next_offset")),
                                     F.when(committed, F.col("batch_id"))), F.lit(0)).alias("position")))


def consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and topic: unread messages summed over partitions, and partitions behind.

    Every partition of the topic counts, plus any the group has positions for.
    """
    ends = log_ends(messages)
    groups = positions.select("group_id", "topic").distinct()
    expected = groups.join(ends, "topic")
    known = committed_positions(positions)
    per_partition = expected.join(known, ["group_id", "topic", "partition"], "full").select(
        "group_id", "topic", "partition",
        (F.coalesce(F.col("log_end"), F.lit(0)) - F.coalesce(F.col("position"), F.lit(0))).alias("lag"))
    return (per_partition.groupBy("group_id", "topic")
            .agg(F.sum("lag").cast("bigint").alias("lag"),
                 F.count_if(F.col("lag") > 0).alias("partitions_behind")))


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, chunk: int = 4096) -> DataFrame:
    """Add ``previous``: ``value`` of the row before, by ``order``, within ``keys``; null for the first.

    A plain window would put every row of one key into one task. Here rows are cut
    into chunks of ``chunk`` consecutive ``order`` values: the window runs inside a
    chunk, and a chunk's first row takes the last value of the nearest earlier chunk,
    found on the per-chunk table, which is ``chunk`` times smaller.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order)
    with_prev = chunked.withColumn("previous", F.lag(value).over(inside))
    lasts = chunked.groupBy(*keys, "_chunk").agg(F.max_by(value, order).alias("_last"))
    carry = lasts.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")))
    return (with_prev.join(carry.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"])
            .withColumn("previous", F.coalesce(F.col("previous"), F.col("_carry")))
            .drop("_chunk", "_carry"))


def batch_progress(positions: DataFrame) -> DataFrame:
    """Messages each query read per committed micro-batch.

    Per partition, a batch read its ``next_offset`` minus that of the partition's
    previous committed batch (0 before the first); summed over the batch's partitions.
    """
    committed = positions.filter(F.col("committed_at").isNotNull()).dropDuplicates(
        ["group_id", "topic", "partition", "batch_id"])
    steps = previous_value(committed, ["group_id", "topic", "partition"], "batch_id", "next_offset").withColumn(
        "rows_read", F.col("next_offset") - F.coalesce(F.col("previous"), F.lit(0)))
    return (steps.groupBy("group_id", "topic", "batch_id")
            .agg(F.sum("rows_read").cast("bigint").alias("rows_read"),
                 F.max("committed_at").alias("committed_at"),
                 F.count(F.lit(1)).alias("partitions")))


def _get(obj, name):
    return obj.get(name) if isinstance(obj, dict) else getattr(obj, name, None)


def positions_from_progress(spark: SparkSession, progress: list, group_id: str) -> DataFrame:
    """Consumer positions of a streaming query, one row per completed batch, topic and partition.

    ``progress`` is the query's ``recentProgress`` (or saved progress JSON). Each entry
    describes a batch that has completed; a Kafka source's ``endOffset`` maps topic to
    partition to the next offset to read. Only this small metadata passes through the
    driver; the rows match the stored consumer-position table, so ``consumer_lag`` and
    ``batch_progress`` read them unchanged.
    """
    rows = []
    for entry in progress:
        if isinstance(entry, str):
            entry = json.loads(entry)
        when = dt.datetime.fromisoformat(str(_get(entry, "timestamp")).replace("Z", "+00:00"))
        for source in _get(entry, "sources") or []:
            end = _get(source, "endOffset")
            offsets = json.loads(end) if isinstance(end, str) else end
            if not isinstance(offsets, dict):
                continue
            for topic, partitions in offsets.items():
                if not isinstance(partitions, dict):
                    continue
                for part, next_offset in partitions.items():
                    rows.append((group_id, int(_get(entry, "batchId")), topic, int(part), int(next_offset),
                                 when.astimezone(dt.timezone.utc).replace(tzinfo=None)))
    return spark.createDataFrame(rows, POSITION_SCHEMA)
