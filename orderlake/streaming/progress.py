"""Measures and read positions of running streams, kept in a table.

A listener hears of every completed micro-batch and appends one record for it. Batches that
were planned but never completed leave none. The table outlives the streams: a restarted
ingest adds to it.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQueryListener

from orderlake.operators.monitoring import log_ends
from orderlake.schemas import MESSAGE_SCHEMA

PROGRESS_SCHEMA = ("query string, run_id string, batch_id bigint, started timestamp, input_rows bigint, late_rows bigint, "
                   "busy_seconds double, positions array<struct<topic: string, partition: int, next_offset: bigint>>")


def _in_files(messages: DataFrame) -> bool:
    try:
        return bool(messages.select("_metadata.file_path").columns)
    except AnalysisException:
        return False


def with_positions(messages: DataFrame, topic: str) -> DataFrame:
    """A message stream, as its source gives it, that reports what every batch read of ``topic``:
    the number of messages and, for a message log in files, the files.

    The next offsets follow from the files, however many partitions they hold. Kafka sources
    report their offsets themselves.
    """
    file = F.col("_metadata.file_path") if _in_files(messages) else F.lit(None).cast("string")
    return messages.observe(topic, F.count(F.lit(1)).alias("rows"), F.collect_set(file).alias("files"))


def _read(spark: SparkSession, progress) -> tuple[int, list[tuple[str, int, int]]]:
    """Messages read in a batch, and the next offset of each partition it read."""
    positions = []
    for source in progress.sources:  # Kafka names its offsets by topic and partition
        offsets = json.loads(source.endOffset) if source.endOffset else None
        for topic, ends in offsets.items() if isinstance(offsets, dict) else ():
            positions += [(topic, int(part), end) for part, end in ends.items()] if isinstance(ends, dict) else []
    observed = {topic: row for topic, row in (progress.observedMetrics or {}).items() if "files" in row.asDict()}
    for topic, row in observed.items():
        if row["files"]:
            log = spark.read.schema(MESSAGE_SCHEMA).parquet(*map(unquote, row["files"])).withColumn("topic", F.lit(topic))
            positions += [tuple(end) for end in log_ends(log.filter("offset IS NOT NULL")).collect()]
    return sum(row["rows"] for row in observed.values()) if observed else progress.numInputRows, positions


class ProgressRecorder(StreamingQueryListener):
    """Appends a record for every micro-batch of the session's streams to the table at ``path``.

    Use it around starting and awaiting streams::

        with ProgressRecorder(spark, path):
            await_all(start_ingest_job(...))

    At the end it waits for records that are still being made, however long they take. It
    gives up only when nothing has been heard of a stream for ``patience`` seconds.
    """

    def __init__(self, spark: SparkSession, path: str, patience: float = 120):
        self.spark, self.path, self.patience = spark, path, patience
        self.running: set[str] = set()
        self.recording = False
        self.changed = threading.Condition()
        self.error: Exception | None = None

    def __enter__(self) -> ProgressRecorder:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, kind, *_) -> None:
        """Wait for the last records; they arrive shortly after a stream has ended."""
        with self.changed:
            while self.running and (self.changed.wait(self.patience) or self.recording):
                pass
            ended = not self.running
        self.spark.streams.removeListener(self)
        if kind is None and self.error:
            raise self.error
        if kind is None and not ended:
            raise TimeoutError("streams still run, or their last records are missing")

    def onQueryStarted(self, event) -> None:
        with self.changed:
            self.running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        self.recording = True
        try:
            self._record(event.progress)
        except Exception as error:  # raised where the recorder is used; a listener's own errors are only logged
            self.error = self.error or error
        with self.changed:
            self.recording = False
            self.changed.notify_all()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(str(event.runId))
            self.changed.notify_all()

    def _record(self, progress) -> None:
        rows, positions = _read(self.spark, progress)
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        started = dt.datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
        record = (progress.name, str(progress.runId), progress.batchId, started, rows, late,
                  progress.durationMs.get("triggerExecution", 0) / 1000, positions)
        self.spark.createDataFrame([record], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One record per query and micro-batch; of a batch that was repeated after a failure, the last."""
    records = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    values = [name for name in records.columns if name not in ("query", "batch_id")]
    newest = F.max_by(F.struct(*values), "started").alias("record")
    return records.groupBy("query", "batch_id").agg(newest).select("query", "batch_id", "record.*")


def stream_measures(progress: DataFrame) -> DataFrame:
    """Per query: batches, messages read, late rows dropped, busy time and messages a second."""
    return progress.groupBy("query").agg(
        F.count("*").alias("batches"), F.sum("input_rows").alias("input_rows"), F.sum("late_rows").alias("late_rows"),
        F.sum("busy_seconds").alias("busy_seconds")).withColumn(
        "rows_per_second", F.try_divide(F.col("input_rows").cast("double"), F.col("busy_seconds")))


def recorded_positions(progress: DataFrame) -> DataFrame:
    """The records as stored consumer positions, which ``consumer_lag`` and ``batch_progress`` read."""
    return progress.select(F.col("query").alias("group_id"), "batch_id", F.col("started").alias("committed_at"), F.inline("positions")).select(
        "group_id", "batch_id", "topic", "partition", "next_offset", "committed_at")


def unread_messages(positions: DataFrame, log_ends: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per query, topic and partition: next offset to read, the log's end and how far it is behind.

    ``subscriptions`` names every topic that each ``group_id`` reads.
    """
    reached = positions.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("reached"))
    position = F.coalesce("reached", F.lit(0))
    return subscriptions.join(log_ends, "topic").join(reached, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", position.cast("long").alias("position"), "log_end", (F.col("log_end") - position).alias("lag"))
