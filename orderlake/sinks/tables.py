"""Batch writers.

Every writer replaces or appends whole Spark outputs through the file commit
protocol, so a retried task or a lost executor never leaves partial files visible.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from orderlake.operators.marts import conform
from orderlake.schemas import BRONZE_ORDER_COLUMNS, MESSAGE_SCHEMA
from orderlake.session import fresh_folder
from orderlake.sources.tables import backfill_root, is_stored


def write_messages(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
                   partitions: int = 8, options: dict[str, str] | None = None) -> None:
    """Publish keyed messages to a topic.

    With ``fmt="kafka"`` the broker assigns partitions and offsets. A Parquet message
    log is written with the log's columns: the partition comes from the key's hash, so one
    key stays in one partition; offsets go on from the partition's end without gaps;
    ``timestamp`` is the write time. One writer at a time may append to a log.
    """
    if fmt == "kafka":
        (messages.select("key", "value").withColumn("topic", F.lit(topic))
         .write.format("kafka").options(**(options or {})).save())
        return
    spark = messages.sparkSession
    keyed = messages.select("key", "value", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"))
    numbered = numbered_rows(keyed, "partition")
    if is_stored(spark, target):
        log = spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(target)
        ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        numbered = numbered.join(ends, "partition", "left").withColumn("number", F.col("number") + F.coalesce("end", F.lit(0)))
    numbered.select("key", "value", F.lit(topic).alias("topic"), "partition", F.col("number").alias("offset"),
                    F.current_timestamp().alias("timestamp")) \
        .write.mode("append").format(fmt).options(**(options or {})).save(target)


def numbered_rows(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with their ``number`` within ``group``, from 0 and without gaps.

    No task sees a whole group: rows are stored first, then each is numbered among those that
    its task stored, and running totals over these blocks are added.
    """
    path = fresh_folder(rows.sparkSession, "numbered-rows")
    rows.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_block", F.shiftright("_id", 33))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (stored.groupBy(group, "_block").agg(F.count("*").alias("_n"))
              .select(group, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy("_id")) - 1
    return (stored.withColumn("_inside", inside).join(before, [group, "_block"])
            .withColumn("number", F.col("_before") + F.col("_inside")).select(*rows.columns, "number"))


def write_messages_as_is(messages: DataFrame, target: str) -> None:
    """Append messages that already carry their log columns (a stored topic) to a Parquet log."""
    messages.select("key", "value", "topic", "partition", "offset", "timestamp") \
        .write.mode("append").parquet(target)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 8):
    """Write partitioned tables without sorting each task's rows by folder first.

    The sort holds a task's rows in memory. Instead up to ``open_files`` folders are written
    side by side; only rows of further ones are sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def append_bronze_orders(valid: DataFrame, path: str) -> None:
    """Append valid order events to the history at ``path``, partitioned by ``event_date``.

    They go to the folder for backfills beside it, which ``read_bronze_orders`` reads too.
    """
    with unsorted_writes(valid.sparkSession):
        valid.select(*BRONZE_ORDER_COLUMNS).write.mode("append").partitionBy("event_date").parquet(backfill_root(path))


def publish_mart(mart: DataFrame, target: str, name: str, schema=None, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
    """Replace a mart whole, in its declared column types.

    For JDBC targets the table is truncated rather than dropped, so its declared
    column types and grants survive.
    """
    out = conform(mart, schema) if schema is not None else mart
    writer = out.write.mode("overwrite").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.option("dbtable", name).option("truncate", "true").save()
    else:
        writer.save(os.path.join(target, name))


def export_snapshot(mart: DataFrame, root: str, name: str, run_date: dt.date) -> str:
    """Write a mart under ``<root>/marts_export/<name>/<run_date>/`` with ``event_date`` as text.

    The folder is replaced, so exporting twice on one date leaves one copy.
    """
    path = os.path.join(root, "marts_export", name, run_date.isoformat())
    cols = [F.date_format("event_date", "yyyy-MM-dd").alias("event_date") if c == "event_date" else F.col(c)
            for c in mart.columns]
    mart.select(cols).write.mode("overwrite").parquet(path)
    return path


def load_snapshot(spark: SparkSession, root: str, name: str, run_date: dt.date, table: str,
                  location: str) -> DataFrame:
    """Load an exported snapshot into a warehouse table, creating or replacing it."""
    path = os.path.join(root, "marts_export", name, run_date.isoformat())
    (spark.read.parquet(path).write.mode("overwrite").format("parquet")
     .option("path", location).saveAsTable(table))
    return spark.table(table)


def replace_counted(df: DataFrame, target: str, name: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> int:
    """Replace table ``name`` at ``target`` with ``df`` and return the rows written.

    The count is an observed metric of the write itself, so the data is read once.
    """
    seen = Observation(f"rows_{name}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt) \
        .options(**(options or {}))
    if fmt == "jdbc":
        writer.option("dbtable", name).option("truncate", "true").save()
    else:
        writer.save(os.path.join(target, name))
    return int(seen.get.get("rows", 0))


class VersionedTable:
    """A keyed table on plain Parquet that supports idempotent upserts.

    Each write lands in its own ``version=<n>`` folder, replacing that folder, so
    replaying a batch rewrites the same rows. Reading keeps, per key, the row of the
    greatest version. ``compact`` folds all versions but the last into one table, after
    which reads skip their folders.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = list(keys)

    def write_version(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"version={version}"))

    def seed(self, df: DataFrame) -> None:
        """Start from existing rows, below every batch version."""
        self.write_version(df, -1)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert new keys and replace the values of existing ones."""
        self.write_version(df, version)

    def first_version(self, spark: SparkSession, checkpoint: str) -> int:
        """The version of a stream's batch 0, kept with the stream's checkpoint.

        Batch ids start again with a new checkpoint. Its versions then follow those
        already stored, so that newer values replace older ones.
        """
        note = os.path.join(checkpoint, "first_version")
        saved = spark.read.schema("version bigint").json(note).first() if is_stored(spark, note) else None
        if saved is not None:
            return saved["version"]
        newest = self._stored(spark).agg(F.max("version")).first()[0] if is_stored(spark, self.path) else None
        first = 0 if newest is None else newest + 1
        spark.createDataFrame([(first,)], "version bigint").write.mode("append").json(note)
        return first

    def _stored(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.parquet(self.path)
        notes = os.path.join(self.path, "_compacted")
        last = None
        if is_stored(spark, notes):
            last = spark.read.schema("version bigint, folder string").json(notes).orderBy(F.desc("version")).first()
        if last is None:
            return stored
        folded = spark.read.parquet(os.path.join(self.path, last["folder"]))
        return stored.filter(F.col("version") > last["version"]).unionByName(folded)

    def _newest_rows(self, stored: DataFrame) -> DataFrame:
        values = [c for c in stored.columns if c not in self.keys and c != "version"]
        newest = F.max_by(F.struct(*values), F.col("version")).alias("row")
        return stored.groupBy(*self.keys).agg(newest).select(*self.keys, "row.*")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._newest_rows(self._stored(spark))

    def read_latest_version(self, spark: SparkSession) -> DataFrame:
        """Rows of the newest version only, for tables rewritten whole on every batch."""
        stored = self._stored(spark)
        newest = stored.agg(F.max("version").alias("v")).first()["v"]
        return stored.filter(F.col("version") == F.lit(newest)).drop("version")

    def compact(self, spark: SparkSession) -> int | None:
        """Fold every version but the last into one table; returns the newest one folded.

        The last version stays as it is, since a stream that was stopped replays its last
        batch. Folded folders stay on disk, unread, for readers that began before.
        """
        stored = self._stored(spark)
        last = stored.agg(F.max("version")).first()[0]
        older = stored.filter(F.col("version") < F.lit(last))
        version = older.agg(F.max("version")).first()[0]
        if version is None:
            return None
        folder = f"_folded-{uuid.uuid4().hex[:12]}"
        self._newest_rows(older).withColumn("version", F.lit(version)).write.parquet(os.path.join(self.path, folder))
        spark.createDataFrame([(version, folder)], "version bigint, folder string").write.mode("append").json(
            os.path.join(self.path, "_compacted"))
        return version
