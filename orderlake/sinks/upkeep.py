"""Upkeep of stored history: few files for each date, each exact copy once, faulty rows set aside."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.operators.quality import Check, broken_checks
from orderlake.sinks.tables import unsorted_writes
from orderlake.sources.tables import QUARANTINED, RECORD, HistoryFiles

ROWS_PER_FILE = 4_000_000
#: Rows that a task holds in memory to find copies among them.
ROWS_COMPARED = 250_000


def distinct_events(events: DataFrame, count: int, rows_compared: int = ROWS_COMPARED) -> DataFrame:
    """Of ``count`` events, each exact copy once, compared in tasks of about ``rows_compared`` rows.

    Equal rows share an event id and so a task.
    """
    return events.repartition(1 + count // rows_compared, "event_id").dropDuplicates()


def compact_order_history(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> list:
    """Rewrite every date that gained files since the last upkeep; returns these dates.

    Of rows equal in every column one stays. The new files count from the moment their record
    is written, so readers see a date's old files or its new ones. Streams may append
    meanwhile: what they add is not in the record and stays. Replaced files are left on disk,
    unread, for readers that began before.
    """
    files = HistoryFiles(path)
    replaced, rewrites = files.record(spark)
    appended = files.read_appended(spark, replaced)
    if not appended:
        return []
    dates = {row["event_date"] for row in reduce(DataFrame.unionByName, appended).select("event_date").distinct().collect()}
    tidied = {date: rewrite for date, rewrite in rewrites.items() if date in dates}
    rows = reduce(DataFrame.unionByName, appended + files.read_tidied(spark, tidied))
    counts = dict(rows.groupBy("event_date").count().collect())
    rewrite = uuid.uuid4().hex[:12]
    # Files may hold far more rows than a task can compare in memory, so they are filled in a second step.
    parts = F.create_map(*[F.lit(v) for date, n in counts.items() for v in (date, 1 + n // rows_per_file)])
    kept = distinct_events(rows, sum(counts.values())).withColumn("part", F.pmod(F.xxhash64("event_id"), parts[F.col("event_date")]))
    with unsorted_writes(spark):
        (kept.repartition("event_date", "part").drop("part").withColumn("rewrite", F.lit(rewrite))
         .write.mode("append").partitionBy("event_date", "rewrite").parquet(os.path.join(files.upkeep, "orders")))
    switch_files(spark, files, rewrite, replaced.union(*(part.inputFiles() for part in appended)),
                 {**rewrites, **dict.fromkeys(counts, rewrite)})
    return sorted(counts)


def switch_files(spark: SparkSession, files: HistoryFiles, rewrite: str, replaced: set[str], rewrites: dict) -> None:
    """Let ``rewrites`` count, a rewrite for each date, in place of the ``replaced`` files, all at once."""
    rows = [(name, None, None) for name in sorted(replaced)] + [(None, date, name) for date, name in rewrites.items()]
    spark.createDataFrame(rows, "replaced string, event_date date, rewrite string").coalesce(1).write.parquet(
        os.path.join(files.upkeep, RECORD + rewrite))
    files.journal.add(spark, RECORD + rewrite)


def quarantine_rows(spark: SparkSession, files: HistoryFiles, checks: list[Check]) -> list:
    """Move every row that fails a row test among ``checks`` out of history; returns the dates it had.

    Such rows are kept whole with their reasons (``HistoryFiles.read_quarantined``). They leave
    history and enter quarantine with the same record, so a run stopped before it has moved
    nothing. Repeated rows are moved or kept each. Only dates with failing rows are rewritten,
    task by task without a shuffle; history must be partitioned by ``event_date``.
    """
    replaced, rewrites = files.record(spark)
    appended = files.read_appended(spark, replaced)
    rows = reduce(DataFrame.unionByName, appended + files.read_tidied(spark, rewrites), spark.createDataFrame([], files.schema))
    failed = F.col("reasons") != ""
    tested = rows.withColumn("reasons", F.array_join(broken_checks(checks), ","))
    staying = {date: kept for date, kept, moved in tested.groupBy("event_date").agg(
        F.count_if(~failed), F.count_if(failed)).collect() if moved}
    if not staying:
        return []
    names = [name for part in appended for name in part.inputFiles()]
    if loose := [name for name in names if "/event_date=" not in name]:
        raise ValueError(f"history is not partitioned by event_date: {loose[0]}")
    rewrite = uuid.uuid4().hex[:12]
    with unsorted_writes(spark):
        (tested.filter(F.col("event_date").isin(list(staying)))
         .withColumn("rewrite", F.when(failed, QUARANTINED + rewrite).otherwise(rewrite))
         .write.mode("append").partitionBy("event_date", "rewrite").parquet(os.path.join(files.upkeep, "orders")))
    moved = {name for name in names if any(f"/event_date={date}/" in name for date in staying)}
    untouched = {date: name for date, name in rewrites.items() if date not in staying}
    switch_files(spark, files, rewrite, replaced | moved, {**untouched, **{date: rewrite for date, kept in staying.items() if kept}})
    return sorted(staying)
