"""Replay stored topics into message logs in broker-time order, slice by slice.

Watermarks only move between micro-batches, so how late rows are treated depends on
where batch boundaries fall. Replaying a topic in ``slices`` equal spans of broker
time, with one bounded streaming run per slice on the same checkpoint, reproduces
the arrival order the topic recorded and gives real micro-batch boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F, types as T

from orderlake.sinks.tables import write_messages_as_is


def broker_time_span(topics: dict[str, DataFrame]) -> tuple[int, int]:
    """Earliest and latest broker time over all topics, in epoch microseconds."""
    bounds = None
    for df in topics.values():
        row = df.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).first()
        if row["lo"] is None:
            continue
        bounds = (row["lo"], row["hi"]) if bounds is None else (min(bounds[0], row["lo"]), max(bounds[1], row["hi"]))
    return bounds or (0, 0)


def replay_in_slices(topics: dict[str, DataFrame], log_root: str, slices: int,
                     after_slice: Callable[[int], None]) -> None:
    """Append each topic's rows to ``<log_root>/<topic>`` one broker-time slice at a time,
    calling ``after_slice(k)`` once slice ``k`` of every topic is published.

    Each topic is read once and staged partitioned by slice number; publishing a slice
    then reads only that slice's partition.
    """
    lo, hi = broker_time_span(topics)
    width = max(1, (hi - lo) // slices + 1)
    staged = {}
    for name, df in topics.items():
        path = os.path.join(log_root, "_staged", name)
        slice_no = F.floor((F.unix_micros("timestamp") - F.lit(lo)) / F.lit(width)).cast("int")
        df.withColumn("slice", slice_no).write.mode("overwrite").partitionBy("slice").parquet(path)
        schema = T.StructType([*df.schema.fields, T.StructField("slice", T.IntegerType())])
        staged[name] = df.sparkSession.read.schema(schema).parquet(path)
    for k in range(slices):
        for name, df in staged.items():
            write_messages_as_is(df.filter(F.col("slice") == k), os.path.join(log_root, name))
        after_slice(k)
