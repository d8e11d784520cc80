"""The four ingest queries and the running rejection counts.

Each query has its own checkpoint, so it resumes where it stopped and never loses
or doubles committed output. ``trigger`` is either ``{"availableNow": True}`` for a
bounded run that processes what is available and stops, or
``{"processingTime": "10 seconds"}`` for a continuous run.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators import decode, fulfillment, metrics, validation
from orderlake.schemas import BRONZE_ORDER_COLUMNS, ORDER_SCHEMA_ID, ORDERS_TOPIC, SHIPMENT_SCHEMA_ID, SHIPMENTS_TOPIC
from orderlake.sinks.tables import VersionedTable
from orderlake.streaming.progress import with_positions

BOUNDED = {"availableNow": True}
METRICS_LATENESS = "1 minute"
JOIN_LATENESS = "2 minutes"


@contextmanager
def state_partitions(stream: DataFrame, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A stateful query takes its partition count from ``spark.sql.shuffle.partitions``
    when it starts, and its checkpoint keeps that count for good. Size it to the
    cluster (a few times the executor cores), not to the default of 200.
    """
    if partitions is None:
        yield
        return
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def with_lateness(stream: DataFrame, column: str, delay: str) -> DataFrame:
    """Declare how late rows on ``column`` may arrive before state for them is dropped."""
    return stream.withWatermark(column, delay)


def _classified(messages: DataFrame, schema_id: int) -> DataFrame:
    return validation.classify_orders(decode.decode_orders(messages, schema_id))


def start_bronze_orders(messages: DataFrame, path: str, checkpoint: str,
                        schema_id: int = ORDER_SCHEMA_ID, trigger: dict | None = None,
                        name: str = "bronze_orders") -> StreamingQuery:
    """Append valid order events to stored history as Parquet partitioned by ``event_date``."""
    valid = validation.valid_orders(_classified(messages, schema_id))
    return (valid.select(*BRONZE_ORDER_COLUMNS).writeStream
            .queryName(name).format("parquet").outputMode("append")
            .partitionBy("event_date").option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or BOUNDED)).start())


def start_dead_letters(messages: DataFrame, target: str, checkpoint: str,
                       schema_id: int = ORDER_SCHEMA_ID, fmt: str = "parquet",
                       options: dict[str, str] | None = None, trigger: dict | None = None,
                       name: str = "dead_letters") -> StreamingQuery:
    """Publish every rejected order message as a dead letter keyed by its original key.

    Delivery is at least once: a batch replayed after a failure may publish again.
    """
    letters = validation.dead_letters(validation.rejected_orders(_classified(messages, schema_id)), ORDERS_TOPIC)
    out = validation.dead_letter_messages(letters)
    writer = out.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = writer.format("kafka").options(**(options or {}))
    else:
        writer = writer.format(fmt).option("path", target)
    return writer.trigger(**(trigger or BOUNDED)).start()


def start_live_metrics(messages: DataFrame, table: VersionedTable, checkpoint: str,
                       schema_id: int = ORDER_SCHEMA_ID, size: str = "1 minute",
                       lateness: str = METRICS_LATENESS, trigger: dict | None = None,
                       name: str = "live_metrics", partitions: int | None = None) -> StreamingQuery:
    """Per-minute counts and revenue, emitted for changed windows and upserted by key.

    Update mode emits each changed window's running totals, which replace the stored
    values, so replaying a batch never double counts. Rows arriving after the
    watermark has passed their window's end are dropped by Spark and show in the
    query progress as ``numRowsDroppedByWatermark``.
    """
    valid = validation.valid_orders(_classified(messages, schema_id))
    windows = metrics.live_metrics(with_lateness(valid, "event_ts", lateness), size)
    first = table.first_version(messages.sparkSession, checkpoint)
    with state_partitions(messages, partitions):
        return (windows.writeStream.queryName(name).outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: table.upsert(batch, first + batch_id))
                .trigger(**(trigger or BOUNDED)).start())


def start_fulfillment(orders: DataFrame, shipments: DataFrame, path: str, checkpoint: str,
                      order_schema_id: int = ORDER_SCHEMA_ID, shipment_schema_id: int = SHIPMENT_SCHEMA_ID,
                      lateness: str = JOIN_LATENESS, trigger: dict | None = None,
                      name: str = "fulfillment", partitions: int | None = None) -> StreamingQuery:
    """Join valid orders to shipments within two minutes and append each match's duration.

    Both inputs carry a watermark, so join state is bounded: an order waits for its
    shipment only until the slower input's watermark passes its time bound.
    """
    valid = with_lateness(validation.valid_orders(_classified(orders, order_schema_id)), "event_ts", lateness)
    ships = with_lateness(decode.valid_shipments(shipments, shipment_schema_id), "shipped_ts", lateness)
    matched = fulfillment.fulfillment(fulfillment.match_shipments(valid, ships))
    with state_partitions(orders, partitions):
        return (matched.writeStream.queryName(name).format("parquet").outputMode("append")
                .partitionBy("event_date").option("path", path)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or BOUNDED)).start())


def start_rejection_counts(messages: DataFrame, table: VersionedTable, checkpoint: str,
                           schema_id: int = ORDER_SCHEMA_ID, trigger: dict | None = None,
                           name: str = "rejection_counts", partitions: int | None = None) -> StreamingQuery:
    """Running counts per outcome; the whole table is emitted after every trigger."""
    counts = validation.rejection_summary(_classified(messages, schema_id))
    first = table.first_version(messages.sparkSession, checkpoint)
    with state_partitions(messages, partitions):
        return (counts.writeStream.queryName(name).outputMode("complete")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, batch_id: table.write_version(batch, first + batch_id))
                .trigger(**(trigger or BOUNDED)).start())


def start_ingest_job(orders: DataFrame, shipments: DataFrame, root: str, live: VersionedTable,
                     checkpoint_root: str, dead_letter_format: str = "parquet",
                     dead_letter_options: dict[str, str] | None = None,
                     trigger: dict | None = None, partitions: int | None = None) -> list[StreamingQuery]:
    """The ingest job: stored orders, dead letters, live metrics and fulfillment, as four
    independent queries, each resuming from its own checkpoint below ``checkpoint_root``.

    A ``ProgressRecorder`` around the job keeps their measures and read positions."""
    orders, shipments = with_positions(orders, ORDERS_TOPIC), with_positions(shipments, SHIPMENTS_TOPIC)

    def ckpt(name: str) -> str:
        return f"{checkpoint_root.rstrip('/')}/{name}"

    return [
        start_bronze_orders(orders, f"{root}/bronze_orders", ckpt("bronze_orders"), trigger=trigger),
        start_dead_letters(orders, f"{root}/dead_letters", ckpt("dead_letters"), fmt=dead_letter_format,
                           options=dead_letter_options, trigger=trigger),
        start_live_metrics(orders, live, ckpt("live_metrics"), trigger=trigger, partitions=partitions),
        start_fulfillment(orders, shipments, f"{root}/bronze_fulfillment", ckpt("fulfillment"), trigger=trigger,
                          partitions=partitions),
    ]


def await_any_failure(queries: list[StreamingQuery]) -> None:
    """For continuous runs: block until a query ends; any failure stops the others and is raised."""
    spark = queries[0].sparkSession
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise error


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first failure of any stops the others and is raised."""
    running = list(queries)
    try:
        while running:
            running[0].awaitTermination(1)
            running = [q for q in running if q.isActive]
            for q in queries:
                error = q.exception()
                if error is not None:
                    raise error
    finally:
        for q in running:
            if q.isActive:
                q.stop()


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        operators = progress.get("stateOperators", []) if isinstance(progress, dict) \
            else getattr(progress, "stateOperators", [])
        for op in operators:
            dropped = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) \
                else getattr(op, "numRowsDroppedByWatermark", 0)
            total += int(dropped or 0)
    return total


