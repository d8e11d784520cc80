"""Command line for the scheduled jobs.

    python -m orderlake ingest    --orders SRC --shipments SRC --root OUT [--format kafka] [--bounded]
    python -m orderlake refresh   --history P --fulfillment P --target OUT [--now ISO]
    python -m orderlake export    --marts P --root OUT [--run-date YYYY-MM-DD]
    python -m orderlake replicate --live P --marts P --target OUT [--now ISO]
    python -m orderlake backfill  --csv P --bronze OUT --rejects OUT [--event-time ISO]
    python -m orderlake produce   --csv P --orders-log OUT --shipments-log OUT [--event-time ISO]
    python -m orderlake compact   --live P
    python -m orderlake quarantine --history P --fulfillment P

Paths may be any Hadoop-compatible URI. With ``--format kafka`` the sources are
bootstrap server lists. Checkpoints go below ``--root``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from orderlake.operators import quality
from orderlake.plans import jobs, upkeep
from orderlake.schemas import DEAD_LETTER_TOPIC, LIVE_METRIC_KEYS, ORDERS_TOPIC, SHIPMENTS_TOPIC
from orderlake.session import build_session
from orderlake.sinks.tables import VersionedTable
from orderlake.sources.files import read_sales_csv
from orderlake.sources.messages import read_topic_stream
from orderlake.sources.tables import read_bronze_fulfillment, read_bronze_orders, read_keyed_table
from orderlake.streaming import queries as sq
from orderlake.streaming.progress import ProgressRecorder


def _instant(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="job", required=True)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--orders", required=True)
    ingest.add_argument("--shipments", required=True)
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--format", default="parquet")
    ingest.add_argument("--bounded", action="store_true")
    ingest.add_argument("--trigger", default="10 seconds")
    ingest.add_argument("--state-partitions", type=int, default=None)
    refresh = sub.add_parser("refresh")
    export = sub.add_parser("export")
    replicate = sub.add_parser("replicate")
    refresh.add_argument("--history", required=True)
    refresh.add_argument("--fulfillment", required=True)
    for p in (export, replicate):
        p.add_argument("--marts", required=True, help="the target that refresh publishes to")
    refresh.add_argument("--target", required=True)
    refresh.add_argument("--now")
    export.add_argument("--root", required=True)
    export.add_argument("--run-date", default=dt.date.today().isoformat())
    replicate.add_argument("--live", required=True)
    replicate.add_argument("--target", required=True)
    replicate.add_argument("--now")
    backfill = sub.add_parser("backfill")
    backfill.add_argument("--csv", required=True)
    backfill.add_argument("--bronze", required=True)
    backfill.add_argument("--rejects", required=True)
    backfill.add_argument("--event-time")
    produce = sub.add_parser("produce")
    produce.add_argument("--csv", required=True)
    produce.add_argument("--orders-log", required=True)
    produce.add_argument("--shipments-log", required=True)
    produce.add_argument("--event-time")
    quarantine = sub.add_parser("quarantine")
    quarantine.add_argument("--history", required=True)
    quarantine.add_argument("--fulfillment", required=True)
    compact = sub.add_parser("compact")
    compact.add_argument("--live", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"orderlake-{args.job}")
    if args.job == "ingest":
        orders = read_topic_stream(spark, args.orders, ORDERS_TOPIC, fmt=args.format)
        ships = read_topic_stream(spark, args.shipments, SHIPMENTS_TOPIC, fmt=args.format)
        live = VersionedTable(os.path.join(args.root, "live_metrics"), LIVE_METRIC_KEYS)
        trigger = sq.BOUNDED if args.bounded else {"processingTime": args.trigger}
        dlq_format, dlq_options = "parquet", None
        if args.format == "kafka":
            dlq_format = "kafka"
            dlq_options = {"kafka.bootstrap.servers": args.orders, "topic": DEAD_LETTER_TOPIC}
        with ProgressRecorder(spark, os.path.join(args.root, "progress")):
            running = sq.start_ingest_job(orders, ships, args.root, live, os.path.join(args.root, "checkpoints"),
                                          dead_letter_format=dlq_format, dead_letter_options=dlq_options,
                                          trigger=trigger, partitions=args.state_partitions)
            (sq.await_all if args.bounded else sq.await_any_failure)(running)
    elif args.job == "refresh":
        report = jobs.refresh(spark, read_bronze_orders(spark, args.history),
                              read_bronze_fulfillment(spark, args.fulfillment), args.target,
                              _instant(args.now), os.path.join(args.target, "_staging"))
        report.show(truncate=False)
        return 0 if quality.gate_passed(report) else 1
    elif args.job == "export":
        jobs.export_marts(spark, jobs.published_marts(spark, args.marts), args.root, dt.date.fromisoformat(args.run_date))
    elif args.job == "replicate":
        live = read_keyed_table(spark, args.live, LIVE_METRIC_KEYS)
        jobs.replicate(spark, live, jobs.published_marts(spark, args.marts), args.target, _instant(args.now)).show()
    elif args.job == "backfill":
        jobs.backfill(read_sales_csv(spark, args.csv), args.bronze, args.rejects, _instant(args.event_time))
    elif args.job == "quarantine":
        upkeep.quarantine(spark, args.history, args.fulfillment)
    elif args.job == "compact":
        VersionedTable(args.live, LIVE_METRIC_KEYS).compact(spark)
    elif args.job == "produce":
        jobs.produce(spark, read_sales_csv(spark, args.csv), args.orders_log, args.shipments_log,
                     _instant(args.event_time))
    return 0


if __name__ == "__main__":
    sys.exit(main())
