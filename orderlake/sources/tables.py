"""Stored tables: order and fulfillment history, serving tables and message logs at rest.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``;
stored history may instead be a directory partitioned by ``event_date``. Readers
point Spark at the dataset root, so only committed files are read and filters on
``event_date`` prune whole partitions.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.schemas import BRONZE_FULFILLMENT_SCHEMA, BRONZE_ORDER_SCHEMA
from orderlake.session import use_utc

# How upkeep names its records, and the rewrites that hold what it set aside.
RECORD, QUARANTINED = "_record-", "quarantined-"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def backfill_root(path: str) -> str:
    """Where batch jobs append to the order history at ``path``.

    Of a folder that a stream writes, Spark reads only the files in the stream's own log,
    so other writers need a folder of their own.
    """
    return f"{path.rstrip('/')}_backfill"


def recovered_root(path: str) -> str:
    """Where events recovered from dead letters are kept beside the order history at ``path``."""
    return f"{path.rstrip('/')}_recovered"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store it is."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


class Journal:
    """Records in a folder, of which the newest counts. Each is a single file, so it appears
    whole or not at all. One writer at a time."""

    def __init__(self, path: str, fields: str):
        self.path = path
        self.fields = fields

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"number bigint, {self.fields}"
        return spark.read.schema(schema).json(self.path) if is_stored(spark, self.path) else spark.createDataFrame([], schema)

    def newest(self, spark: SparkSession) -> Row | None:
        return self.read(spark).orderBy(F.desc("number")).first() if is_stored(spark, self.path) else None

    def add(self, spark: SparkSession, *values) -> None:
        last = self.newest(spark)
        number = 0 if last is None else last["number"] + 1
        (spark.createDataFrame([(number, *values)], f"number bigint, {self.fields}").coalesce(1)
         .write.mode("append").json(self.path))


class HistoryFiles:
    """Which files make up the history at ``path``: of orders, or of what ``schema`` describes.

    Streams, backfills and recovered dead letters append files to folders of their own.
    Upkeep replaces some of these by tidier ones in yet another folder; its newest record
    lists the files replaced and, for each date it tidied, which rewrite counts. Rows that a
    rewrite set aside lie beside it and count from the same record on.
    """

    def __init__(self, path: str, schema: StructType = BRONZE_ORDER_SCHEMA):
        self.schema = schema
        self.appended = [path, backfill_root(path), recovered_root(path)]
        self.upkeep = f"{path.rstrip('/')}_upkeep"
        self.journal = Journal(os.path.join(self.upkeep, "_records"), "record string")

    def record(self, spark: SparkSession) -> tuple[set[str], dict]:
        """File names replaced so far, and the counting rewrite of each tidied date."""
        newest = self.journal.newest(spark)
        if newest is None:
            return set(), {}
        rows = spark.read.parquet(os.path.join(self.upkeep, newest["record"])).collect()
        return {r["replaced"] for r in rows if r["replaced"]}, {r["event_date"]: r["rewrite"] for r in rows if r["rewrite"]}

    def read_appended(self, spark: SparkSession, replaced: set[str]) -> list[DataFrame]:
        """What was appended and not replaced since, one DataFrame for each folder that has any."""
        reader = spark.read.schema(self.schema)
        found = []
        for root in self.appended:
            if is_stored(spark, root):
                rows = reader.parquet(root)
                if replaced:
                    files = [file for file in rows.inputFiles() if file not in replaced]
                    rows = spark.read.schema(self.schema).option("basePath", root).parquet(*files) if files else None
                if rows is not None:
                    found.append(rows.select(*self.schema.names))
        return found

    def read_tidied(self, spark: SparkSession, rewrites: dict) -> list[DataFrame]:
        root = os.path.join(self.upkeep, "orders")
        folders = [os.path.join(root, f"event_date={date}", f"rewrite={rewrite}") for date, rewrite in rewrites.items()]
        if not folders:
            return []
        return [spark.read.schema(self.schema).option("basePath", root).parquet(*folders).select(*self.schema.names)]

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows that count at present."""
        replaced, rewrites = self.record(spark)
        parts = self.read_appended(spark, replaced) + self.read_tidied(spark, rewrites)
        return reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], self.schema)])

    def read_quarantined(self, spark: SparkSession) -> DataFrame:
        """The rows set aside so far, whole, with the ``reasons`` why."""
        schema = StructType([*self.schema.fields, StructField("reasons", StringType())])
        root = os.path.join(self.upkeep, "orders")
        if not is_stored(spark, root):
            return spark.createDataFrame([], schema)
        done = [QUARANTINED + row["record"].removeprefix(RECORD) for row in self.journal.read(spark).collect()]
        stored = spark.read.schema(StructType([*schema.fields, StructField("rewrite", StringType())])).parquet(root)
        return stored.filter(F.col("rewrite").isin(done)).select(*schema.names)


def read_bronze_orders(spark: SparkSession, path: str) -> DataFrame:
    """All stored order history at ``path`` (a file or an ``event_date``-partitioned root),
    with the rows backfilled or recovered beside it, and as upkeep last left it."""
    use_utc(spark)
    return HistoryFiles(path).read(spark)


def read_bronze_fulfillment(spark: SparkSession, path: str) -> DataFrame:
    """All stored order-to-shipment durations at ``path``, as upkeep last left them."""
    use_utc(spark)
    return HistoryFiles(path, BRONZE_FULFILLMENT_SCHEMA).read(spark)


def read_serving_table(spark: SparkSession, target: str, name: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Read a serving table (live metrics or a mart) from a folder or a JDBC target."""
    use_utc(spark)
    if fmt == "jdbc":
        return spark.read.format("jdbc").options(**(options or {})).option("dbtable", name).load()
    return spark.read.format(fmt).options(**(options or {})).load(os.path.join(target, name))


def read_keyed_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """A keyed serving table: the newest row per key when ``path`` holds upsert versions
    (as the live-metrics stream writes it), else the table as stored."""
    from orderlake.sinks.tables import VersionedTable
    use_utc(spark)
    stored = spark.read.parquet(path)
    if "version" in stored.columns:
        return VersionedTable(path, keys).read(spark)
    return stored


def latest_partition(df: DataFrame, column: str = "event_date", allow_empty: bool = False) -> DataFrame:
    """Rows of the newest value of ``column``.

    Only the newest value reaches the driver; it is applied as a literal filter so a
    partitioned table reads only that partition. An empty table is an error, unless
    ``allow_empty``, which returns no rows (so a gate can report the failure).
    """
    newest = df.agg(F.max(column).alias("newest")).first()["newest"]
    if newest is None:
        if allow_empty:
            return df.filter(F.lit(False))
        raise ValueError(f"no rows: cannot pick the newest {column}")
    return df.filter(F.col(column) == F.lit(newest))
