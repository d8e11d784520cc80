"""Tables that readers see replaced all at once.

What is published is written to new folders first. One small record then names them, and
from that moment readers find the new state; before it, and after any failure, the old one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.tables import Journal


class Releases:
    """Versions of a set of tables below ``root``, one of which is current."""

    def __init__(self, root: str):
        self.root = root
        self.journal = Journal(os.path.join(root, "_releases"), "folder string")

    def new_folder(self) -> str:
        """Where to write the next release; nobody reads it before it is published."""
        return os.path.join(self.root, f"release-{uuid.uuid4().hex[:12]}")

    def publish(self, spark: SparkSession, folder: str) -> None:
        """Make every table in ``folder`` current at once."""
        self.journal.add(spark, os.path.basename(folder))

    def current(self, spark: SparkSession) -> str | None:
        """The folder last published, or None."""
        newest = self.journal.newest(spark)
        return None if newest is None else os.path.join(self.root, newest["folder"])

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        folder = self.current(spark)
        if folder is None:
            raise ValueError(f"nothing has been published in {self.root}")
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(os.path.join(folder, name))
