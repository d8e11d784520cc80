"""Named queries over a folder of tables: each is a function ``(spark, folder) -> DataFrame``.

Tables are read as ``<folder>/<table>.parquet``. Batch queries are lazy; streaming
and sink queries run their job first, in a fresh folder below the shared checkpoint
root, and return what they stored.
"""
