"""Order-event analytics on Spark.

Decodes and validates framed order messages, sets bad ones aside with a reason,
keeps per-minute sales metrics, matches orders to shipments, checks stored history
for quality and freshness, and builds, serves and exports daily sales marts.
Every operator is a DataFrame -> DataFrame function that works on batch tables
and, where it makes sense, on Structured Streaming DataFrames.
"""

__version__ = "0.1.0"
