"""Data-quality checks over stored history and the marts.

Each check is one pair of aggregate expressions (elements examined, unexpected
elements), so a whole suite runs as a single aggregation over one scan and is then
reshaped to one row per check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.schemas import ORDER_PRIORITIES, REGIONS, SALES_CHANNELS

REPORT_COLUMNS = ["check", "column", "element_count", "unexpected_count", "success"]


@dataclass(frozen=True)
class Check:
    """A test of a table as two aggregates; ``fails`` marks the single rows that break it, if it tests rows."""
    check: str
    column: str
    elements: Column
    unexpected: Column
    fails: Column | None = None


def _row_check(check: str, column: str, elements: Column, fails: Column) -> Check:
    return Check(check, column, elements, F.count_if(fails), F.coalesce(fails, F.lit(False)))


def expect_row_count(minimum: int = 1) -> Check:
    """The table has at least ``minimum`` rows."""
    n = F.count(F.lit(1))
    return Check("row_count", "*", n, F.when(n >= minimum, F.lit(0)).otherwise(F.lit(1)))


def expect_not_null(column: str) -> Check:
    """Every row has a value in ``column``."""
    return _row_check("not_null", column, F.count(F.lit(1)), F.col(column).isNull())


def expect_between(column: str, minimum: float = 0) -> Check:
    """Non-null values are at least ``minimum`` (NaN is not below it)."""
    return _row_check("between", column, F.count(column), F.col(column) < minimum)


def expect_in_set(column: str, values: tuple[str, ...]) -> Check:
    """Non-null values are among ``values``, matched exactly."""
    return _row_check("in_set", column, F.count(column), ~F.col(column).isin(*values))


def expect_pair_order(earlier: str, later: str) -> Check:
    """Among rows with both values, ``later >= earlier``."""
    both = F.col(earlier).isNotNull() & F.col(later).isNotNull()
    return _row_check("pair_order", later, F.count_if(both), F.col(later) < F.col(earlier))


def bronze_checks() -> list[Check]:
    """The 13 checks of the hourly gate, in report order."""
    return [
        expect_row_count(1),
        *[expect_not_null(c) for c in ("order_id", "region", "units_sold", "unit_price", "total_revenue")],
        *[expect_between(c, 0) for c in ("units_sold", "unit_price", "total_revenue")],
        expect_in_set("region", REGIONS),
        expect_in_set("sales_channel", SALES_CHANNELS),
        expect_in_set("order_priority", ORDER_PRIORITIES),
        expect_pair_order("order_date", "ship_date"),
    ]


def broken_checks(checks: list[Check]) -> Column:
    """The row tests among ``checks`` that a row fails, as sorted text ``check:column``."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(c.fails, F.lit(f"{c.check}:{c.column}")) for c in checks if c.fails is not None])))


def _report(aggregated: DataFrame, checks: list[Check], keys: list[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(c.check).alias("check"), F.lit(c.column).alias("column"),
                 F.col(f"e{i}").cast("bigint").alias("element_count"),
                 F.col(f"u{i}").cast("bigint").alias("unexpected_count"))
        for i, c in enumerate(checks)
    ])
    return (aggregated.select(*keys, F.inline(rows))
            .withColumn("success", F.col("unexpected_count") == 0)
            .select(*keys, *REPORT_COLUMNS))


def _aggregates(checks: list[Check]) -> list[Column]:
    cols = []
    for i, c in enumerate(checks):
        cols += [c.elements.alias(f"e{i}"), c.unexpected.alias(f"u{i}")]
    return cols


def quality_report(df: DataFrame, checks: list[Check] | None = None) -> DataFrame:
    """One row per check over the whole of ``df``: one scan, one aggregation."""
    checks = checks or bronze_checks()
    return _report(df.agg(*_aggregates(checks)), checks, [])


def quality_by_partition(df: DataFrame, partition: str = "event_date",
                         checks: list[Check] | None = None) -> DataFrame:
    """The same checks for every value of ``partition`` at once."""
    checks = checks or bronze_checks()
    return _report(df.groupBy(partition).agg(*_aggregates(checks)), checks, [partition])


def expect_fresh(now: dt.datetime, max_age: str = "6 hours", column: str = "event_ts") -> Check:
    """Fails when there are no rows or the newest ``column`` is more than ``max_age`` before ``now``."""
    n = F.count(F.lit(1))
    too_old = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {max_age}") > F.max(column)
    return Check("freshness", column, n, F.when(n == 0, F.lit(1)).when(too_old, F.lit(1)).otherwise(F.lit(0)))


def check_freshness(df: DataFrame, now: dt.datetime, max_age: str = "6 hours",
                    column: str = "event_ts") -> DataFrame:
    """One report row: fails when ``df`` is empty or its newest ``column`` is older than ``max_age``."""
    return quality_report(df, [expect_fresh(now, max_age, column)])


def gate_passed(report: DataFrame) -> bool:
    """True when every check of a report succeeded (only one boolean reaches the driver)."""
    return bool(report.agg(F.coalesce(F.bool_and("success"), F.lit(False)).alias("ok")).first()["ok"])


def mart_null_keys(mart: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Not-null tests on a mart's key columns: nulls found per column."""
    counts = mart.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    rows = F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("bigint").alias("null_rows")) for k in keys])
    return (counts.select(F.inline(rows))
            .select(F.lit(name).alias("mart"), "column", "null_rows",
                    (F.col("null_rows") == 0).alias("passed")))


def key_text(keys: tuple[str, ...]) -> Column:
    """Key values joined by '|', a null written as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def duplicate_keys(mart: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """Keys that occur in more than one row (nulls equal), with their count ``n``."""
    return (mart.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(name).alias("mart"), key_text(keys).alias("key_text"), "n"))


def duplicate_event_ids(history: DataFrame, key: str = "event_id") -> DataFrame:
    """Event ids stored more than once, with their rows and distinct full rows.

    First the repeated ids are found from the id column alone (a narrow shuffle after
    map-side counting). Only rows carrying those ids are then grouped by every column
    (null equals null, NaN equals NaN) to count distinct copies, so the wide shuffle
    covers the repeated rows, not the whole history.
    """
    repeated = (history.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1))
    copies = (history.join(repeated.select(key), key, "left_semi")
              .groupBy(*history.columns).agg(F.count(F.lit(1)).alias("copies"))
              .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return repeated.join(copies, key).select(key, F.col("n").cast("bigint").alias("n"), "distinct_rows")


def distinct_history(history: DataFrame, key: str = "event_id") -> DataFrame:
    """History with rows stored more than once kept once.

    Equal rows share an event id, so only rows with a repeated id are compared whole.
    """
    repeated = (history.groupBy(F.col(key).alias("repeated")).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select("repeated"))
    same = F.col(key).eqNullSafe(F.col("repeated"))
    return (history.join(repeated, same, "left_anti")
            .unionByName(history.join(repeated, same, "left_semi").distinct()))


def snapshot_diff(a: DataFrame, b: DataFrame, places: int = 6) -> DataFrame:
    """Rows of ``a`` not matched in ``b`` (side 'a') and of ``b`` not in ``a`` (side 'b').

    A multiset difference both ways; floating values are compared after rounding to
    ``places`` decimals. Two equal builds give no rows.
    """
    def rounded(df: DataFrame) -> DataFrame:
        return df.select([F.round(F.col(f.name), places).alias(f.name)
                          if f.dataType.typeName() in ("double", "float") else F.col(f.name)
                          for f in df.schema.fields])
    ra, rb = rounded(a), rounded(b.select(*a.columns))
    return (ra.exceptAll(rb).select(F.lit("a").alias("side"), "*")
            .unionByName(rb.exceptAll(ra).select(F.lit("b").alias("side"), "*")))
