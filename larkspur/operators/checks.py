"""Declarative data checks: not-null, unique and relationships.

Each check returns the offending rows, or, in the report, a count of them.  Counts are
aggregates computed on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.schemas import Check

REPORT_COLUMNS = ("table_name", "column_name", "check_kind", "failures", "passed")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts (column ``occurrences``)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def count_orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Number of child rows whose non-NULL ``column`` has no parent, as one row
    (``failures``).

    The child is first reduced to one row per value with its count, so a value behind
    a large share of the rows reaches the anti-join as a single row.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    missing = per_value.join(keys, F.col("_v") == F.col("_parent_key"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))


def _row(table: str, column: str, kind: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_kind"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_kind, failures, passed.

    Not-null checks on one table share a single aggregate over it.  ``table_name`` is
    the name used in ``tables``.
    """
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            not_null.setdefault(c.table, []).append(c.column)
    for t, cols in not_null.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
        parts.append(counts.select(F.inline(each)).select(
            F.lit(t).alias("table_name"), "column_name", F.lit("not_null").alias("check_kind"), F.col("failures").cast("bigint")
        ))
    for c in checks:
        if c.kind == "not_null":
            continue
        if c.kind == "unique":
            failures = check_unique(tables[c.table], c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "relationships":
            failures = count_orphans(tables[c.table], c.column, tables[c.parent], c.parent_column)
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        parts.append(_row(c.table, c.column, c.kind, failures))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
