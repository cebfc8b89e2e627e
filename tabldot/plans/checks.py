"""Declared data-quality checks, reported as (check, column, violations, passed) rows.

All checks of a table run in one aggregation pass; the report is a handful of rows, so a
job can read it on the Spark driver and refuse to write when any check fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: A check's name, its column, and what holds for a row that violates it.
Check = tuple[str, str, Column]


def _report(df: DataFrame, checks: list[Check]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"),
                     F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (check, column, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def column_checks(not_null: list[str], accepted: dict[str, list[str]] | None = None) -> list[Check]:
    """Not-null checks, then accepted-values checks (NULLs are left to the not-null checks)."""
    checks = [("not_null", c, F.col(c).isNull()) for c in not_null]
    return checks + [
        ("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(values)) for c, values in (accepted or {}).items()
    ]


def not_null_checks(df: DataFrame, columns: list[str]) -> DataFrame:
    return _report(df, column_checks(columns))


def table_checks(df: DataFrame, not_null: list[str], accepted: dict[str, list[str]]) -> DataFrame:
    return _report(df, column_checks(not_null, accepted))


def write_checked(rows: DataFrame, path: str, checks: list[Check]) -> list[tuple[str, str, int]]:
    """Write ``rows`` to ``path`` and return the checks that failed, with their violations.

    Violations are counted as the rows are written, so nothing is read again for it. A task that
    runs twice may count twice; none are counted only if there are none.
    """
    seen = Observation()
    counts = [F.count_if(condition).alias(f"c{i}") for i, (_, _, condition) in enumerate(checks)]
    rows.observe(seen, *counts).write.mode("overwrite").parquet(path)
    found = seen.get
    return [(check, column, found[f"c{i}"]) for i, (check, column, _) in enumerate(checks) if found.get(f"c{i}")]
