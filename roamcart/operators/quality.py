"""Declarative data checks that report failure counts instead of failing rows.

A check names a table, a rule and a column; running a suite gives one row per
check with its failure count, severity and outcome (`pass`, or the severity).
Row-level rules of one table (not-null, expressions) are answered by a single
aggregate over that table; uniqueness, accepted values and relationships each
need one grouping or anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = ("table_name string, check_name string, column_name string, failures bigint, "
                 "severity string, outcome string")


@dataclass(frozen=True)
class Check:
    """One declared check.

    rule: `unique`, `not_null`, `accepted_values`, `relationships` or `expression`.
    column: the tested column. expression: SQL predicate for `expression`
    checks. values: accepted values. parent/parent_field: the referenced table
    and column for `relationships`. where: optional SQL filter for the rows in
    scope. severity: `error` or `warn`.
    """

    table: str
    rule: str
    column: str
    severity: str = "error"
    expression: str | None = None
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None
    where: str | None = None


def _scope(df: DataFrame, check: Check) -> DataFrame:
    return df.where(F.expr(check.where)) if check.where else df


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside `values`, with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).count())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL `col` that matches no parent `field`."""
    p = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(p, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_expression(df: DataFrame, predicate: str, where: str | None = None) -> DataFrame:
    """Rows in scope where `predicate` is false; NULL passes."""
    scoped = df.where(F.expr(where)) if where else df
    return scoped.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def _row_level_failures(df: DataFrame, checks: list[tuple[int, Check]]) -> Column:
    return [
        (F.count_if(F.col(c.column).isNull()) if c.rule == "not_null"
         else F.count_if(~F.coalesce(F.expr(c.expression), F.lit(True))
                         & (F.expr(c.where) if c.where else F.lit(True))))
        .cast("bigint").alias(f"_f{i}")
        for i, c in checks
    ]


def failed_rules(checks: Sequence[Check]) -> Column:
    """The row-level checks that a row fails, as an array of `column: rule`.

    Checks that need other rows (`unique`, `relationships`) are passed over. NULL
    passes all but `not_null`.
    """
    def fails(c: Check) -> Column:
        if c.rule == "not_null":
            return F.col(c.column).isNull()
        holds = F.col(c.column).isin(list(c.values)) if c.rule == "accepted_values" else F.expr(c.expression)
        return ~F.coalesce(holds, F.lit(True))

    return F.array_compact(F.array(*[
        F.when(fails(c) & (F.expr(c.where) if c.where else F.lit(True)), F.lit(f"{c.column}: {c.rule}"))
        for c in checks if c.rule in ("not_null", "accepted_values", "expression")]))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run `checks` against named `tables`; one report row per check, in check order."""
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    # Not-null and expression checks: one aggregate per table, then one row per check.
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.rule in ("not_null", "expression"):
            by_table.setdefault(c.table, []).append((i, c))
    for table, items in by_table.items():
        agg = tables[table].agg(*_row_level_failures(tables[table], items))
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("_order"), F.col(f"_f{i}").alias("failures")) for i, _ in items
        ])).alias("_r")).select("_r._order", "_r.failures")
        parts.append(stacked)
    for i, c in enumerate(checks):
        df = _scope(tables.get(c.table), c) if c.rule not in ("not_null", "expression") else None
        if c.rule == "unique":
            n = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
        elif c.rule == "accepted_values":
            n = check_accepted_values(df, c.column, c.values).agg(F.count(F.lit(1)).alias("failures"))
        elif c.rule == "relationships":
            parent = tables[c.parent]
            n = check_relationships(df, c.column, parent, c.parent_field or c.column).agg(
                F.count(F.lit(1)).alias("failures"))
        elif c.rule in ("not_null", "expression"):
            continue
        else:
            raise ValueError(f"unknown rule {c.rule!r}")
        parts.append(n.select(F.lit(i).alias("_order"), F.col("failures").cast("bigint")))
    meta = spark.createDataFrame(
        [(i, c.table, c.rule, c.column, c.severity) for i, c in enumerate(checks)],
        "_order int, table_name string, check_name string, column_name string, severity string")
    counts = reduce(DataFrame.unionByName, parts)
    report = meta.join(F.broadcast(counts), "_order", "left")
    return (report
            .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
            .withColumn("outcome", F.when(F.col("failures") == 0, F.lit("pass"))
                        .otherwise(F.col("severity")))
            .orderBy("_order")
            .select("table_name", "check_name", "column_name", "failures", "severity", "outcome"))
