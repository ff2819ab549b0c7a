"""Declarative data tests.

Each check returns the offending rows (or values with counts); a test passes
when it returns nothing.  ``run_checks`` evaluates a whole rule list and
reports one row per rule.  Row-level rules on one table (not null, bounds,
accepted values) are fused into a single aggregation over that table, so a
suite of many rules costs one scan per table plus one aggregate per
uniqueness rule and one anti-join per relationship.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from edumart.functions.calendar import ts_literal


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (empty or blank text is not null)."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by two or more rows, with ``n`` = their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values outside ``values`` (exact comparison), as ``value`` with row count ``n``."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def relationships(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field_`` (a left anti-join)."""
    keys = parent.select(F.col(field_).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti")


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, field_: str) -> DataFrame:
    """Distinct orphan values of ``column`` with ``n`` = child rows holding each."""
    return relationships(child, column, parent, field_).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def at_least(df: DataFrame, column: str, bound) -> DataFrame:
    """Non-null values below ``bound`` (inclusive bound), one row per offending row, as ``value_field``."""
    return df.filter(F.col(column) < F.lit(bound)).select(F.col(column).alias("value_field"))


def greater_than(df: DataFrame, column: Column | str, bound: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose non-null ``column`` is at or below ``bound`` (a value or another column).

    Asserts ``column > bound``; ``keep`` names columns returned beside ``value_field``.
    """
    value = _c(column)
    limit = _c(bound) if isinstance(bound, (Column, str)) else F.lit(bound)
    return df.filter(value <= limit).select(*keep, value.alias("value_field"))


@dataclass(frozen=True)
class Rule:
    """One declared data test: ``check`` is not_null, unique, accepted_values,
    relationships, at_least or greater_than.  ``only`` is a condition on the
    rows that a uniqueness rule looks at."""

    table: str
    column: str
    check: str
    arg: object = None
    parent: tuple[str, str] | None = field(default=None)
    only: str | None = None


REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("check_name", StringType()),
    StructField("failures", LongType()),
    StructField("status", StringType()),
])


def _status(failures: Column) -> Column:
    return F.when(failures.isNull(), F.lit("error")).when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _row_rule_expr(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.check == "not_null":
        return F.count_if(c.isNull())
    if rule.check == "at_least":
        return F.count_if(c < F.lit(rule.arg))
    if rule.check == "greater_than":
        bound = F.col(rule.arg) if isinstance(rule.arg, str) else F.lit(rule.arg)
        return F.count_if(c <= bound)
    if rule.check == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(rule.arg)))
    raise ValueError(rule.check)


ROW_CHECKS = ("not_null", "at_least", "greater_than", "accepted_values")


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule: table_name, column_name, check_name, failures, status.

    A rule naming a missing table or column reports ``error`` (null failures)
    and the other rules still run.
    """
    parts: list[DataFrame] = []
    errors: list[tuple] = []

    def missing(rule: Rule) -> bool:
        df = tables.get(rule.table)
        if df is None or rule.column not in df.columns:
            return True
        if rule.check == "greater_than" and isinstance(rule.arg, str) and rule.arg not in df.columns:
            return True
        if rule.check == "relationships":
            ptable, pcol = rule.parent
            return ptable not in tables or pcol not in tables[ptable].columns
        return False

    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if missing(rule):
            errors.append((rule.table, rule.column, rule.check, None, "error"))
        elif rule.check in ROW_CHECKS:
            by_table.setdefault(rule.table, []).append(rule)
        elif rule.check == "unique":
            rows = tables[rule.table].where(rule.only) if rule.only else tables[rule.table]
            failures = unique(rows, rule.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
                                         F.lit("unique").alias("check_name"), F.col("failures").cast("long")))
        elif rule.check == "relationships":
            ptable, pcol = rule.parent
            # Rows are counted per value first, so a value with very many rows is one row in the join.
            counts = tables[rule.table].groupBy(rule.column).agg(F.count(F.lit(1)).alias("n"))
            orphans = relationships(counts, rule.column, tables[ptable], pcol)
            failures = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
            parts.append(failures.select(F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
                                         F.lit("relationships").alias("check_name"), F.col("failures").cast("long")))
        else:
            raise ValueError(f"unknown check {rule.check!r}")

    for table, table_rules in by_table.items():
        # All row-level rules of a table in one pass over it.
        aggs = [_row_rule_expr(r).alias(f"r{i}") for i, r in enumerate(table_rules)]
        wide = tables[table].agg(*aggs)
        stack = F.array(*[
            F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check_name"),
                     F.col(f"r{i}").cast("long").alias("failures"))
            for i, r in enumerate(table_rules)
        ])
        parts.append(wide.select(F.explode(stack).alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", "r.check_name", "r.failures"))

    report = None
    for p in parts:
        report = p if report is None else report.unionByName(p)
    if errors:
        err = spark.createDataFrame(errors, REPORT_SCHEMA).drop("status")
        report = err if report is None else report.unionByName(err)
    if report is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report.select("table_name", "column_name", "check_name", "failures", _status(F.col("failures")).alias("status"))


def freshness(spark: SparkSession, tables: Mapping[str, DataFrame], fields: Mapping[str, str],
              as_of: dt.datetime | str) -> DataFrame:
    """Per source: its load-time column, the column's latest value and its age in whole seconds at ``as_of``."""
    when = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    as_of_lit = ts_literal(when)
    out = None
    for name, df in tables.items():
        col = fields[name]
        one = df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("max_loaded_at")).select(
            F.lit(name).alias("table_name"),
            F.lit(col).alias("loaded_at_field"),
            "max_loaded_at",
            F.timestamp_diff("SECOND", F.col("max_loaded_at"), as_of_lit).cast("long").alias("age_seconds"),
        )
        out = one if out is None else out.unionByName(one)
    return out
