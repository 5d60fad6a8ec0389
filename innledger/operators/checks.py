"""Declarative data quality checks and their evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, union_all

Severity = Literal["warn", "error"]


@dataclass(frozen=True)
class Check:
    """A data quality check on one table. `severity` is the status reported when the check fails."""

    name: str
    table: str
    column: str
    severity: Severity

    def outcome(self, failures_expr: str) -> str:
        """Build the SQL struct for this check's report row from its failure count expression."""
        return f"""struct(
            {literal(self.name)} AS check_name, {literal(self.table)} AS table_name,
            {literal(self.column)} AS column_name, {failures_expr} AS failures,
            if({failures_expr} = 0, 'pass', {literal(self.severity)}) AS status)"""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently on each row."""

    violation: str


@dataclass(frozen=True)
class KeyCheck(Check):
    """A check of a column's non-null values for uniqueness or, if `parent` is set, referential integrity."""

    parent: str | None

    def failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Count duplicated values or orphan rows, returning a single row with a `failures` column."""
        non_null_rows = tables[self.table].where(f"{self.column} IS NOT NULL")
        key_counts = aggregate(non_null_rows, [self.column], "count(*) AS rows_cnt")
        if self.parent is None:
            return key_counts.selectExpr("count_if(rows_cnt > 1) AS failures")
        orphans = key_counts.join(
            tables[self.parent].select(self.column).distinct(), self.column, "left_anti"
        )
        return orphans.selectExpr("coalesce(sum(rows_cnt), 0) AS failures")


def not_null(table: str, column: str, severity: Severity = "warn") -> Check:
    """Build a check that counts rows where the column is null."""
    return RowCheck("not_null", table, column, severity, f"{column} IS NULL")


def no_negatives(
    table: str, columns: Sequence[str], severity: Severity = "warn"
) -> Check:
    """Build a check that counts rows where any of the columns is negative."""
    return RowCheck(
        "no_negatives",
        table,
        "*",
        severity,
        " OR ".join(f"{column} < 0" for column in columns),
    )


def unique(table: str, column: str, severity: Severity = "warn") -> Check:
    """Build a check that counts distinct non-null values occurring more than once."""
    return KeyCheck("unique", table, column, severity, None)


def relationships(
    table: str, column: str, parent: str, severity: Severity = "warn"
) -> Check:
    """Build a check that counts rows whose non-null value is missing from the same column of `parent`."""
    return KeyCheck("relationships", table, column, severity, parent)


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each check's failure count and status. All row checks on a table share a single scan."""
    reports = []
    for table in dict.fromkeys(
        check.table for check in checks if isinstance(check, RowCheck)
    ):
        row_checks = [
            check
            for check in checks
            if isinstance(check, RowCheck) and check.table == table
        ]
        counts = ", ".join(f"count_if({check.violation})" for check in row_checks)
        outcomes = ", ".join(
            check.outcome(f"counts[{i}]") for i, check in enumerate(row_checks)
        )
        reports.append(
            tables[table]
            .selectExpr(f"array({counts}) AS counts")
            .selectExpr(f"inline(array({outcomes}))")
        )
    for check in checks:
        if isinstance(check, KeyCheck):
            reports.append(
                check.failures(tables).selectExpr(
                    f"inline(array({check.outcome('failures')}))"
                )
            )
    return union_all(reports)
