"""Data quality check types and a runner that evaluates them in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmill.operators.joins import semi_join
from deckmill.operators.spread import apply_by_key

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A constraint on a model column. `severity` is the status when violated: fail or warn."""

    name: ClassVar[str]
    model: str
    column: str
    severity: str = field(default="fail", kw_only=True)

    @property
    def models(self) -> tuple[str, ...]:
        """Names of the models that the check reads."""
        return (self.model,)

    def violating_rows(self, models: Models) -> DataFrame:
        """Return the model rows that violate the constraint, with all columns."""
        raise NotImplementedError


class RowCheck(Check):
    """A check evaluated independently for each row."""

    def offends(self) -> Column:
        raise NotImplementedError

    def violating_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.offends())


class NotNull(RowCheck):
    name = "not_null"

    def offends(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every non-null value is in `values`."""

    name = "accepted_values"
    values: tuple[str, ...]

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class KeyCheck(Check):
    """A check on rows grouped by the comma-separated key columns in `column`.

    A task scanning a stored fact table would hold millions of IDs in memory. Set `many_keys` to
    count them in tasks of bounded size instead; the model should then be cheap to read.
    """

    # SQL aggregate expression that counts violations across the groups.
    violations: ClassVar[str]
    many_keys: bool = field(default=False, kw_only=True, compare=False)

    @property
    def key(self) -> list[str]:
        return self.column.split(",")

    def groups(self, models: Models, *aggregates: Column) -> DataFrame:
        """Return each key with its `_rows` count, any extra aggregates and an `offends` flag.

        Rows are aggregated first, so a hot key contributes only one row to later stages.
        """

        def count_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(F.expr("count(*) AS _rows"), *aggregates)

        model = models[self.model]
        groups = (
            apply_by_key(count_by_key, self.key, model)
            if self.many_keys
            else count_by_key(model)
        )
        return self.judge(groups, models)

    def judge(self, groups: DataFrame, models: Models) -> DataFrame:
        raise NotImplementedError

    def violating_rows(self, models: Models) -> DataFrame:
        violating_keys = self.groups(models).filter("offends").select(*self.key)
        return semi_join(models[self.model], violating_keys)


class Unique(KeyCheck):
    """Check that non-null values are unique. Each duplicated value counts as one violation."""

    name = "unique"
    violations = "count_if(offends)"

    def judge(self, groups: DataFrame, models: Models) -> DataFrame:
        return groups.selectExpr(
            "*", f"_rows > 1 AND {self.column} IS NOT NULL AS offends"
        )


class UniqueCombination(Unique):
    """Check that a composite key is unique, treating nulls as equal."""

    name = "unique_combination"

    def judge(self, groups: DataFrame, models: Models) -> DataFrame:
        return groups.selectExpr("*", "_rows > 1 AS offends")


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Check that every non-null foreign key exists in the `parent` column of the same name."""

    name = "relationships"
    violations = "sum(_rows) FILTER (WHERE offends)"
    parent: str

    @property
    def models(self) -> tuple[str, ...]:
        return (self.model, self.parent)

    def judge(self, groups: DataFrame, models: Models) -> DataFrame:
        parent_keys = (
            models[self.parent].selectExpr(self.column, "true AS found").distinct()
        )
        is_orphan = F.expr(f"{self.column} IS NOT NULL AND found IS NULL")
        return groups.join(parent_keys, self.column, "left").withColumn(
            "offends", is_orphan
        )


def run_checks(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `rows_checked`, `violations` and `status`.

    A failing check does not stop the others. All row checks on a model share a single scan with
    one of its key checks.
    """
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    reports = [
        df
        for name, group in by_model.items()
        for df in _plan_scans(models, name, group)
    ]
    return reduce(DataFrame.union, reports).selectExpr(
        "model_name",
        "column_name",
        "check_name",
        "rows_checked",
        "violations",
        "if(violations = 0, 'pass', severity) AS status",
    )


def _plan_scans(models: Models, model: str, checks: Sequence[Check]) -> list[DataFrame]:
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    first_key_check, *rest = [
        check for check in checks if isinstance(check, KeyCheck)
    ] or [None]
    separate_scans = [_run_single_scan(models, model, [], check) for check in rest]
    return [
        _run_single_scan(models, model, row_checks, first_key_check),
        *separate_scans,
    ]


def _run_single_scan(
    models: Models,
    model: str,
    row_checks: Sequence[RowCheck],
    key_check: KeyCheck | None,
) -> DataFrame:
    aliases = {check: f"_offends_{index}" for index, check in enumerate(row_checks)}
    counts = [
        F.count_if(check.offends()).alias(alias) for check, alias in aliases.items()
    ]
    violation_exprs: dict[Check, str] = {
        check: f"sum({alias})" for check, alias in aliases.items()
    }
    if key_check is None:
        return _build_report(
            models[model].agg(F.expr("count(*) AS _rows"), *counts), violation_exprs
        )
    violation_exprs[key_check] = key_check.violations
    return _build_report(key_check.groups(models, *counts), violation_exprs)


def _build_report(groups: DataFrame, violation_exprs: Mapping[Check, str]) -> DataFrame:
    """Build one report row per check by evaluating its aggregate expression over `groups`."""
    report_structs = ", ".join(
        f"struct('{check.model}' AS model_name, '{check.column}' AS column_name,"
        f" '{check.name}' AS check_name, '{check.severity}' AS severity,"
        f" coalesce({count_expr}, 0) AS violations, coalesce(sum(_rows), 0) AS rows_checked)"
        for check, count_expr in violation_exprs.items()
    )
    return groups.agg(F.expr(f"array({report_structs}) AS lines")).selectExpr(
        "inline(lines)"
    )


def passed(report: DataFrame) -> bool:
    """Return True if no check in the report failed. Warnings do not count as failures."""
    return report.filter("status = 'fail'").isEmpty()
