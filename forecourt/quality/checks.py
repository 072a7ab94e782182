"""Declarative data quality checks for the staged models."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sets import union_all
from forecourt.schemas import CODE_VALUES, LOOKUP_LISTS, MEASURES, REQUIRED_COLUMNS
from forecourt.sources.scratch import materialize

logger = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A named data quality check on one column of a model."""

    model: str
    column: str
    name: str

    def result(self, failures: Column) -> Column:
        """Build this check's report row as a struct."""
        return F.struct(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            F.lit(self.name).alias("check_name"),
            failures.alias("failures"),
        )


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that counts one failure per row where the predicate is false. Null results pass."""

    holds: Callable[[Column], Column]


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that sums ``failures`` over the column's distinct non-null values.

    The expression can reference ``value`` (cast to string), ``n_rows`` (its row count) and
    ``is_listed`` (whether it exists as an ``id`` in the ``parent`` model).
    """

    failures: Callable[[], Column]
    parent: str | None = None


def not_null(model: str, column: str) -> Check:
    """Build a check that fails for every null."""
    return RowCheck(model, column, "not_null", F.isnotnull)


def non_negative(model: str, column: str) -> Check:
    """Build a check that fails for every negative value."""
    return RowCheck(model, column, "non_negative", lambda value: value >= 0)


def unique(model: str, column: str) -> Check:
    """Build a check that fails once per duplicated value."""
    return ValueCheck(model, column, "unique", lambda: F.when(F.col("n_rows") > 1, 1))


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that fails once per distinct value not in ``accepted``."""

    def count_invalid_values() -> Column:
        return F.when(~F.col("value").isin(*accepted), 1)

    return ValueCheck(model, column, "accepted_values", count_invalid_values)


def relationships(model: str, column: str, parent: str) -> Check:
    """Build a referential integrity check that fails per row with no matching parent ``id``."""

    def count_orphan_rows() -> Column:
        return F.when(~F.col("is_listed"), F.col("n_rows"))

    return ValueCheck(model, column, "relationships", count_orphan_rows, parent)


STAGING_CHECKS = (
    *(not_null("prices", column) for column in ("date", "price_id", *REQUIRED_COLUMNS)),
    *(
        accepted_values("prices", column, values)
        for column, values in CODE_VALUES.items()
    ),
    *(
        relationships("prices", spec.id_column, name)
        for name, spec in LOOKUP_LISTS.items()
    ),
    *(non_negative("prices", column) for column in MEASURES),
    unique("regions", "id"),
    not_null("regions", "name"),
    unique("provinces", "id"),
    unique("provinces", "name"),
    not_null("provinces", "region_id"),
    relationships("provinces", "region_id", "regions"),
    unique("municipalities", "id"),
    not_null("municipalities", "name"),
    not_null("municipalities", "province_id"),
    relationships("municipalities", "province_id", "provinces"),
)


@dataclass(frozen=True)
class CheckReport:
    """One row per check in ``results``, and whether all of them ``passed``."""

    results: DataFrame
    passed: bool


def run_checks(models: Models, checks: Sequence[Check] = STAGING_CHECKS) -> CheckReport:
    """Run every check, whether or not others fail, and report the outcome."""
    return build_check_report(materialize(evaluate_checks(models, checks)))


def evaluate_checks(
    models: Models, checks: Sequence[Check] = STAGING_CHECKS
) -> DataFrame:
    """Return ``model``, ``column_name``, ``check_name``, ``failures`` and ``passed`` per check.

    Row checks share one scan per model. Value checks share a second scan and a single shuffle.
    """
    row_checks = _group_by_model(
        check for check in checks if isinstance(check, RowCheck)
    )
    results = [
        _evaluate_rows(models[model], group) for model, group in row_checks.items()
    ]
    if value_checks := [check for check in checks if isinstance(check, ValueCheck)]:
        results.append(_evaluate_values(models, value_checks))
    report = union_all(results).select(F.inline("results"))
    return report.withColumn("passed", F.col("failures") == 0)


def build_check_report(results: DataFrame) -> CheckReport:
    """Build a report from materialized results and log each failing check."""
    failed_checks = results.filter(~F.col("passed")).drop("passed").collect()
    for model, column, check_name, failures in failed_checks:
        logger.warning(
            "Check %s on %s.%s has %d failures", check_name, model, column, failures
        )
    return CheckReport(results, passed=not failed_checks)


def _group_by_model(checks: Iterable[Check]) -> dict[str, list[Check]]:
    grouped = defaultdict(list)
    for check in checks:
        grouped[check.model].append(check)
    return grouped


def _evaluate_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    results = [
        check.result(F.count_if(~check.holds(F.col(check.column)))) for check in checks
    ]
    return df.agg(F.array(*results).alias("results"))


def _evaluate_values(models: Models, checks: Sequence[ValueCheck]) -> DataFrame:
    def build_struct_expr(check_no: int, column: str, is_parent: bool) -> str:
        return f"({check_no} AS check_no, string(`{column}`) AS value, {is_parent} AS is_parent)"

    exprs_by_model = defaultdict(list)
    for check_no, check in enumerate(checks):
        exprs_by_model[check.model].append(
            build_struct_expr(check_no, check.column, is_parent=False)
        )
        if check.parent:
            exprs_by_model[check.parent].append(
                build_struct_expr(check_no, "id", is_parent=True)
            )
    stacked = union_all(
        models[model].selectExpr(f"inline(array({', '.join(exprs)}))")
        for model, exprs in exprs_by_model.items()
    )
    value_counts = (
        stacked.filter(F.isnotnull("value"))
        .groupBy("check_no", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS n_rows"),
            F.bool_or("is_parent").alias("is_listed"),
        )
    )
    failure_counts = (
        F.sum(F.when(F.col("check_no") == check_no, check.failures()))
        for check_no, check in enumerate(checks)
    )
    results = map(Check.result, checks, map(F.zeroifnull, failure_counts))
    return value_counts.agg(F.array(*results).alias("results"))
