"""SQL access to the warehouse tables with monthly partition pruning.

A query is first planned against empty placeholders for the partitioned tables. The ``date``
predicates that Spark pushes down to each placeholder are evaluated against calendar dates, and the
query then reads only the months with a matching date. Unbounded scans are rejected.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import day_literal, month_start
from forecourt.models.staging import stage_all
from forecourt.models.views import publish_views, publish_marts, publish_staged
from forecourt.operators.sets import distinct_dates
from forecourt.periods import DayRange
from forecourt.sources.exports import export_rows, select_from
from forecourt.sources.inputs import RAW_PRICES
from forecourt.sources.tables import UnboundedScanError
from forecourt.warehouse import Warehouse

_FACT_TABLE = "prices"
# Metadata key on a placeholder's date column that identifies its source table.
_SOURCE_TABLE_KEY = "stands_for"
# A predicate that matches dates in both sentinel years is treated as unbounded.
_FAR_PAST = DayRange.of("1600-01-01", "1600-12-31")
_FAR_FUTURE = DayRange.of("9000-01-01", "9000-12-31")


def export_sql(
    warehouse: Warehouse,
    sql_file: Path | str,
    *,
    all_history: bool = False,
    single_file: bool = False,
) -> str:
    """Export the result of a SQL file under the file's name, and return the path."""
    name = Path(sql_file).stem
    query = Path(sql_file).read_text(encoding="utf-8")
    df = query_with_partition_pruning(
        warehouse, lambda spark: spark.sql(query), all_history=all_history
    )
    return export_rows(df, warehouse.export_folder, name, single_file=single_file)


def export_selection(
    warehouse: Warehouse,
    table: str,
    fields: Sequence[str] = (),
    row_filter: str | None = None,
    *,
    all_history: bool = False,
    single_file: bool = False,
) -> str:
    """Export selected columns and rows of a table or view under its name, and return the path."""

    def build_query(spark: SparkSession) -> DataFrame:
        return select_from(spark, table, fields, row_filter)

    df = query_with_partition_pruning(warehouse, build_query, all_history=all_history)
    return export_rows(df, warehouse.export_folder, table, single_file=single_file)


def query_with_partition_pruning(
    warehouse: Warehouse,
    query: Callable[[SparkSession], DataFrame],
    *,
    all_history: bool = False,
) -> DataFrame:
    """Build a query against temp views of the raw tables, staged models, marts and mart views.

    Unless ``all_history`` is set, scanning the raw prices or the fact table without a bound on
    ``date`` raises :class:`UnboundedScanError`. The temp views are dropped afterwards because they
    expose only the months selected for this query.
    """
    spark = warehouse.spark
    monthly_tables = {RAW_PRICES: warehouse.raw_prices, _FACT_TABLE: warehouse.prices}
    tables = {name: table for name, table in monthly_tables.items() if table.exists()}
    placeholders = {
        name: _create_placeholder(name, table.read_months([]))
        for name, table in tables.items()
    }
    views = _publish(warehouse, placeholders)
    months_by_table = {name: set() for name in tables}
    try:
        plan = query(spark)._jdf.queryExecution().optimizedPlan()
        for name, predicate in set(_extract_date_filters(plan)):
            months = _find_matching_months(spark, predicate, tables[name].months())
            is_unbounded = (
                months and months[0] in _FAR_PAST and months[-1] in _FAR_FUTURE
            )
            if is_unbounded and not all_history:
                raise UnboundedScanError(
                    f"Restrict the date of {name}, or ask for all history"
                )
            months_by_table[name].update(months)
        _publish(
            warehouse,
            {name: tables[name].read_months(months_by_table[name]) for name in tables},
        )
        return query(spark)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)


def _publish(warehouse: Warehouse, price_dfs: Mapping[str, DataFrame]) -> list[str]:
    """Register every table and view whose inputs exist, and return their names."""
    lookups = {
        name: table.read()
        for name, table in warehouse.lookups.items()
        if table.exists()
    }
    views = publish_views(
        **price_dfs, **{f"raw_{name}": df for name, df in lookups.items()}
    )
    if RAW_PRICES in price_dfs:
        views |= publish_staged(stage_all(price_dfs[RAW_PRICES], lookups))
    if warehouse.stations.exists():
        views |= publish_views(stations=warehouse.stations.read())
        if _FACT_TABLE in price_dfs:
            views |= publish_marts(price_dfs[_FACT_TABLE], views["stations"])
    return list(views)


def _create_placeholder(table_name: str, df: DataFrame) -> DataFrame:
    schema = df.withMetadata("date", {_SOURCE_TABLE_KEY: table_name}).schema
    return df.sparkSession.read.schema(schema).parquet()


def _extract_date_filters(
    plan: JavaObject, parent_filter: JavaObject | None = None
) -> Iterator[tuple[str, str]]:
    """Yield the table name and date-only SQL predicate for each placeholder scan."""
    children = _seq_to_list(plan.children())
    if not children:
        for column in _seq_to_list(plan.output()):
            if plan.nodeName() == "LogicalRelation" and column.metadata().contains(
                _SOURCE_TABLE_KEY
            ):
                predicates = (
                    []
                    if parent_filter is None
                    else _extract_column_predicates(column, parent_filter)
                )
                yield column.metadata().getString(_SOURCE_TABLE_KEY), " AND ".join(
                    ["true", *predicates]
                )
    condition = plan.condition() if plan.nodeName() == "Filter" else None
    for child in children:
        yield from _extract_date_filters(child, condition)
    for subquery in _seq_to_list(plan.subqueries()):
        yield from _extract_date_filters(subquery)


def _extract_column_predicates(
    column: JavaObject, condition: JavaObject
) -> Iterator[str]:
    """Yield the SQL of each conjunct that depends only on the given column."""
    if condition.nodeName() == "And":
        for conjunct in _seq_to_list(condition.children()):
            yield from _extract_column_predicates(column, conjunct)
        return
    inputs = [
        leaf for leaf in _seq_to_list(condition.collectLeaves()) if not leaf.foldable()
    ]
    can_evaluate = condition.deterministic() and not _has_subquery(condition)
    if can_evaluate and all(leaf.semanticEquals(column) for leaf in inputs):
        predicate_sql = condition.sql()
        for column_ref in sorted(
            {leaf.sql() for leaf in inputs}, key=len, reverse=True
        ):
            predicate_sql = predicate_sql.replace(column_ref, "date")
        yield f"({predicate_sql})"


def _has_subquery(expression: JavaObject) -> bool:
    is_subquery = expression.nodeName() in ("Exists", "ListQuery", "ScalarSubquery")
    return is_subquery or any(map(_has_subquery, _seq_to_list(expression.children())))


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _find_matching_months(
    spark: SparkSession, predicate: str, stored_months: list[date]
) -> list[date]:
    """Return the stored and sentinel months in which at least one date matches the predicate."""
    candidates = [
        *_FAR_PAST.dates("month"),
        *stored_months,
        *_FAR_FUTURE.dates("month"),
    ]
    months = spark.range(1).select(
        F.explode(F.array(*map(day_literal, candidates))).alias("first")
    )
    days = months.select(
        F.explode(F.sequence("first", F.last_day("first"))).alias("date")
    )
    return distinct_dates(days.filter(predicate), month_start())
