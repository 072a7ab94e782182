"""Column profiling for the raw table and reports on values that fail data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.numbers import coordinate, measure, readable_id
from forecourt.functions.text import code, trimmed
from forecourt.models.staging import Lookups, filter_valid_station_ids, cast_measures
from forecourt.operators.sets import union_all
from forecourt.schemas import (
    CODE_VALUES,
    COORDINATES,
    ID_COLUMNS,
    MEASURES,
    PLACE_IDS,
    PRICE_HEADERS,
    get_lookup_list,
)

# 2^14 registers: 8 kB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile string columns by month: nulls, cardinality, padding, length and parse failures.

    Values are pre-aggregated so that each distinct value is evaluated once.
    """
    value_counts = (
        raw.withColumn("month", month_start())
        .unpivot("month", list(PRICE_HEADERS), "column_name", "text")
        .groupBy("month", "column_name", "text")
        .count()
    )
    parses_to_null = (
        F.when(_is_column(*ID_COLUMNS), readable_id("text").isNull())
        .when(_is_column(*COORDINATES), coordinate("text").isNull())
        .when(_is_column(*MEASURES), measure("text").isNull())
    )
    return value_counts.groupBy("month", "column_name").agg(
        F.sum("count").alias("n_rows"),
        _count_rows_where(F.isnull("text")).alias("n_null"),
        F.count("text").alias("n_distinct"),
        _count_rows_where(F.col("text") != trimmed("text")).alias("n_padded"),
        F.max(F.length("text")).cast("bigint").alias("max_length"),
        _count_rows_where(F.isnotnull("text") & parses_to_null).alias("n_unreadable"),
    )


def find_failing_values(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Find unknown codes, unmatched place ids and negative measures, with counts and date ranges."""
    value_counts = (
        raw.unpivot(
            "date", [*CODE_VALUES, *PLACE_IDS, *MEASURES], "column_name", "text"
        )
        .filter(F.isnotnull("text"))
        .groupBy("column_name", "text")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    lookup_ids = union_all(
        lookup.select(
            F.lit(get_lookup_list(list_name).id_column).alias("column_name"),
            readable_id("id").cast("string").alias("value"),
        )
        for list_name, lookup in lookups.items()
    )
    return (
        value_counts.select("*", F.inline(_candidate_failures()))
        .join(lookup_ids, ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value", "check_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def measure_expression_outcomes(raw: DataFrame) -> DataFrame:
    """Count true, false and null results per measure for two forms of the non-negative check.

    ``value >= 0 or null`` appears to just allow nulls, but it also evaluates to null for negative
    values, so it can never fail. The intended predicate is ``value >= 0 or value is null``.
    """
    value, outcome = F.col("value"), F.col("outcome")
    predicates = {
        "declared": (value >= 0) | F.lit(None),
        "intended": (value >= 0) | value.isNull(),
    }
    value_counts = (
        raw.unpivot([], list(MEASURES), "measure", "text")
        .groupBy("measure", "text")
        .count()
    )
    # Placeholder rows add nothing to the counts but keep every measure even if the table is empty.
    all_measures = raw.sparkSession.range(1).select(
        F.explode(F.lit([*MEASURES])).alias("measure")
    )
    return (
        value_counts.unionByName(all_measures, allowMissingColumns=True)
        .withColumn("value", measure("text"))
        .withColumns(predicates)
        .unpivot(["measure", "count"], list(predicates), "form", "outcome")
        .groupBy("measure", "form")
        .agg(
            _count_rows_where(outcome).alias("n_true"),
            _count_rows_where(~outcome).alias("n_false"),
            _count_rows_where(outcome.isNull()).alias("n_unknown"),
        )
        .withColumn("passed", F.col("n_false") == 0)
    )


def distinct_sketches(raw: DataFrame) -> DataFrame:
    """Return monthly row counts and HyperLogLog sketches of stations and their price sets."""
    # xxhash64 skips nulls, so include null flags to distinguish which measures are missing.
    price_set_hash = F.xxhash64("station_id", *MEASURES, *map(F.isnull, MEASURES))
    return (
        filter_valid_station_ids(raw)
        .select("station_id", "date", *cast_measures())
        .select(
            month_start().alias("month_start"),
            "station_id",
            price_set_hash.alias("price_set"),
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg("price_set", _SKETCH_BITS).alias("price_sets"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus an overall row with a null ``month``."""
    estimates = (
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        F.hll_sketch_estimate(F.hll_union_agg("price_sets")).alias("approx_price_sets"),
    )
    monthly = sketches.groupBy(F.col("month_start").alias("month")).agg(*estimates)
    return monthly.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _is_column(*names: str) -> Column:
    return F.col("column_name").isin(*names)


def _candidate_failures() -> Column:
    """Build an array of (``value``, ``check_name``) structs for a value that may fail a check."""

    def build_candidate(value: Column, check_name: str) -> Column:
        return F.array(
            F.struct(value.alias("value"), F.lit(check_name).alias("check_name"))
        )

    text = F.col("text")
    place_id = readable_id("text").cast("string")
    is_negative = _is_column(*MEASURES) & (measure("text") < 0)
    is_place_id = _is_column(*PLACE_IDS) & place_id.isNotNull()
    candidates = F.when(is_negative, build_candidate(text, "non_negative"))
    candidates = candidates.when(
        is_place_id, build_candidate(place_id, "relationships")
    )
    for name, accepted in CODE_VALUES.items():
        is_unknown = _is_column(name) & ~code("text").isin(*accepted)
        candidates = candidates.when(
            is_unknown, build_candidate(code("text"), "accepted_values")
        )
    return candidates
