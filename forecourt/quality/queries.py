"""Data quality reports on the tables in a data directory.

Reports on source responses read them from ``landing_dir``, which defaults to the data directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.staging import stage_all
from forecourt.models.stations import current_stations, build_station_dimension
from forecourt.quality import audits, checks, coverage, freshness, geography, profile
from forecourt.sources.inputs import (
    read_lookup,
    read_lookup_payloads,
    read_lookups,
    read_raw_prices,
    read_snapshots,
)
from forecourt.sources.landed import decode_prices
from forecourt.sources.scratch import materialize

logger = logging.getLogger(__name__)


def staging_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 40 declared checks on the staged prices and lookups and return their results."""
    models = stage_all(read_raw_prices(spark, data_dir), read_lookups(spark, data_dir))
    report = checks.run_checks(models)
    logger.info("The staging checks %s", "passed" if report.passed else "failed")
    return report.results


def check_failure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the price checks, with their counts and dates."""
    return profile.find_failing_values(
        read_raw_prices(spark, data_dir), read_lookups(spark, data_dir)
    )


def check_measure_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the always-passing form of the non-negative check with the intended form."""
    return profile.measure_expression_outcomes(read_raw_prices(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column by month, including values that would be lost in casting."""
    return profile.profile_columns(read_raw_prices(spark, data_dir))


def missing_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day is fully loaded, partially loaded or missing."""
    return coverage.find_missing_days(read_raw_prices(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a station is missing even though the source delivered data."""
    return coverage.find_reporting_gaps(read_raw_prices(spark, data_dir))


def station_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's actual first and last seen dates and its number of ID variants."""
    return coverage.first_last_seen(read_raw_prices(spark, data_dir))


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate load counts per day and whether the duplicates conflict."""
    return coverage.find_duplicate_loads(read_raw_prices(spark, data_dir))


def audit_refetched_rows(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Reconcile landed documents with the loaded data for the same dates, row by row."""
    audit_df = materialize(
        audits.audit_rows(*_read_loaded_and_refetched(spark, data_dir, landing_dir))
    )
    for status, n_rows, share in audits.status_shares(audit_df).collect():
        logger.info(
            "Refetch audit: %d rows (%.1f%%) are %s", n_rows, 100 * share, status
        )
    return audit_df


def audit_refetched_summary(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the count and share of rows that a refetch matches, drops and adds."""
    audit_df = audits.audit_rows(
        *_read_loaded_and_refetched(spark, data_dir, landing_dir)
    )
    return audits.status_shares(audit_df)


def audit_refetched_columns(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Reconcile landed documents with the loaded data for the same dates, per measure."""
    return audits.audit_columns(
        *_read_loaded_and_refetched(spark, data_dir, landing_dir)
    )


def pending_fact_changes(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report which price fact months need a refresh based on the landed documents, and why."""
    return freshness.pending_fact_changes(
        *_read_loaded_and_refetched(spark, data_dir, landing_dir)
    )


def outdated_station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station attributes that remain stale after a full refresh of the dimension."""
    raw_df = read_raw_prices(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    dimension_df = build_station_dimension(raw_df, lookups)
    current_df = current_stations(raw_df, lookups)
    return freshness.find_outdated_attributes(dimension_df, current_df)


def lookup_reload_impact(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Find stations whose place names would change if the latest lookups were loaded."""
    return geography.lookup_reload_impact(
        read_raw_prices(spark, data_dir),
        read_lookups(spark, data_dir),
        read_lookup_payloads(spark, landing_dir or data_dir),
    )


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose reported province or region conflicts with the geography lookups."""
    lookups = {
        name: read_lookup(spark, data_dir, name)
        for name in ("provinces", "municipalities")
    }
    return geography.find_hierarchy_conflicts(read_raw_prices(spark, data_dir), lookups)


def coordinate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose latest coordinates are missing, invalid or far from their town."""
    return geography.find_coordinate_anomalies(read_raw_prices(spark, data_dir))


def _read_loaded_and_refetched(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    documents_df = read_snapshots(spark, landing_dir or data_dir)
    return read_raw_prices(spark, data_dir), decode_prices(documents_df)
