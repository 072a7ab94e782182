"""Cross-check queries against their reference SQL, where a SQL equivalent exists."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from forecourt.catalog import QUERIES
from forecourt.crosscheck import crosscheck_sql
from forecourt.plans.load import EmptyLoadError
from tests import dirty
from tests.building import write_data_folder

STATEMENTS = crosscheck_sql()
LOAD_QUERIES = {
    "adopt_new_measure",
    "backfill_price_history",
    "daily_load_and_transform",
    "load_price_snapshots",
}
# Staging, marts and their downstream queries fail on malformed IDs. All others tolerate them.
STRICT_PREFIXES = (
    *(
        "stage_",
        "staging_",
        "price_fact_",
        "station_dimension_",
        "distinct_price",
        "island_",
    ),
    *(
        "export_prices",
        "export_stations",
        "export_windowed",
        "publish_",
        "repair_",
        "adopt_",
    ),
    *("build_all", "daily_load", "outdated_station"),
)
LENIENT_QUERIES = [name for name in STATEMENTS if not name.startswith(STRICT_PREFIXES)]
FIXED_ROW_COUNTS = {
    "approx_distinct_counts": 1,
    "audit_refetched_summary": 3,
    "build_all_models": 9,
    "check_measure_expressions": 32,
    "publish_readable_marts": 1,
    "repair_missing_days": 156,
    "staging_check_suite": 40,
}


@pytest.fixture(scope="module")
def folders(dirty_folder, empty_folder, data_root, tmp_path_factory):
    return {
        "dirty": dirty_folder,
        "extreme": write_data_folder(
            tmp_path_factory.mktemp("extreme"), **dirty.generate_extreme_tables()
        ),
        "empty": empty_folder,
        "sample": str(data_root / "sf0.01"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark.newSession(), folders[dataset]).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_only_load_queries_fail_on_empty_tables(results, name, tables):
    if name in LOAD_QUERIES:
        assert isinstance(results[name, tables].exception(), EmptyLoadError)
    else:
        assert results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
