import re
from pathlib import Path

import pytest

from forecourt.plans import marts
from forecourt.plans.sql_access import (
    export_selection,
    export_sql,
    query_with_partition_pruning,
)
from forecourt.sources.tables import UnboundedScanError
from forecourt.warehouse import Warehouse
from tests.building import collect_sorted, raw_frame, raw_row


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    rows = [
        raw_row("1", f"2025-0{month}-{day}", "1")
        for month in range(1, 5)
        for day in (10, 20)
    ]
    warehouse.raw_prices.append(raw_frame(spark, rows))
    marts.refresh_prices(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("query", "n_rows", "opened"),
    [
        (
            "FROM prices WHERE date BETWEEN '2025-01-15' AND '2025-02-14'",
            2,
            "prices 1, prices 2",
        ),
        (
            "FROM stg_prices s WHERE s.date > '2025-03-31' AND diesel_a > 0",
            2,
            "raw_gas_prices 4",
        ),
        (
            "FROM prices WHERE date = '2025-01-10' OR date = '2025-04-20'",
            2,
            "prices 1, prices 4",
        ),
        ("FROM prices WHERE year(date) = 2025 AND month(date) = 3", 2, "prices 3"),
        ("FROM prices WHERE date < '2020-01-01'", 0, ""),
        (
            "FROM prices p JOIN raw_gas_prices r ON p.date = r.date WHERE p.date = '2025-02-10'",
            1,
            "prices 2, raw_gas_prices 2",
        ),
    ],
)
def test_date_predicates_prune_month_partitions(warehouse, query, n_rows, opened):
    result_df = query_with_partition_pruning(
        warehouse, lambda spark: spark.sql(f"SELECT 1 {query}")
    )
    partitions = re.findall(r"(\w+)/month=2025-0(\d)", " ".join(result_df.inputFiles()))
    assert (
        ", ".join(sorted({" ".join(partition) for partition in partitions})) == opened
    )
    assert result_df.count() == n_rows


@pytest.mark.parametrize(
    ("condition", "n_rows"),
    [
        ("true", 8),
        ("date != '2025-01-10' AND dayofweek(date) > 0", 7),
        ("date = '2025-01-10' OR station_id = 1", 8),
        ("date = '2025-01-10' AND 8 = (SELECT count(*) FROM raw_gas_prices)", 1),
        ("date > (SELECT max(date) FROM prices WHERE date < '2025-02-01')", 6),
    ],
)
def test_unbounded_scan_exports_nothing_unless_all_history_is_set(
    spark, warehouse, tmp_path, condition, n_rows
):
    sql_file = tmp_path / f"{tmp_path.name}.sql"
    sql_file.write_text(f"SELECT * FROM prices WHERE {condition}")
    with pytest.raises(UnboundedScanError):
        export_sql(warehouse, sql_file)
    assert not list(Path(warehouse.export_folder).glob(f"*{sql_file.stem}*"))
    assert (
        spark.read.parquet(export_sql(warehouse, sql_file, all_history=True)).count()
        == n_rows
    )


def test_table_export_requires_and_applies_date_predicate(spark, warehouse):
    with pytest.raises(UnboundedScanError, match="raw_gas_prices"):
        export_selection(warehouse, "raw_gas_prices", ["date"])
    path = export_selection(
        warehouse, "raw_gas_prices", ["date"], "date >= '2025-04-15'"
    )
    assert collect_sorted(spark.read.parquet(path)) == [("2025-04-20",)]
    assert not spark.catalog.tableExists("raw_gas_prices")
