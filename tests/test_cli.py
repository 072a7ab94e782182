import json

import pytest

from forecourt.cli import main
from forecourt.schemas import LOOKUP_LISTS
from forecourt.sources.tables import UnboundedScanError
from forecourt.warehouse import Warehouse
from tests.building import LOOKUP_ROWS, json_body, daily_rows, collect_sorted


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args: object, exit_code: int = 0) -> str:
        assert (
            main(["--warehouse", str(tmp_path / "store"), *map(str, args)]) == exit_code
        )
        return capsys.readouterr().out.strip()

    return run_cli


def test_end_to_end_from_landed_json_to_exports(spark, tmp_path, run):
    prices_dir = tmp_path / "prices"
    lookups_dir = tmp_path / "lists"
    prices_dir.mkdir()
    lookups_dir.mkdir()
    for row in daily_rows("1", "2025-01-30", "1,5", "1,5", "-1,6"):
        (prices_dir / f"{row['date']}.json").write_text(json_body(row))
    for name, (record,) in LOOKUP_ROWS.items():
        payload = {
            header: record[column]
            for column, header in LOOKUP_LISTS[name].headers.items()
        }
        (lookups_dir / f"{name}.json").write_text(json.dumps([payload]))
        run("reload-lookup", name, lookups_dir, "--json-files")
    january_args = "--start", "2025-01-01", "--end", "2025-01-31"
    daily_args = (
        prices_dir,
        "--json-files",
        "--start",
        "2025-02-01",
        "--end",
        "2025-02-01",
    )

    run("backfill", prices_dir, "--json-files", *january_args)
    assert "stations_export" in run("build", "first")
    run("refresh-runs")
    exported_df = spark.read.parquet(run("daily", *daily_args))
    assert collect_sorted(exported_df, "diesel_a") == [-1.6, 1.5, 1.5]
    assert set(collect_sorted(exported_df, "municipality_name")) == {"Villalta"}

    run("extend-runs", *daily_args)
    assert (
        Warehouse(spark, str(tmp_path / "store")).price_runs.scan(full=True).count()
        == 2
    )
    run("check", *january_args)
    run("check", exit_code=1)
    run("check", "--end", "2025-01-31")
    export_args = (
        "export-table",
        "prices_deduped",
        "--fields",
        "date",
        "--where",
        "diesel_a > 0",
    )
    with pytest.raises(UnboundedScanError):
        run(*export_args)
    path = run(*export_args, "--all-history")
    assert collect_sorted(spark.read.parquet(path)) == [("2025-01-30",)]
    assert spark.read.parquet(run("report", "missing_days_report")).count() == 3
    assert (
        spark.read.parquet(
            run("report", "price_as_of", "--landing", prices_dir)
        ).count()
        == 3
    )
    assert [spark.read.parquet(path).count() for path in run("publish").split()] == [
        3,
        1,
    ]
    assert run("repair", *daily_args[:-1], "2025-02-02") == "2025-02-02 not_fetched"


def test_report_command_rejects_pipeline_query(run):
    with pytest.raises(SystemExit):
        run("report", "load_price_snapshots")


def test_maintenance_commands_on_imported_tables(spark, tmp_path, dirty_folder, run):
    date_args = "--start", "2025-03-24", "--end", "2025-03-25"
    run("import", dirty_folder)
    assert run("unused-folders") == ""
    run("load", dirty_folder, *date_args)
    run("load-checked", dirty_folder, *date_args)
    run("compact", "--start", "2025-03-01")
    assert run("unused-folders").count("raw_gas_prices/month=2025-03-01") == 3
    run("reload-lookup", "provinces", dirty_folder, exit_code=1)
    run("refresh-prices", "--full-refresh")
    run("refresh-stations", "--full-refresh")
    run("replace-days", dirty_folder, *date_args)
    run("build-intervals", *date_args)
    run("restate-interval", *date_args)
    run("refresh-sketches")
    run("stream", "feed-health", f"{dirty_folder}/price_snapshots*")
    run("sample", tmp_path / "sample", "--share", "0.5")

    sample_warehouse = Warehouse(spark, str(tmp_path / "sample"))
    assert not sample_warehouse.raw_prices.scan(full=True).isEmpty()
    assert sample_warehouse.lookups["regions"].exists()
    sql_file = tmp_path / "count.sql"
    sql_file.write_text("SELECT count(*) AS n FROM stg_regions")
    assert collect_sorted(spark.read.parquet(run("export-query", sql_file))) == [(4,)]
