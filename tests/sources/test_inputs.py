import pytest

from forecourt.catalog import QUERIES
from forecourt.plans.housekeeping import compact_raw_prices
from forecourt.plans.load import load_prices
from forecourt.sources.inputs import raw_price_table, read_raw_prices, read_snapshots
from forecourt.sources.tables import UnboundedScanError
from forecourt.warehouse import Warehouse
from tests.building import daily_rows, collect_sorted, raw_frame


def test_plain_parquet_input_rejects_unbounded_scan(spark, dirty_folder):
    with pytest.raises(UnboundedScanError):
        raw_price_table(spark, dirty_folder).scan()


def test_external_tables_are_read_only(spark, dirty_folder, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), raw_folder=dirty_folder)
    with pytest.raises(PermissionError, match="import it"):
        load_prices(warehouse, read_snapshots(spark, dirty_folder), "2025-03-24")
    with pytest.raises(PermissionError, match="import it"):
        compact_raw_prices(warehouse)


def test_multi_file_table_supports_batch_and_streaming_reads(spark, tmp_path):
    raw_df = raw_frame(spark, daily_rows("1", "2025-01-01", "1", "2", "3"))
    raw_df.repartition(3).write.parquet(str(tmp_path / "raw_gas_prices.parquet"))
    assert read_raw_prices(spark, str(tmp_path)).count() == 3
    sessions_df = QUERIES["stream_reporting_sessions"](spark, str(tmp_path))
    assert collect_sorted(sessions_df) == [(1, "2025-01-01", "2025-01-03", 3)]
