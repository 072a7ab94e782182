from pathlib import Path

import duckdb
import pytest

from forecourt.plans import marts
from forecourt.plans.publishing import publish_plain_marts
from forecourt.sources.files import Folder
from tests.building import raw_frame, raw_row


def read_with_external_engine(folder: str) -> list[int]:
    rows = duckdb.sql(
        f"SELECT station_id FROM '{folder}/**/*.parquet' ORDER BY 1"
    ).fetchall()
    return [station for (station,) in rows]


@pytest.mark.parametrize("renames_before_stop", [1, 4])
def test_retry_after_interrupted_publish_exposes_only_current_rows(
    spark, warehouse, monkeypatch, renames_before_stop
):
    def refresh_marts(*rows: tuple[str, str]) -> None:
        warehouse.raw_prices.overwrite(
            raw_frame(spark, [raw_row(*row) for row in rows])
        )
        marts.refresh_prices(warehouse, "2025-02-01", "2025-03-31")
        marts.refresh_stations(warehouse, "2025-02-01", "2025-03-31")

    refresh_marts(("1", "2025-01-05"), ("2", "2025-02-05"), ("3", "2025-03-05"))
    paths = publish_plain_marts(warehouse)
    january_files = sorted(Path(paths.prices, "month=2025-01-01").iterdir())
    refresh_marts(("2", "2025-02-05"), ("4", "2025-02-06"))

    original_rename = Folder.rename
    allowed_renames = iter(range(renames_before_stop))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: (next(allowed_renames), original_rename(*args)),
        )
        publish_plain_marts(warehouse)
    for _ in range(2):
        assert publish_plain_marts(warehouse) == paths
        assert read_with_external_engine(paths.prices) == [1, 2, 4]
        assert read_with_external_engine(paths.stations) == [1, 2, 3, 4]
    assert sorted(Path(paths.prices, "month=2025-01-01").iterdir()) == january_files
    stored_columns = warehouse.prices.scan(full=True).columns
    assert spark.read.parquet(paths.prices).columns == [*stored_columns, "month"]
