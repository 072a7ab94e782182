from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.periods import DayRange, as_date
from forecourt.sources import tables
from forecourt.sources.tables import MonthlyTable, UnboundedScanError
from tests.building import fail_on_compute, frame, collect_sorted

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def days(spark, tag: str, *dates: str) -> DataFrame:
    return frame(spark, [(as_date(day), tag) for day in dates], "date date, tag string")


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(
        days(spark, "old", "2025-01-31", "2025-02-01", "2025-02-20", "2025-03-05")
    )
    return table


def test_scan_requires_date_range_or_full_flag(table):
    with pytest.raises(UnboundedScanError):
        table.scan()
    assert table.scan(full=True).count() == 4


def test_scan_prunes_month_partitions(table):
    df = table.scan(DayRange.of("2025-01-15", "2025-02-10"))
    assert collect_sorted(df, "date") == ["2025-02-01", "2025-02-20"]
    assert all("month=2025-02-01" in file for file in df.inputFiles())
    assert table.scan(DayRange.of("2025-01-15", "2025-01-16")).isEmpty()


def test_replace_months_clears_empty_target_month_and_preserves_other_months(
    spark, table
):
    january_files = table.read_months([JANUARY]).inputFiles()
    table.replace_months([FEBRUARY, MARCH], days(spark, "new", "2025-03-31"))
    assert collect_sorted(table.scan(full=True)) == [
        ("2025-01-31", "old"),
        ("2025-03-31", "new"),
    ]
    assert table.read_months([JANUARY]).inputFiles() == january_files


def test_replace_months_rejects_rows_outside_target_months(spark, table):
    with pytest.raises(ValueError, match="2025-03"):
        table.replace_months([FEBRUARY], days(spark, "new", "2025-03-31"))
    assert collect_sorted(table.scan(full=True), "tag") == ["old"] * 4


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.append(days(spark, "new", "2025-03-31").withColumn("tag", F.lit(1)))


def test_replace_days_preserves_rows_outside_date_range(spark, table):
    refetched_df = days(spark, "new", "2025-02-02", "2025-02-20")
    for _ in range(2):
        table.replace_days(DayRange.of("2025-01-30", "2025-02-02"), refetched_df)
    expected = [("2025-02-02", "new"), ("2025-02-20", "old"), ("2025-03-05", "old")]
    assert collect_sorted(table.scan(full=True)) == expected


def test_failed_write_leaves_data_and_progress_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        table.replace_months(
            [MARCH], fail_on_compute(days(spark, "new", "2025-03-31")), {"done": True}
        )
    assert collect_sorted(table.scan(full=True), "tag") == ["old"] * 4
    assert table.progress("done") is None


def test_reader_keeps_snapshot_after_partition_overwrite(spark, table):
    snapshot_df = table.read_months([MARCH])
    table.replace_months([MARCH], snapshot_df.withColumn("tag", F.lit("new")))
    assert collect_sorted(snapshot_df, "tag") == ["old"]
    (superseded_folder,) = table.unused_folders()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())


def test_long_running_writer_deletes_only_its_own_superseded_folders(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    previous_run_df = table.read_months([MARCH])
    writer = MonthlyTable(spark, table.path)
    for tag in "abcd":
        writer.replace_months([MARCH], days(spark, tag, "2025-03-06"))
    assert len(table.unused_folders()) == 2
    assert collect_sorted(previous_run_df, "tag") == ["old"]
    assert collect_sorted(table.read_months([MARCH]), "tag") == ["d"]


def test_concurrent_write_conflict_fails_second_commit(spark, table, monkeypatch):
    original_write = table._write

    def write_with_concurrent_commit(df):
        MonthlyTable(spark, table.path).append(days(spark, "fast", "2025-03-06"))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(days(spark, "slow", "2025-03-07"))
    assert collect_sorted(table.read_months([MARCH]), "tag") == ["fast", "old"]


def test_upsert_rewrites_only_partitions_with_matching_dates(spark, table):
    for _ in range(2):
        upserted_months = table.upsert(
            days(spark, "new", "2025-02-01", "2025-03-01"), ["date"]
        )
        assert upserted_months == [FEBRUARY, MARCH]
        actual = collect_sorted(table.scan(full=True))
        assert [tag for _, tag in actual] == ["old", "new", "old", "new", "old"]
    unused_folders = table.unused_folders()
    assert not any("2025-01-01" in folder for folder in unused_folders)
    table.upsert(days(spark, "new", "2025-03-02"), ["date"])
    assert table.unused_folders() == unused_folders


@pytest.mark.parametrize("sort_by", [(), ("tag",)])
@pytest.mark.parametrize("start", ["2023-01-01", "2024-11-01"], ids=["long", "short"])
def test_repartitioning_yields_one_file_per_small_month(
    spark, tmp_path, start, sort_by
):
    date_range = DayRange.of(start, "2024-12-31")
    table = MonthlyTable(spark, str(tmp_path / "table"), sort_by=sort_by)
    table.overwrite(
        table.regrouped(days(spark, "new", *date_range.dates()).repartition(8))
    )
    assert len(table.scan(full=True).inputFiles()) == len(date_range.dates("month"))
