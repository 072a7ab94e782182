"""Check that larger inputs increase partition count, not partition size, without changing results."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from forecourt.analytics import levels
from forecourt.catalog import QUERIES
from forecourt.crosscheck import crosscheck_sql
from forecourt.functions.dates import month_start
from forecourt.learning import next_day
from forecourt.models.history import build_contiguous_runs
from forecourt.models.prices import (
    fuel_prices,
    fuel_sets,
    price_fact,
    price_sets,
    build_station_days,
)
from forecourt.operators import layout, ranks
from forecourt.operators.daysets import unpack_days
from forecourt.plans import marts
from forecourt.plans import queries as rehearsals
from forecourt.plans.housekeeping import compact_raw_prices, import_raw_prices
from forecourt.plans.publishing import publish_plain_marts
from forecourt.plans.repairs import add_measure
from forecourt.schemas import ENTRIES_FIELD
from forecourt.session import settings_changed
from forecourt.sources.inputs import read_raw_prices
from forecourt.sources.tables import MonthlyTable
from tests.building import (
    daily_rows,
    document,
    document_frame,
    entry,
    collect_sorted,
    raw_frame,
    raw_row,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql

# Exceeds the session's shuffle partition count.
N_TASKS = 20


@pytest.fixture
def raw(spark, dirty_folder, monkeypatch):
    """Return raw prices, with ``ROWS_PER_TASK`` patched so they fill ``N_TASKS`` partitions."""
    df = read_raw_prices(spark, dirty_folder)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", df.count() // N_TASKS, raising=False)
    return df


@pytest.fixture
def checked(spark, dirty_folder, raw):
    """Run a query with small partitions and assert that it matches its reference SQL."""

    def run_and_crosscheck(query_name: str) -> DataFrame:
        df = QUERIES[query_name](spark, dirty_folder)
        assert_same_rows(
            df.toArrow(), run_sql(crosscheck_sql()[query_name], dirty_folder)
        )
        return df

    return run_and_crosscheck


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, recording ``capture(*args)`` in a list on each call."""

    def install_spy(target, name: str, capture) -> list:
        original, captured = getattr(target, name), []

        def spy(*args):
            captured.append(capture(*args))
            return original(*args)

        monkeypatch.setattr(target, name, spy)
        return captured

    return install_spy


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(rows: DataFrame) -> str:
        rows.explain()
        return capsys.readouterr().out

    return get_physical_plan


def n_tasks(rows: DataFrame) -> int:
    return rows.rdd.getNumPartitions()


def test_reopened_run_merge_scales_partitions_with_row_count(checked, watch):
    task_counts = watch(
        MonthlyTable, "amend", lambda table, before, after, keys: n_tasks(after)
    )
    checked("extend_price_runs")
    assert min(task_counts) >= N_TASKS


@pytest.fixture
def fact_writes(watch, plan_of):
    """Return a callable that lists the physical plan of each price fact write so far."""

    def capture_fact_plan(table, rows, _):
        return plan_of(rows) if table.path.endswith("/prices") else None

    plans = watch(MonthlyTable, "_write_files", capture_fact_plan)
    return lambda: [plan for plan in plans if plan]


def test_price_fact_uses_small_single_month_partitions(raw):
    fact_df = price_fact(raw, by_month=True)
    assert_same_rows(fact_df.toArrow(), price_fact(raw).toArrow())
    partition_months = (
        fact_df.select(F.spark_partition_id(), month_start()).distinct().collect()
    )
    assert len(partition_months) == len(dict(partition_months)) > N_TASKS / 2


def test_publish_avoids_recomputation_from_range_partitioning(checked, fact_writes):
    checked("publish_readable_marts")
    assert ["rangepartitioning" in plan for plan in fact_writes()] == [False] * 3


def test_publish_uses_concurrent_writers_to_avoid_sorting_fact(
    spark, warehouse, monkeypatch
):
    warehouse.raw_prices.append(raw_frame(spark, [raw_row("1", "2025-01-01", "1")]))
    marts.refresh_prices(warehouse)
    marts.refresh_stations(warehouse)
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    publish_plain_marts(warehouse)
    assert min(writer_limits) > 1


def test_compaction_aggregates_days_before_shuffle(checked, watch, plan_of):
    plans = watch(
        MonthlyTable, "replace_months", lambda table, months, rows: plan_of(rows)
    )
    checked("compact_raw_table")
    assert plans
    for plan in plans:
        assert "partial_bit_or" in plan
        assert not re.search(r"Exchange hashpartitioning.*\bdate#", plan)


def test_forecast_features_use_small_partitions(spark, dirty_folder, raw, watch):
    task_counts = watch(next_day, "materialize", n_tasks)
    QUERIES["forecast_next_day_price"](spark, dirty_folder)
    assert min(task_counts) >= N_TASKS


def test_stale_price_detection_uses_small_partitions(checked):
    assert n_tasks(checked("stale_prices")) >= N_TASKS


def test_price_change_features_use_small_partitions(spark, dirty_folder, raw, watch):
    task_counts = watch(next_day, "materialize", n_tasks)
    QUERIES["predict_price_change"](spark, dirty_folder)
    assert min(task_counts) >= N_TASKS


def test_alert_updates_scale_shuffle_partitions_with_batch_size(checked, watch, raw):
    task_counts = watch(
        MonthlyTable, "_write", lambda table, rows: layout.get_shuffle_partitions(rows)
    )
    checked("stream_price_change_alerts")
    assert min(task_counts) > layout.get_shuffle_partitions(raw)


def test_bucketed_municipality_ranking_preserves_ranks_and_counts(checked, monkeypatch):
    monkeypatch.setattr(levels, "_STATIONS_PER_HEAT", 2, raising=False)
    assert n_tasks(checked("cheapest_stations_per_municipality")) >= N_TASKS


def test_compact_history_export_uses_small_partitions(checked, watch):
    task_counts = watch(
        rehearsals, "export_rows", lambda rows, folder, name: n_tasks(rows)
    )
    checked("export_compact_history")
    assert min(task_counts) >= N_TASKS


def stored_fact(raw: DataFrame) -> DataFrame:
    return price_fact(raw, by_month=True)


@pytest.fixture
def even_rows(monkeypatch):
    """Return rows evenly distributed across stations, enough to fill ``N_TASKS`` partitions."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 40)
    station_ids = map(str, range(10 * N_TASKS))
    return [
        row
        for station_id in station_ids
        for row in daily_rows(station_id, "2025-01-30", "5", "5", "5", "6")
    ]


@pytest.mark.parametrize("model", [price_sets, fuel_sets, stored_fact])
def test_prices_aggregate_after_single_shuffle_sized_by_row_count(
    spark, even_rows, plan_of, model
):
    df = model(raw_frame(spark, even_rows))
    *post_shuffle_stages, scan_stage = plan_of(df).split("Exchange")
    assert "Aggregate" not in scan_stage
    assert len(post_shuffle_stages) == 1
    assert n_tasks(df) == N_TASKS


def test_skewed_station_is_aggregated_separately(spark, even_rows):
    duplicates = [raw_row("7", "2025-01-31", str(3 + i % 50)) for i in range(200)]
    raw = raw_frame(spark, [*even_rows, *duplicates, raw_row("007", "2025-02-01", "3")])
    regular_df, skewed_df = layout.split_skewed_rows(
        raw, layout.estimate_partitions(raw), "station_id"
    )
    assert "7" not in collect_sorted(regular_df, "station_id")
    assert len(duplicates) < skewed_df.count() < len(duplicates) + layout.ROWS_PER_TASK

    runs_df = build_contiguous_runs(price_sets(raw)).filter("station_id = 7")
    assert collect_sorted(runs_df, "diesel_a", "n_days") == [(3, 2), (5, 1), (6, 1)]
    for actual_df, expected_df in [
        (unpack_days(price_sets(raw)), build_station_days(raw)),
        (unpack_days(fuel_sets(raw)), fuel_prices(raw)),
        (stored_fact(raw), price_fact(raw)),
    ]:
        assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
            expected_df
        )


@pytest.mark.parametrize("model", [price_sets, fuel_sets, stored_fact])
def test_partition_sizing_and_skew_detection_share_one_scan(raw, watch, model):
    action_calls = [
        watch(type(raw), name, lambda rows: rows) for name in ("collect", "count")
    ]
    model(raw)
    assert sum(map(len, action_calls)) == 1


def test_shared_row_counts_handle_null_ids_duplicates_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 4)
    rows = [
        *daily_rows(None, "2025-01-31", "2", None) * 5,
        raw_row("1", "2025-03-01", "3"),
    ]
    raw = raw_frame(spark, rows)
    for df in raw, raw.limit(0):
        counts = layout.count_rows(df, "station_id")
        assert layout.estimate_partitions_per_month(
            df, counts=counts
        ) == layout.estimate_partitions_per_month(df)
        assert layout.estimate_partitions(
            df, counts=counts
        ) == layout.estimate_partitions(df)
    regular_df, skewed_df = layout.split_skewed_rows(
        raw, layout.estimate_partitions(raw), "station_id"
    )
    assert (
        collect_sorted(regular_df, "station_id"),
        collect_sorted(skewed_df, "station_id"),
    ) == (["1"], [None] * 10)
    assert collect_sorted(stored_fact(raw), "station_id", "diesel_a") == [
        (None, None),
        (None, 2),
        (1, 3),
    ]


def test_skew_detection_isolates_hot_keys_when_all_buckets_exceed_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    key = (
        F.when(F.col("id") < 200_000, 0)
        .when(F.col("id") < 200_200, 1)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000).select(
        key.alias("key"), F.expr("DATE '2025-01-01' AS date")
    )
    regular_df, _ = layout.split_skewed_rows(df, layout.estimate_partitions(df), "key")
    assert regular_df.filter("key IN (0, 1)").isEmpty()
    assert regular_df.count() > 199_000


def test_export_sorts_only_after_shuffle_sized_by_row_count(
    spark, even_rows, tmp_path, plan_of
):
    folder = write_data_folder(tmp_path, raw_gas_prices=even_rows)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rehearsals.export_prices(spark, folder).count() == len(even_rows)
        fact_plan = plan_of(spark.table("prices_export")).partition("FileScan")[0]
    *post_shuffle_stages, scan_stage = fact_plan.split("Exchange")
    assert "Sort" not in scan_stage
    assert len(post_shuffle_stages) == 1
    assert n_tasks(spark.table("prices")) == N_TASKS


def test_export_preserves_edge_case_rows_with_small_partitions(checked):
    checked("export_prices")


@pytest.mark.parametrize("crowded_id", ["7", None])
def test_skewed_station_is_deduplicated_by_day_before_shuffle(
    spark, even_rows, plan_of, crowded_id
):
    duplicates = [
        raw_row(crowded_id, "2025-01-31", str(3 + i % 50)) for i in range(200)
    ]
    raw = raw_frame(spark, [*even_rows, *duplicates, raw_row("007", "2025-01-31")])
    fact_df = price_fact(raw, by_station=True)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(fact_df))
    assert collect_sorted(fact_df) == collect_sorted(price_fact(raw))
    station_partitions = (
        fact_df.select("station_id", F.spark_partition_id()).distinct().collect()
    )
    assert len(station_partitions) == len(dict(station_partitions))


def test_island_ids_scale_partitions_with_row_count(
    spark, even_rows, tmp_path, watch, plan_of
):
    plans = watch(ranks, "cached", plan_of)
    task_counts = watch(ranks, "materialize", n_tasks)
    QUERIES["island_group_ids"](
        spark, write_data_folder(tmp_path, raw_gas_prices=even_rows)
    )
    *post_shuffle_stages, scan_stage = plans[0].split("Exchange")
    assert "Sort" not in scan_stage
    # Expect two sorts: one to deduplicate the fact rows and one to number them.
    assert [stage.count("Sort [") for stage in post_shuffle_stages] == [2]
    assert task_counts == [N_TASKS]


def test_island_ids_preserve_edge_case_rows_with_small_partitions(checked):
    checked("island_group_ids")


def test_delimiter_in_price_does_not_shift_other_columns(spark):
    # The corrupted prices are synthetic test data.
    row = raw_row("1", "2025-01-01", "2", gasoline_95e5="1;1", lpg="4;", hydrogen="3")
    raw = raw_frame(spark, [row])
    for df in price_sets(raw), stored_fact(raw):
        assert collect_sorted(df, "gasoline_95e5", "diesel_a", "lpg", "hydrogen") == [
            (None, 2, None, 3)
        ]
    assert collect_sorted(fuel_sets(raw), "fuel", "price") == [
        ("diesel_a", 2),
        ("hydrogen", 3),
    ]


def test_repair_avoids_recomputation_from_range_partitioning(checked, fact_writes):
    checked("repair_missing_days")
    assert ["rangepartitioning" in plan for plan in fact_writes()] == [False] * 2


def test_added_measure_is_ranked_as_day_sets_despite_name_collision(
    spark, warehouse, fact_writes
):
    row = raw_row("1", "2025-01-01", "1")
    warehouse.raw_prices.append(raw_frame(spark, [row]))
    body = json.dumps(
        {ENTRIES_FIELD: [{**entry(row), "Nuevo": value} for value in ("10", "9", "9")]}
    )
    documents_df = document_frame(spark, [document(1, row["date"], body)])
    add_measure(warehouse, documents_df, "Nuevo", "days", row["date"], row["date"])
    assert collect_sorted(warehouse.prices.scan(full=True), "diesel_a", "days") == [
        (1, 9)
    ]
    assert ["rangepartitioning" in plan for plan in fact_writes()] == [False]
    compact_raw_prices(warehouse)
    assert collect_sorted(warehouse.raw_prices.scan(full=True), "days") == [
        None,
        "10",
        "9",
    ]
    assert warehouse.added_measures() == {"days": "Nuevo"}


def test_raw_parquet_files_have_statistics_only_for_date_and_station_id(
    spark, warehouse
):
    stored_df = warehouse.raw_prices.append(
        raw_frame(spark, daily_rows("1", "2025-01-01", "5", None))
    )
    row_group = pq.read_metadata(
        stored_df.inputFiles()[0].removeprefix("file://")
    ).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    assert [col.path_in_schema for col in columns if col.is_stats_set] == [
        "station_id",
        "date",
    ]
    assert collect_sorted(stored_df.filter("diesel_a = '5'"), "date") == ["2025-01-01"]
    assert collect_sorted(stored_df.filter("diesel_a IS NULL"), "date") == [
        "2025-01-02"
    ]


def test_import_reads_multiple_splits_per_core(
    spark, warehouse, even_rows, tmp_path, watch
):
    n_cores = spark.sparkContext.defaultParallelism
    df = raw_frame(spark, even_rows)
    df.repartition(8 * n_cores).write.parquet(str(tmp_path / "raw_gas_prices.parquet"))
    split_counts = watch(MonthlyTable, "_write", lambda table, rows: n_tasks(rows))
    import_raw_prices(warehouse, str(tmp_path))
    assert min(split_counts) >= 4 * n_cores
    assert collect_sorted(warehouse.raw_prices.scan(full=True)) == collect_sorted(df)


def max_partition_bytes(spark) -> int:
    return int(spark.conf.get("spark.sql.files.maxPartitionBytes").removesuffix("b"))


def test_export_uses_small_input_splits(spark, empty_folder, watch):
    split_sizes = watch(
        rehearsals, "export_query", lambda *_: max_partition_bytes(spark)
    )
    QUERIES["export_prices"](spark, empty_folder)
    assert max(split_sizes) < max_partition_bytes(spark)


def test_island_ids_use_small_input_splits(spark, empty_folder, watch):
    split_sizes = watch(ranks, "cached", lambda rows: max_partition_bytes(spark))
    QUERIES["island_group_ids"](spark, empty_folder)
    assert max(split_sizes) < max_partition_bytes(spark)
