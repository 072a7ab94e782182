"""Check the physical plan properties that the core jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from forecourt.models.history import forward_fill, price_runs
from forecourt.models.prices import price_fact, price_sets
from forecourt.models.staging import stage_prices
from forecourt.models.stations import attribute_history, build_station_dimension
from forecourt.models.views import prices_export
from forecourt.periods import DayRange
from forecourt.session import settings_changed
from forecourt.sources.inputs import raw_price_table, read_raw_prices, read_snapshots
from forecourt.sources.landed import decode_prices
from tests.building import lookup_frames


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def raw(spark, dirty_folder):
    return read_raw_prices(spark, dirty_folder)


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def test_decoding_and_staging_avoid_shuffles_and_python_udfs(
    spark, dirty_folder, raw, plan_of
):
    for df in (decode_prices(read_snapshots(spark, dirty_folder)), stage_prices(raw)):
        plan = plan_of(df)
        assert find_shuffles(plan) == []
        assert "Python" not in plan


def test_price_fact_deduplicates_map_side_before_single_shuffle(raw, plan_of):
    plan = plan_of(price_fact(raw))
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_price_runs_add_no_shuffles_to_price_sets(raw, plan_of):
    sets_df = price_sets(raw)
    assert find_shuffles(plan_of(forward_fill(price_runs(sets_df)))) == find_shuffles(
        plan_of(sets_df)
    )


def test_casting_all_columns_stays_under_jvm_huge_method_limit(spark, raw, capsys):
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        for model in (stage_prices, price_fact, price_sets, attribute_history):
            model(raw).explain("codegen")
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
            )
            assert max(map(int, method_sizes)) < 8000


def test_staging_supports_column_pruning(raw, plan_of):
    assert "ReadSchema: struct<diesel_a:string>" in plan_of(
        stage_prices(raw).select("diesel_a")
    )


def test_date_filter_is_pushed_down_to_plain_file_scan(spark, dirty_folder, plan_of):
    df = raw_price_table(spark, dirty_folder).scan(
        DayRange.of("2025-01-01", "2025-01-31")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2025-01-01\)", plan_of(df)
    )


def test_export_does_not_force_broadcast_joins(spark, raw, plan_of):
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stations_df = build_station_dimension(raw, lookup_frames(spark))
        assert "Broadcast" not in plan_of(prices_export(price_fact(raw), stations_df))


def test_export_uses_shuffled_hash_join_to_avoid_sorting_fact(spark, raw, plan_of):
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            prices_export(
                price_fact(raw), build_station_dimension(raw, lookup_frames(spark))
            )
        )
    assert re.findall(r"(\w+Join) \[station_id", plan) == ["ShuffledHashJoin"]
