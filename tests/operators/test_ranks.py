from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.operators.ranks import (
    exact_percentiles,
    magnitude_band,
    value_counts,
    with_global_row_number,
)
from forecourt.session import settings_changed
from tests.building import frame, collect_sorted

values = st.one_of(st.integers(0, 5), st.integers(0, 10**15))


@given(st.lists(st.tuples(st.sampled_from([None, "a", "b"]), values), min_size=20))
def test_exact_percentiles_match_nearest_rank_values(spark, rows):
    percentiles = {"low": 5, "median": 50, "top": 100}
    counts_df = value_counts(
        frame(spark, rows, "key string, value bigint"), ["key"], "value"
    )
    percentiles_df = exact_percentiles(
        counts_df, ["key"], "value", magnitude_band("value"), percentiles
    )
    groups = {
        key: sorted(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    assert {key: stats for key, *stats in percentiles_df.collect()} == {
        key: [
            len(group),
            *(group[(p * len(group) - 1) // 100] for p in percentiles.values()),
        ]
        for key, group in groups.items()
    }


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000).select(
        "id", F.nullif(F.col("id") * 7 % 3, F.lit(0)).alias("key")
    )
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted(
            with_global_row_number(df, ["key", "id"], "no"), "key", "id", "no"
        )
    assert [row_number for *_, row_number in actual] == list(range(1, 5001))
