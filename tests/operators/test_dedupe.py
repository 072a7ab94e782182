import pytest
from pyspark.sql import functions as F

from forecourt.operators.dedupe import first_per_key, ascending_nulls_last, merge_by_key
from tests.building import frame, collect_sorted

SCHEMA = "key bigint, version bigint, value string"


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_per_key_returns_whole_rows_and_groups_null_keys(spark, partitions):
    rows = [(1, None, "a"), (1, 2, None), (1, 2, "z"), (None, 4, "b"), (None, 3, "c")]
    deduped_df = first_per_key(
        frame(spark, rows * 3, SCHEMA).repartition(partitions),
        ["key"],
        ascending_nulls_last(["version", "value"]),
    )
    assert collect_sorted(deduped_df) == [(None, 3, "c"), (1, 2, "z")]


def test_merge_replaces_whole_rows_and_is_idempotent(spark):
    existing_df = frame(spark, [(1, 1, "old"), (2, 1, "old"), (None, 1, "old")], SCHEMA)
    incoming_df = frame(spark, [(2, 0, None), (3, 0, "new"), (None, 0, "new")], SCHEMA)
    merged_df = merge_by_key(existing_df, incoming_df, ["key"])
    assert collect_sorted(merged_df, "key", "value") == [
        (None, "new"),
        (1, "old"),
        (2, None),
        (3, "new"),
    ]
    assert collect_sorted(
        merge_by_key(merged_df, incoming_df, ["key"])
    ) == collect_sorted(merged_df)


def test_merge_keeps_existing_row_with_higher_precedence(spark):
    existing_df = frame(spark, [(1, 5, "old"), (2, 5, "old")], SCHEMA)
    incoming_df = frame(spark, [(1, 4, "new"), (2, 6, "new")], SCHEMA)
    merged_df = merge_by_key(existing_df, incoming_df, ["key"], [F.desc("version")])
    assert collect_sorted(merged_df, "key", "value") == [(1, "old"), (2, "new")]
