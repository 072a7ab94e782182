import pytest
from pyspark.sql import functions as F

from forecourt.operators.skew import salted_join
from forecourt.session import settings_changed
from tests.building import frame

# Disable automatic broadcast joins and AQE so that only salting can mitigate the skew.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("size", [None, "count"])
def test_hot_key_is_distributed_across_partitions(spark, hot, size):
    skewed_df = spark.range(4000).withColumn(
        "key", F.expr(f"if(id % 5 > 0, {hot}, id)")
    )
    with settings_changed(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "id", size=size
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
    assert sum(stats[1] for stats in partition_stats) == 4000
    assert sum(stats[2] for stats in partition_stats) == 3200 * 3200 + 800
    assert max(stats[1] for stats in partition_stats) < 1400


def test_left_join_preserves_unmatched_and_duplicate_rows(spark):
    df = frame(spark, [(1, "a"), (1, "a"), (2, None), (3, "b")], "id int, key string")
    lookup_df = frame(
        spark, [("a", 10), (None, 20), ("c", 30)], "key string, value int"
    )
    joined_df = salted_join(df, lookup_df, "key", "id", "left").orderBy("id")
    assert joined_df.collect() == [
        (1, "a", 10),
        (1, "a", 10),
        (2, None, 20),
        (3, "b", None),
    ]
    assert salted_join(df.limit(0), lookup_df, "key", "id").isEmpty()
