import duckdb
import pytest

from forecourt.llm import crosschecks, queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, crosschecks.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, crosschecks.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "benchmark_contamination"],
)
def test_query_matches_crosscheck_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, str(data_dir)).toArrow(), expected)
