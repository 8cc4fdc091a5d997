import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, sample_dir
from tillhouse.llm import definitions, queries

REFERENCE_SQL = {
    queries.quality_verdicts: definitions.QUALITY_VERDICTS_SQL,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def work(spark):
    return lambda query: query(spark, sample_dir("sf0.01")).toArrow()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(outcome, query):
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    assert outcome.column_names == expected.column_names
    assert_same_rows(outcome, expected)
    assert set(outcome["kept"].to_pylist()) == {True, False}
