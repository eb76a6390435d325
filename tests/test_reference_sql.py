"""Each job with a brute-force DuckDB statement gives the same rows as that statement."""

import pytest

from climaledger.plans import reference_sql
from climaledger.plans.catalog import JOBS
from tests.compare import assert_same, duckdb_rows, rows_of_spark
from tests.conftest import INPUT_TABLES


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    expected = duckdb_rows(reference_sql.statement(name), data_dir, INPUT_TABLES, df.columns)
    assert_same(rows_of_spark(df), expected)
