"""Each model with a plain-SQL statement returns the same rows as DuckDB
running that statement, on the regular tables and on the copy with nulls,
repeated rows and repeated keys."""

import pytest

from shoplens.plans import jobs, sql_statements
from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

JOBS = {name: getattr(jobs, name) for name in sql_statements.names() if hasattr(jobs, name)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    if request.param == "odd":
        import os

        return os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_statement(spark, folder, name):
    df = JOBS[name](spark, folder)
    columns = df.columns
    con = duck(folder)
    assert_same_rows(
        rows_of_spark(df), rows_of_duck(con, sql_statements.statement(name), columns), columns, name
    )
