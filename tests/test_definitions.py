"""Test that each query with a SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carefold.catalog import QUERIES
from carefold.definitions import SQL_FILES, build_sql_statement
from tests.support import assert_same_rows, run_sql

# Disable automatic broadcast joins for the edge-case dataset so that hot keys are salted, as they
# would be for large tables on a cluster. Its time zone has DST transitions that skip midnight.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"sample": f"{data_dir}/sf0.01", "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because each leaves most cores idle."""

    def run_query(name, tables):
        session = spark.newSession()
        for key, value in SETTINGS[tables].items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow().to_pylist()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = run_sql(folders[tables], build_sql_statement(name))
    assert expected, "the tables must exercise the query"
    assert_same_rows(results[name, tables].result(), expected)
