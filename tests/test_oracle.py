"""Every query with reference SQL equals it on the smallest scale and on the odd-rows copy."""

import os

import pytest

from ludica import jobs
from ludica.plans.sql import available, reference_sql
from tests.oracle import diff, duckdb_connection, rows_of_duckdb, rows_of_spark

# Queries whose job needs only the dumps; the storage round trips run in their own tests.
NAMES = [n for n in available()]


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.001"), os.path.join(base, "odd")]


@pytest.fixture(scope="module", params=_folders(), ids=["sf0.001", "odd"])
def folder(request):
    if not os.path.isdir(request.param):
        pytest.skip(f"{request.param} missing")
    return request.param


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duckdb(duckdb_connection(folder), reference_sql(name))
    assert got == want, diff(got, want)
