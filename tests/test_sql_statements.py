"""Every job with a stored DuckDB statement returns exactly the statement's rows,
on the sf0.01 tables and on the small tables with odd rows."""

import pytest

from tests.oracle import compare, compare_rows, duck_rows
from tremorspark.operators import sql as statements
from tremorspark.plans import jobs

NAMES = statements.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, mid_dir, name):
    job = getattr(jobs, name)
    diff = compare(job(spark, mid_dir), statements.statement(name), mid_dir)
    assert diff is None, f"{name}: {diff}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, name)
    diff = compare(job(spark, odd_dir), statements.statement(name), odd_dir)
    assert diff is None, f"{name}: {diff}"


def test_statements_do_not_depend_on_the_session_time_zone(mid_dir):
    for name in NAMES:
        sql = statements.statement(name)
        # Sums in parallel may differ in the last digit.
        diff = compare_rows(duck_rows(sql, mid_dir, "UTC")[1], duck_rows(sql, mid_dir, "Asia/Tokyo")[1])
        assert diff is None, f"{name}: {diff}"
