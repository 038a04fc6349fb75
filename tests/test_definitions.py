"""Test that each report with a SQL definition returns the same rows as that query."""

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from wearcast.definitions import get_sql_definitions
from wearcast.reports import reports


@pytest.mark.parametrize("name", get_sql_definitions())
def test_report_matches_sql_definition(spark, data_dir, name):
    expected = run_sql(get_sql_definitions()[name], data_dir)
    assert expected.num_rows
    report = reports()[name](spark, data_dir)
    assert_same_rows(report.toArrow(), expected)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(report))
