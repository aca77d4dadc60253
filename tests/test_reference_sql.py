"""Every job that has reference SQL returns exactly its rows, on the regular and the odd tables."""

import pytest

from adtide import jobs
from adtide.operators.sql import reference_sql
from tests.helpers import assert_matches_sql

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, reference_sql()[name])


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, reference_sql()[name])
