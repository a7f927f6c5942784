"""Each query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from hitrank.plans import reference_sql
from hitrank.plans.registry import QUERIES
from tests.compare import assert_same

NAMES = [n for n in reference_sql.available() if n in QUERIES]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, reference_sql.reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), odd, reference_sql.reference_sql(name))
