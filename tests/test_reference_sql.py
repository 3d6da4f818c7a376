"""Every job that has reference SQL returns exactly its rows on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tunegrid.jobs import JOBS
from tunegrid.plans import reference_sql


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_same(df, sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", ["albums", "artists", "songs"])
def test_tables_small_scale(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    assert_same(df, sf0001, reference_sql.load(name))


@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_on_odd_rows(spark, odd, name):
    """The same comparison on tables full of NULLs, repeated rows and repeated keys."""
    df = JOBS[name](spark, odd)
    assert_same(df, odd, reference_sql.load(name))
