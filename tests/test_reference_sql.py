"""Every job that has reference SQL returns exactly what the SQL returns (as multisets)."""

import pytest

from propwatch.plans import jobs, reference_sql

from helpers import duck, rows_of

NAMES = sorted(reference_sql.load_all())


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, root, name):
    df = getattr(jobs, f"{name}_job")(spark, root)
    cols, expected = duck(root, reference_sql.load(name))
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = rows_of(df)
    assert got == expected, (got - expected, expected - got)
