"""Jobs with reference SQL give the same rows as DuckDB over the same tables."""

import pytest

from ledgerflow.plans import (
                              warehouse)
from ledgerflow.plans import sql as refsql

from .compare import assert_same, reports, staged


@pytest.mark.parametrize("name", refsql.STAGED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_follows_the_plain_rules(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    got = getattr(warehouse, name)(spark, root)
    expected = staged(root)[name]
    assert set(got.columns) == set(expected.column_names)
    assert_same(got, expected.select(got.columns).to_pandas())


@pytest.mark.parametrize("name", refsql.REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_follow_the_plain_rules(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert_same(getattr(warehouse, name)(spark, root), reports(root)[name].to_pandas())
