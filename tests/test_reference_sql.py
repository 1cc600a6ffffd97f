"""Every report with a reference SQL file matches DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from ordermill import jobs
from ordermill.plans.oracle import oracle_queries

from compare import assert_same_rows
from conftest import data_dir, duck_for

QUERIES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    rel = duck_for(path).sql(QUERIES[name])
    assert df.columns == list(rel.columns)
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
