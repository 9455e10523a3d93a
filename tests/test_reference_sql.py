"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from clickwise import jobs
from clickwise.sql import reference_sql

from .conftest import data_root
from .helpers import duckdb_rows, multiset

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    cols, expected = duckdb_rows(data_dir, reference_sql()[name])
    result = getattr(jobs, name)(spark, data_dir)
    assert result.columns == cols
    actual = [tuple(r) for r in result.collect()]
    assert multiset(actual) == multiset(expected)
