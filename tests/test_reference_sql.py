"""Every query with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from jobs_by_name import job
from oracle import SQL_FOLDER, compare, reference_sql

NAMES = sorted(f[:-4] for f in os.listdir(SQL_FOLDER) if f.endswith(".sql"))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, table_set):
    folder = os.path.join(data_dir, table_set)
    problems = compare(job(name)(spark, folder), folder, reference_sql(name))
    assert not problems, problems
