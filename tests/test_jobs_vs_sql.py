"""Each job with a SQL statement of its result must match DuckDB over the same feeds.

Runs on the smallest scale and on the folder of odd rows (nulls, repeats,
repeated keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tripstream.compare import diff_tables
from tripstream.plans.catalog import JOBS
from tripstream.plans.oracle import statements

SQL = statements()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    got = JOBS[name](spark, path).toPandas()
    want = duck(path).execute(SQL[name]).df()
    problem = diff_tables(got, want)
    assert problem is None, f"{name} on {folder}: {problem}"
