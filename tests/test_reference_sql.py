"""Each job with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from jobtide import jobs
from jobtide.plans.reference_sql import REFERENCE_SQL

JOB_OF = {name: getattr(jobs, name) for name in REFERENCE_SQL}


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/{sub}" for sub in ("sf0.001", "sf0.01", "odd")
            if os.path.isdir(f"{root}/{sub}")]


@pytest.mark.parametrize("tables_dir", folders())
def test_jobs_match_reference_sql(spark, tables_dir):
    con = duck(tables_dir)
    failures = []
    for name, sql in REFERENCE_SQL.items():
        got = rows_of_spark(JOB_OF[name](spark, tables_dir))
        want = rows_of_duck(con, sql)
        if got != want:
            failures.append(f"{name}: {diff(got, want)}")
    assert not failures, "\n".join(failures)
