"""Every job with a SQL restatement returns the same rows as that SQL run in DuckDB.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from stockyard.plans import checks, checks_sql, euros_sql, publish, publish_sql, reports, reports_sql, runs

STATEMENTS = {**publish_sql.PUBLISH_SQL, **checks_sql.CHECKS_SQL, **reports_sql.REPORTS_SQL, **euros_sql.EUROS_SQL}
JOB_MODULES = (publish, checks, reports, runs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables_root, folder, name):
    tables_dir = f"{tables_root}/{folder}"
    assert_same_rows(job(name)(spark, tables_dir), duck(tables_dir), STATEMENTS[name])
