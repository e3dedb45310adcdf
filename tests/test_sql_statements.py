"""Every job that carries a DuckDB statement of its result must agree with it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import homeledger.jobs
from tests.sql_check import assert_same_rows


def _cases():
    for info in pkgutil.iter_modules(homeledger.jobs.__path__):
        module = importlib.import_module(f"homeledger.jobs.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, getattr(module, name), id=job)


@pytest.mark.parametrize("module,job,sql", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, module, job, sql, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(module, job)(spark, folder)
    assert_same_rows(df, folder, sql)
