"""Every job that has a ``*_SQL`` constant must match it on DuckDB.

Jobs run on the sf0.01 tables and on the ``odd`` tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import lumenfold.jobs
from tests.oracle import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(lumenfold.jobs.__path__):
        module = importlib.import_module(f"lumenfold.jobs.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, attr), id=f"{mod.name}.{name}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which, sf001, odd_dir):
    base = sf001 if which == "sf0.01" else odd_dir
    assert_same(job(spark, base), sql, base)
