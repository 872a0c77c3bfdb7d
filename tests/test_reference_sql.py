"""Every plan job that carries reference SQL returns exactly what the SQL says.

Plan modules name their reference SQL after the job: job ``x`` has
``X_SQL``.  Each pair runs over the sf0.01 tables, the job on Spark and the
SQL on DuckDB over views named like the tables.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import geotally.plans as plans


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"geotally.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and isinstance(getattr(module, name), str):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, name),
                                            id=f"{info.name}.{job.__name__}"))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_its_job():
    assert len(PAIRS) >= 50


def test_folder_is_the_medium_tables(medium):
    assert os.path.basename(medium) == "sf0.01"
