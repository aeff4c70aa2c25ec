"""Every query that has SQL stating its result agrees with that SQL.

The SQL constants live beside each query (``NAME_SQL`` next to ``name``)
and are run by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from logtally.plans import access_log, activity, notes, quality, records, totals_files, traffic_log
from tests.compare import assert_same_rows
from tests.conftest import duck_for, scale_folder

MODULES = [traffic_log, access_log, totals_files, notes, records, activity, quality]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                func = getattr(module, name[:-4].lower(), None)
                if callable(func):
                    yield pytest.param(func, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{func.__name__}")


PAIRS = list(_pairs())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return request.param


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, query, sql, folder):
    path = scale_folder(folder)
    assert_same_rows(query(spark, path), sql, duck_for(path))


def test_all_modules_have_oracles():
    assert len(PAIRS) >= 55
