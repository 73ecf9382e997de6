"""Every job that has reference SQL beside it must equal that SQL (DuckDB)
on the same tables: the small scale and the odd copy (nulls, repeated rows,
repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same
from tests.conftest import duck, table_dir

MODULES = ["mallmetrics.plans.traffic", "mallmetrics.plans.receipts", "mallmetrics.plans.contacts",
           "mallmetrics.plans.activity", "mallmetrics.plans.interactions", "mallmetrics.plans.incremental", "mallmetrics.plans.members", "mallmetrics.plans.sales",
           "mallmetrics.plans.rankings",
           "mallmetrics.plans.web", "mallmetrics.plans.forecasts", "mallmetrics.plans.refresh",
           "mallmetrics.streaming.funnels"]


def _cases():
    out = []
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL")):
            fn = getattr(mod, const[:-4].lower(), None)
            if callable(fn):
                out.append((modname, const))
    return out


CASES = _cases()
_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(table_dir(scale))
    return _CONNECTIONS[scale]


def test_every_plan_module_has_reference_sql():
    assert len(CASES) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("modname,const", CASES, ids=[c for _, c in CASES])
def test_job_equals_reference_sql(spark, scale, modname, const):
    mod = importlib.import_module(modname)
    fn = getattr(mod, const[:-4].lower())
    ref = _con(scale).sql(getattr(mod, const)).df()
    assert_same(fn(spark, table_dir(scale)), ref)
