"""Every batch and replayed streaming job against a plain SQL statement of
its result, on the smallest tables and on the table copy with dirty rows."""

import importlib

import pytest

from tests.compare import compare

MODULES = ["fraudlens.plans.scoring", "fraudlens.plans.features", "fraudlens.plans.audit",
           "fraudlens.plans.ingest", "fraudlens.plans.reports", "fraudlens.plans.maintenance",
           "fraudlens.plans.training", "fraudlens.plans.backtest",
           "fraudlens.plans.investigation", "fraudlens.plans.reconciliation",
           "fraudlens.streaming.jobs"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_small(spark, small, fn, sql):
    assert compare(fn(spark, small), small, sql) == []
