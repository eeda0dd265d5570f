"""Every job that has DuckDB SQL stating its result must equal it, on normal and odd rows."""

import pytest

from compare import assert_same_rows
from fraudflow.plans import features, history, ingest, serving, training
from fraudflow.plans.sql import oracle_queries

MODULES = (features, history, ingest, serving, training)
SQL = oracle_queries()


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_equals_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    assert_same_rows(job(name)(spark, root), root, SQL[name])
