"""Every batch job plans without cartesian products, nested-loop joins or row-at-a-time
Python; the one per-group pandas step is the blocks of similar movies."""

import pytest

from tallyspark import cli
from tests.conftest import table_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
PANDAS_ALLOWED = {"similar_movies"}


@pytest.mark.parametrize("name", sorted(cli.batch_jobs()))
def test_plan_has_no_forbidden_operators(spark, name):
    df = cli.batch_jobs()[name](spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan
    if name not in PANDAS_ALLOWED:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, plan
