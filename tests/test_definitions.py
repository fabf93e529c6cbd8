"""Every job with an exact result matches its SQL definition on every test dataset."""

import re

import pytest

from beatbook.catalog import JOBS
from beatbook.definitions import has_definition
from tests.support import assert_matches_sql

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def explain_inner_plans(spark, monkeypatch) -> None:
    """Print the plan of each intermediate DataFrame that a job checkpoints, writes or streams."""
    df_class = type(spark.range(0))

    def with_explain(method):
        def wrapper(df):
            df.explain()
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint))
    for name in ("write", "writeStream"):
        monkeypatch.setattr(
            df_class, name, property(with_explain(getattr(df_class, name).fget))
        )


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(
    spark, data_dir, awkward_dir, request, capsys, name
):
    if data_dir == awkward_dir:
        request.getfixturevalue("explain_inner_plans")
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, name, data_dir)
    result_df.explain()
    assert not FORBIDDEN_PLAN_OPERATORS.search(capsys.readouterr().out)
