"""Tests that each job with a reference SQL query matches its DuckDB result and uses no disallowed plan operators."""

from importlib.resources import files

import pytest

from kerbside import catalog
from kerbside.sqltext import load_sql
from tests.support import assert_matches_sql, get_physical_plan

JOBS = catalog.jobs()
PACKAGES = {name: job.__module__.rpartition(".")[0] for name, job in JOBS.items()}
JOBS_WITH_SQL = [
    name for name in JOBS if (files(PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]

DISALLOWED_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, load_sql(PACKAGES[name], name), data_dir)
    assert not [
        operator
        for operator in DISALLOWED_PLAN_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
