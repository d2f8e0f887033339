"""Every job with a reference SQL query matches that query's result on the sample tables."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import JOBS_WITH_REFERENCE_SQL, assert_matches_reference_sql
from trendrank.catalog import JOBS

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def checks(spark, data_root, run_side_by_side):
    """Check each job's result and physical plan, including the plans of intermediate writes."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_job(name):
        result_df = JOBS[name](spark, str(data_root / "sf0.01"))
        assert_matches_reference_sql(result_df, name, data_root / "sf0.01")
        assert_scalable(result_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        return run_side_by_side(test_job_matches_its_statement, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_its_statement(checks, name):
    checks[name].result()


def test_leaderboard_uses_column_pruning_and_predicate_pushdown(
    spark, data_root, capsys
):
    JOBS["latest_round_leaderboard"](spark, str(data_root / "sf0.001")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "title" not in plan and "LessThan(seq," in plan
