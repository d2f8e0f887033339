"""Jobs match their reference SQL on edge-case data, with hot-key splitting and stream restarts."""

import inspect

import pytest

from tests.building import write_tables
from tests.comparing import JOBS_WITH_REFERENCE_SQL, assert_matches_reference_sql
from tests.odd_tables import make_edge_case_tables
from trendrank.catalog import JOBS
from trendrank.sources.tables import KeyedTable


@pytest.fixture(scope="module")
def odd_checks(spark, split_hot_keys, run_side_by_side, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )

    def check_job(name):
        options = (
            {"loads": 3} if "loads" in inspect.signature(JOBS[name]).parameters else {}
        )
        assert_matches_reference_sql(
            JOBS[name](spark, data_dir, **options), name, data_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "compact_after", 1)
        return run_side_by_side(test_job_matches_its_statement, check_job)


@pytest.fixture(scope="module")
def empty_runs(spark, run_side_by_side, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        return JOBS[name](spark, data_dir).collect()

    return run_side_by_side(test_empty_tables_give_no_rows, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_its_statement(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(empty_runs, name):
    assert empty_runs[name].result() == []
