"""Compare corpus queries with their reference SQL and check their physical plans."""

import re

import pytest

from tests.comparing import assert_same_table, run_sql
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_text, write_corpus
from trendrank.llm.decontamination import benchmark_overlap
from trendrank.llm.decontamination_sql import BENCHMARK_OVERLAP
from trendrank.llm.jaccard_join import shingle_components
from trendrank.llm.jaccard_join_sql import SHINGLE_COMPONENTS
from trendrank.llm.pii import personal_data_spans
from trendrank.llm.quality_rules import quality_cascade
from trendrank.llm.quality_rules_sql import QUALITY_CASCADE

REFERENCE_SQL_BY_JOB = {
    benchmark_overlap: BENCHMARK_OVERLAP,
    quality_cascade: QUALITY_CASCADE,
    shingle_components: SHINGLE_COMPONENTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_JOB)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL_BY_JOB[query], data_dir)
    )


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    items = [(9, "one two"), (10, "two"), (100, make_text(20, 1))]
    docs = [(1, f"One, two! {make_text(20, 1)}"), *EDGE_CASE_DOCUMENTS[:8]]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    expected = run_sql(BENCHMARK_OVERLAP, data_dir)
    assert_same_table(benchmark_overlap(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "unwanted"),
    [
        (quality_cascade, "Exchange|Python|Arrow"),
        (personal_data_spans, "Exchange|Python|Arrow"),
        (benchmark_overlap, "Exchange"),
    ],
)
def test_plan_scans_two_columns_once_without_shuffle(spark, data_root, query, unwanted):
    plan = (
        query(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(unwanted, plan)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
