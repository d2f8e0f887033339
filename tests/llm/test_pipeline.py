import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    sorted_rows,
    with_edge_case_columns,
    with_conflicting_columns,
    write_corpus,
)
from trendrank.llm.corpus import read_corpus
from trendrank.llm.tokenizing import get_default_vocabulary_path
from trendrank.sources.scratch import materialize

BENCHMARK_TEXT = make_text(15, "item")

# The email address is synthetic test data.
TEXTS = {
    1: make_text(200, 1),
    2: make_text(200, 1) + " appended",
    3: make_text(10, 3),
    4: f"{make_text(100, 4)} {BENCHMARK_TEXT}",
    5: f"{make_text(400, 5)} {BENCHMARK_TEXT}.",
    6: f"{make_text(80, 6)} ann@example.com",
}
EXPECTED_TEXTS = {
    1: TEXTS[1],
    5: f"{make_text(400, 5)} .",
    6: f"{make_text(80, 6)} [EMAIL]",
}


def as_rows(texts):
    return [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]


def test_pipeline_resumes_after_failure_and_packs_cleaned_text(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        tmp_path, documents=as_rows(TEXTS), benchmark=[(1, BENCHMARK_TEXT)]
    )
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], fail)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_stages = [(name, fail) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    segments = (
        corpus_pipeline.run(spark, data_dir, output_dir).orderBy("start").collect()
    )

    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    assert {segment.doc_id for segment in segments} == set(EXPECTED_TEXTS)
    for doc_id, text in EXPECTED_TEXTS.items():
        token_ids = [
            token_id
            for segment in segments
            if segment.doc_id == doc_id
            for token_id in segment.ids
        ]
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (text, 0)


def test_stages_preserve_schema_on_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=as_rows(TEXTS) + EDGE_CASE_DOCUMENTS,
        benchmark=[(1, BENCHMARK_TEXT)],
    )
    input_df = docs = with_conflicting_columns(read_corpus(spark, data_dir))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
    edge_case_rows = [
        row
        for row in dict.fromkeys(EDGE_CASE_DOCUMENTS)
        if row[0] in (None, 9004, 9006)
    ]
    expected_df = create_df(
        spark,
        as_rows(EXPECTED_TEXTS) + edge_case_rows,
        read_corpus(spark, data_dir).schema.toDDL(),
    )
    assert sorted_rows(docs.collect()) == sorted_rows(
        with_conflicting_columns(expected_df).collect()
    )


def test_stages_pass_through_columns_of_any_name_and_type(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=as_rows(TEXTS) * 2, benchmark=[(1, BENCHMARK_TEXT)]
    )
    docs = with_edge_case_columns(read_corpus(spark, data_dir))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    expected_df = create_df(
        spark, as_rows(EXPECTED_TEXTS), read_corpus(spark, data_dir).schema.toDDL()
    )

    def collect_as_strings(df):
        return sorted_rows(df.selectExpr("CAST(struct(*) AS string)").collect())

    assert collect_as_strings(docs) == collect_as_strings(
        with_edge_case_columns(expected_df)
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, data_dir).collect()
    } == {*EXPECTED_TEXTS}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
