import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    sorted_rows,
    with_conflicting_columns,
    words,
)
from trendrank.llm.decontamination import decontaminate, find_overlaps
from trendrank.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(doc_words, items, width):
    hit_positions, item_ids = set(), set()
    for item_id, item_words in items:
        size = min(len(item_words), width)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(doc_words) - size + 1 if size else 0):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return hit_positions, item_ids


few_letters = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=400, deadline=None)
@given(st.lists(few_letters, max_size=5), few_letters, st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(texts, doc_words, width):
    items = list(enumerate(texts))
    automaton = SuffixAutomaton(items, width)
    matches = list(automaton.matches(doc_words))
    hit_positions = {i for end, length, _ in matches for i in range(end - length, end)}
    assert (
        hit_positions,
        automaton.items_of(state for *_, state in matches),
    ) == brute_force_overlaps(doc_words, items, width)


@pytest.mark.parametrize("block_bytes", [1_000_000, 500])
def test_overlaps_match_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, make_text(rng.randint(14, 40), i)) for i in range(6)]
    items += [
        (10, "One!"),
        (11, None),
        (12, "..."),
        (None, make_text(3, "anonymous")),
        items[0],
    ]
    items += [(13, items[1][1].upper()), (14, "中文，ok")]
    docs = [(100, make_text(3, "anonymous")), *EDGE_CASE_DOCUMENTS]
    for i in range(40):
        excerpts = [
            rng.choice(items[:6])[1].split()[rng.randint(0, 9) :] for _ in range(2)
        ]
        docs.append(
            (
                i,
                ", ".join(
                    words(rng.randint(0, 900), -i) + excerpts[0] + excerpts[1][:15]
                ),
            )
        )

    expected = []
    for doc_id, text in docs:
        doc_words = split_words(text)
        hit_positions, item_ids = brute_force_overlaps(
            doc_words, [(item_id, split_words(item)) for item_id, item in items], 13
        )
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(item_ids - {None}),
                contaminated,
            )
        )

    input_dfs = with_conflicting_columns(create_df(spark, docs)), create_df(
        spark, items, BENCHMARK_SCHEMA
    )
    overlaps_df = find_overlaps(*input_dfs, block_bytes=block_bytes)
    rows = overlaps_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sorted_rows(rows) == sorted_rows(expected)
    assert {row.contaminated for row in rows if row.n_hit} == {True, False}


def test_longest_match_can_exceed_ngram_size(spark):
    item = words(30, "item")
    excerpts = [["x", *item[2:22], "y", *item[:14]], item[:12]]
    docs = create_df(spark, enumerate(map(" ".join, excerpts)))
    overlaps_df = find_overlaps(
        docs, create_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    ).orderBy("doc_id")
    assert [(row.longest_match, row.n_hit) for row in overlaps_df.collect()] == [
        (20, 34),
        (0, 0),
    ]


def test_removes_spans_below_coverage_threshold_and_drops_documents_at_threshold(spark):
    item = make_text(13, "item")
    head = "😀 " + make_text(200, 1)
    tail = make_text(47, 2)
    docs = [
        (1, f"{head} ({item}) {tail}"),
        (2, f"{item} {make_text(247, 3)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    input_df = with_conflicting_columns(create_df(spark, docs))
    clean_df = decontaminate(input_df, create_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    assert clean_df.columns == input_df.columns
    extra_values = tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    expected = [(1, f"{head} () {tail}"), *EDGE_CASE_DOCUMENTS]
    assert sorted_rows(clean_df.collect()) == sorted_rows(
        row + extra_values for row in expected
    )


@pytest.mark.parametrize("block_bytes", [1_000_000, 1])
def test_no_overlap_remains_when_span_removal_creates_a_new_match(spark, block_bytes):
    first = words(13, "first")
    second = words(14, "second")
    filler = words(600, "filler")
    texts = {
        1: [*filler, *first[:7], *second, *first[7:]],
        2: [*filler, *second[:7], *first, *second[7:]],
        3: [*first, *filler, *second],
        4: [*filler, *first[:7], *second, *first[7:12]],
    }
    docs = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in texts.items()
    ] * 2 + EDGE_CASE_DOCUMENTS
    benchmark_df = create_df(
        spark, enumerate(map(" ".join, [first, second])), BENCHMARK_SCHEMA
    )
    input_df = with_conflicting_columns(create_df(spark, docs))
    clean_df = decontaminate(input_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == input_df.columns

    remaining_words = {3: ["", *filler, ""], 4: [*filler, *first[:7], "", *first[7:12]]}
    expected = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in remaining_words.items()
    ] * 2 + EDGE_CASE_DOCUMENTS
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert find_overlaps(clean_df, benchmark_df).filter("n_hit > 0").collect() == []


def test_single_block_benchmark_runs_in_one_pass_without_shuffle(spark):
    clean_df = decontaminate(
        create_df(spark, EDGE_CASE_DOCUMENTS),
        create_df(spark, [(1, "one")], BENCHMARK_SCHEMA),
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    benchmark_df = create_df(spark, [(1, "one")], BENCHMARK_SCHEMA)
    assert find_overlaps(create_df(spark, []), benchmark_df).collect() == []
    clean_df = decontaminate(
        create_df(spark, EDGE_CASE_DOCUMENTS), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert sorted_rows(clean_df.collect()) == sorted_rows(EDGE_CASE_DOCUMENTS)
