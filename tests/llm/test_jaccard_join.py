import random

import pytest

from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    sorted_rows,
    with_conflicting_columns,
    words,
)
from trendrank.llm import jaccard_join
from trendrank.llm.components import connected_components
from trendrank.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    link_near_duplicates,
)


def brute_force_components(docs, similarity):
    shingle_sets = []
    for _, text in docs:
        doc_words = (text or "").encode().lower().split()
        starts = range(max(len(doc_words) - similarity.width + 1, bool(doc_words)))
        shingle_sets.append(
            {tuple(doc_words[pos : pos + similarity.width]) for pos in starts}
        )
    adjacency = [[] for _ in docs]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            overlap = len(a & b)
            if overlap and 100 * overlap >= similarity.percent * (
                len(a) + len(b) - overlap
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)
    component_ids = {}
    for start in sorted(
        range(len(docs)), key=lambda i: (docs[i][0] is None, docs[i][0])
    ):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = docs[start][0]
                stack += adjacency[node]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i, row in enumerate(docs)
    ]


def apply_random_edits(doc_words, num_edits, rng):
    doc_words = list(doc_words)
    for _ in range(num_edits):
        pos = rng.randrange(len(doc_words) + 1)
        doc_words[pos : pos + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.random()
        )
    return doc_words


def make_near_duplicate_clusters(seed):
    """Generate edited copies, a large cluster, an edit chain, boilerplate and tiny-vocabulary texts."""
    rng = random.Random(seed)
    texts = []
    for i in range(40):
        original = words(rng.choice([1, 2, 4, 12, 40, 150, 700]), i)
        texts += [
            apply_random_edits(original, rng.randint(0, 5), rng)
            for _ in range(rng.randint(1, 6))
        ]
    texts += [
        apply_random_edits(words(140, "family"), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    revision = words(200, "chain")
    texts += [revision := apply_random_edits(revision, 3, rng) for _ in range(25)]
    texts += [
        words(60, "boilerplate") + words(rng.randint(0, 30), -i) for i in range(40)
    ]
    texts += [rng.choices("aAb", k=rng.randint(1, 40)) for _ in range(80)]
    rng.shuffle(texts)
    return [(i, rng.choice(" \n").join(doc_words)) for i, doc_words in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (Similarity(3, 90), 131_072),
        (Similarity(5, 80), 4000),
        (Similarity(2, 35), 9000),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, block_shingles):
    docs = (
        make_near_duplicate_clusters(similarity.width)
        + EDGE_CASE_DOCUMENTS
        + [(None, make_text(70, "repeated"))]
    )
    input_df = with_conflicting_columns(create_df(spark, docs))
    linked_df = link_near_duplicates(input_df, similarity, block_shingles)
    assert sorted_rows(linked_df.collect()) == sorted_rows(
        brute_force_components(docs, similarity)
    )


@pytest.fixture
def sets_sent(monkeypatch):
    """Record the number of shingle sets passed to each verification call."""
    counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(candidates_df, **options):
        counts.append(candidates_df.count())
        return original_verify(candidates_df, **options)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize("similarity", [Similarity(5, 80), Similarity(3, 90)])
def test_skipping_comparisons_within_cores_preserves_clusters(
    spark, sets_sent, similarity
):
    docs = make_near_duplicate_clusters(similarity.percent)
    deduped_df = drop_near_duplicates(
        create_df(spark, docs), similarity, block_shingles=1500
    )
    expected_ids = {
        component for _, _, component, _ in brute_force_components(docs, similarity)
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)
    assert len(sets_sent) == 2


def test_deduplication_scales_linearly_with_cluster_size(spark, sets_sent):
    docs = [(i, f"{make_text(200, 1)} copy{i}") for i in range(2000)]
    deduped_df = drop_near_duplicates(create_df(spark, docs), block_shingles=10_000)
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    # An all-pairs comparison of the cluster's 100 blocks would replicate each set 100 times.
    assert sum(sets_sent) <= 4 * len(docs)


def test_link_counting_scales_linearly_with_cluster_size(spark, sets_sent):
    docs = [(i, f"{make_text(200, 1)} copy{i % 2000}") for i in range(2100)]
    linked_df = link_near_duplicates(create_df(spark, docs), block_shingles=10_000)
    assert sorted_rows(linked_df.collect()) == sorted_rows(
        (i, 197, 0, 2099) for i in range(2100)
    )
    assert sum(sets_sent) <= len(docs)


def test_cells_that_share_a_centre_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE_CELL_BLOCKS", 0)
    monkeypatch.setattr(jaccard_join, "POPULAR_GROUPS", 2)
    rng = random.Random(4)
    texts = [
        apply_random_edits(words(150, i % 2), rng.randint(0, 3), rng)
        for i in range(700)
    ]
    docs = [
        (i, " ".join(doc_words)) for i, doc_words in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    linked_df = link_near_duplicates(
        create_df(spark, docs), Similarity(3, 90), block_shingles=20_000
    )
    assert sorted_rows(linked_df.collect()) == sorted_rows(
        brute_force_components(docs, Similarity(3, 90))
    )


def test_splitting_a_large_cluster_preserves_all_links(spark):
    rng = random.Random(0)
    docs = [
        (i, " ".join(apply_random_edits(words(60, 1), rng.randint(0, 2), rng)))
        for i in range(1300)
    ]
    linked_df = link_near_duplicates(
        create_df(spark, docs), Similarity(3, 90), block_shingles=50_000
    )
    assert sorted_rows(linked_df.collect()) == sorted_rows(
        brute_force_components(docs, Similarity(3, 90))
    )


def test_compares_distinct_texts_with_same_prefix_and_size(spark):
    # Each pair differs in its last shingle. The short texts make it too frequent to be in a prefix.
    texts = [
        f"{make_text(150, i)} {last_word}"
        for i in range(40)
        for last_word in ("one", "two")
    ]
    texts += [" ".join(text.split()[-3:]) for text in texts for _ in range(3)]
    docs = list(enumerate(texts))
    linked_df = link_near_duplicates(create_df(spark, docs), Similarity(3, 90))
    assert sorted_rows(linked_df.collect()) == sorted_rows(
        brute_force_components(docs, Similarity(3, 90))
    )


def test_similarity_threshold_is_inclusive(spark):
    doc_words = words(22, 1)
    docs = [
        (1, " ".join(doc_words)),
        (2, " ".join(doc_words[:20])),
        (3, " ".join(doc_words[3:])),
    ]
    rows = link_near_duplicates(create_df(spark, docs), Similarity(3, 90)).collect()
    assert sorted_rows(rows) == [(1, 20, 1, 1), (2, 18, 1, 1), (3, 17, 3, 0)]


def test_keeps_one_complete_row_per_cluster(spark):
    text = make_text(100, 1)
    duplicates = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (8, text.encode().upper().decode()),
    ]
    docs = [*duplicates, *EDGE_CASE_DOCUMENTS, (9002, "")]
    deduped_df = drop_near_duplicates(with_conflicting_columns(create_df(spark, docs)))
    expected = [duplicates[1], *dict.fromkeys(EDGE_CASE_DOCUMENTS), (9002, "")]
    extra_values = tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    assert sorted_rows(deduped_df.collect()) == sorted_rows(
        row + extra_values for row in expected
    )


def test_result_is_unchanged_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("trendrank.operators.joins.MAX_BROADCAST_KEYS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = link_near_duplicates(
            create_df(spark, make_near_duplicate_clusters(9))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted_rows(rows) == sorted_rows(
        brute_force_components(make_near_duplicate_clusters(9), Similarity())
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 900 + i) for i in range(50)]
    component_ids = dict(
        connected_components(create_df(spark, edges, "a bigint, b bigint")).collect()
    )
    chain, star = (
        {component_ids[node] for node in nodes}
        for nodes in (range(201), range(900, 950))
    )
    assert (
        len(component_ids) == 252
        and len(chain) == 1
        and star == {component_ids[1000]} != chain
    )
