import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    sorted_rows,
    with_conflicting_columns,
)
from trendrank.llm.sharding import assign_shards, minimax_shards, write_shards


def min_shard_capacity(texts, num_shards):
    """Return the minimum size of the largest shard, using dynamic programming over contiguous partitions."""
    size_by_digest = Counter()
    for text in texts:
        data = (text or "").encode()
        size_by_digest[hashlib.md5(data).hexdigest()] += len(data) + 16
    prefix_sums = np.array(
        list(
            accumulate(
                (size_by_digest[digest] for digest in sorted(size_by_digest)), initial=0
            )
        )
    )
    best = prefix_sums
    for _ in range(num_shards - 1):
        ends = range(1, len(prefix_sums) + 1)
        best = np.array(
            [
                np.maximum(best[:end], prefix_sums[end - 1] - prefix_sums[:end]).min()
                for end in ends
            ]
        )
    return best[-1]


def random_documents(count, copies=0):
    rng = random.Random(count)
    texts = [f"{i}" + "x" * int(rng.lognormvariate(3, 1.3)) for i in range(count)]
    return list(enumerate(texts + ["the same text"] * copies))


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


@pytest.mark.parametrize(
    ("docs", "shards"),
    [
        (random_documents(6000), 7),
        (random_documents(2000, copies=1000), 12),
        (random_documents(50) + EDGE_CASE_DOCUMENTS, 3),
        (random_documents(3), 8),
        (random_documents(20), 1),
    ],
)
def test_assignment_minimizes_max_shard_size(spark, split_hot_keys, docs, shards):
    rows = assign_shards(
        with_conflicting_columns(create_df(spark, docs)), shards
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    assert sorted_rows(row[:3] for row in rows) == sorted_rows(expected)

    sizes = shard_sizes(rows)
    assert max(sizes.values()) == min_shard_capacity([text for _, text in docs], shards)
    assert set(sizes) <= set(range(shards))
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_checksum.values())


def test_large_duplicate_group_leaves_no_shard_empty(spark):
    rows = assign_shards(
        create_df(spark, random_documents(2000, copies=2000)), 40
    ).collect()
    assert set(shard_sizes(rows)) == set(range(40))


def test_sample_shards_are_balanced(spark, data_root):
    sizes = shard_sizes(minimax_shards(spark, str(data_root / "sf0.1")).collect())
    assert len(sizes) == 40
    assert max(sizes.values()) < 1.3 * min(sizes.values())


def test_write_shards_preserves_columns_and_assignments(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_df(spark, random_documents(80) + EDGE_CASE_DOCUMENTS)
    )
    write_shards(docs_df, str(tmp_path / "shards"), 5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(written_df.select(*docs_df.columns).collect()) == sorted_rows(
        docs_df.collect()
    )
    assignments = assign_shards(docs_df, 5).select("doc_id", "shard").collect()
    assert sorted_rows(written_df.select("doc_id", "shard_").collect()) == sorted_rows(
        assignments
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(create_df(spark, []), 0)
