"""Represent documents as sets of hashed word shingles, sorted by ascending frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendrank.llm.batches import Batches, sum_over_partitions, slice_text_batches
from trendrank.llm.words import NOT_SPACE, split_words, hash_windows

# A token is a non-negative 64-bit integer: an 8-bit frequency bucket followed by a 55-bit hash.
_HASH_BITS = 55
_NUM_COUNTERS = 2**22
_FREQUENCY_BUCKETS_PER_DOUBLING = 8
_HIGH_FREQUENCY_THRESHOLD = 1000


@dataclass(frozen=True)
class ShingleOrder:
    """A total ordering of shingles, rarest first, backed by a fixed 4 MB lookup table.

    Any ordering gives the same join result, but this one keeps boilerplate out of the prefixes.
    Tokens at or above ``first_crowded`` are potential hot keys, too frequent for a single task.
    """

    width: int
    classes: np.ndarray
    first_crowded: int

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct tokens of each text in ascending order."""
        hashes, offsets = _hash_shingles(texts, self.width)
        tokens = (
            self.classes[hashes % _NUM_COUNTERS].astype(np.int64) << _HASH_BITS | hashes
        )
        for start, end in pairwise(offsets.tolist()):
            yield sorted_unique(tokens[start:end])


def count_shingles(texts: DataFrame, width: int) -> ShingleOrder:
    """Build a frequency ordering from hashed shingle counts, without shuffling the shingles."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(_NUM_COUNTERS, np.float32)
        for batch in slice_text_batches(batches):
            np.add.at(
                counts,
                _hash_shingles(batch["text"], width)[0] % _NUM_COUNTERS,
                np.float32(1),
            )
        return counts

    counts = sum_over_partitions(
        texts.select("text"), count_partition, _NUM_COUNTERS, np.float32
    )
    min_count = counts.min()

    def bucketize(count: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.log2(1 + count - min_count) * _FREQUENCY_BUCKETS_PER_DOUBLING, 255
        ).astype(np.uint8)

    first_hot_bucket = int(bucketize(2 * np.median(counts) + _HIGH_FREQUENCY_THRESHOLD))
    return ShingleOrder(width, bucketize(counts), first_hot_bucket << _HASH_BITS)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_SPACE)
    hashes, offsets = hash_windows(words.hashes(), words.offsets, width)
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64), offsets


def sorted_unique(tokens: np.ndarray) -> np.ndarray:
    """Sort and deduplicate tokens. Several times faster than ``np.unique`` on short arrays."""
    ordered = np.sort(tokens)
    is_first = np.ones(len(ordered), np.bool_)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    return ordered[is_first]
