"""Vectorised word splitting and sliding-window hashing for batches of texts."""

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendrank.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Regex byte classes that define a word. Each matches all bytes of non-ASCII characters.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"
NOT_NEWLINE = rb"[^\n]"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    first_byte: np.ndarray
    n_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]


@cache
def build_byte_table(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes in a regex class to 1 and the rest to 0."""
    return bytes(bool(re.fullmatch(members, bytes([value]))) for value in range(256))


def match_byte_class(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    return np.frombuffer(data.tobytes().translate(build_byte_table(members)), np.bool_)


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, np.bool_)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_words(texts: pa.Array, members: bytes, lower: bool = True) -> Words:
    """Split texts into maximal runs of bytes matching ``members``, lowercasing A-Z if ``lower``."""
    data, text_offsets = get_bytes_and_offsets(
        pc.ascii_lower(texts) if lower else texts
    )
    is_word_byte = match_byte_class(data, members)
    starts, ends = find_runs(is_word_byte, text_offsets)
    lengths = ends - starts
    encoded = binary_array(
        data[is_word_byte], lengths_to_offsets(lengths)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        vocabulary=encoded.dictionary.to_numpy(zero_copy_only=False),
        codes=encoded.indices.to_numpy(),
        offsets=offsets,
        first_byte=starts - np.repeat(text_offsets[:-1], np.diff(offsets)),
        n_bytes=lengths,
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` words per text; return the hashes and their offsets.

    A non-empty text with fewer than ``width`` words produces a single window.
    """
    counts = np.diff(offsets)
    remaining = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    window_hashes = hashes.copy()
    for shift in range(1, width):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
    is_window_start = remaining >= np.repeat(np.minimum(counts, width), counts)
    return window_hashes[is_window_start], lengths_to_offsets(
        np.maximum(counts - width + 1, counts > 0)
    )
