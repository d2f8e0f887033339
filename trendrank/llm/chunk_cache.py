"""Cache the token ids of text chunks, so that a worker tokenises each chunk once."""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from trendrank.llm.batches import binary_array, get_bytes_and_offsets

# Limit per Python worker, excluding 16 MB of slots; enough for about a million words. An entry
# takes at least 24 bytes, so the load factor stays below 0.5.
_MAX_REMEMBERED_BYTES = 40 * 1024 * 1024
_SLOT_BITS = 22
# Small enough for a lookup's arrays to fit in the CPU cache.
_CHUNKS_PER_LOOKUP = 32 * 1024

_KEY_BYTES = 16
_PREFIX_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ChunkCache:
    """A hash table from chunks to packed token ids, with constant-time lookups.

    There is no eviction: frequent chunks appear early, so a full cache just stops adding entries.
    Entries are numbered from 1, and 0 marks an empty slot or a cache miss.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((1, 2), np.uint64)
        self._offsets = np.zeros(2, np.int64)
        self._packed = np.zeros(0, np.uint8)
        self._size = 1

    def ids_of(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the packed ids of each ``data[offsets[i]:offsets[i + 1]]``, encoding misses."""
        entries = np.empty(len(offsets) - 1, np.int32)
        for start in range(0, len(entries), _CHUNKS_PER_LOOKUP):
            end = start + _CHUNKS_PER_LOOKUP
            entries[start:end] = self._find(
                _compute_keys(data, offsets[start : end + 1])
            )

        misses = np.flatnonzero(entries == 0)
        uncached = binary_array(data, offsets).take(misses).dictionary_encode()
        entries[misses] = self._size + uncached.indices.to_numpy()
        return self._extended(uncached.dictionary, encode(uncached.dictionary)).take(
            entries
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's entry by linear probing, returning 0 for a miss."""

        def is_collision(entries: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
            differences = self._keys.take(entries, axis=0) ^ lookup_keys
            return ((differences[:, 0] | differences[:, 1]) != 0) & (entries != 0)

        slots = _hash_to_slots(keys)
        entries = self._slots.take(slots)
        pending = np.flatnonzero(is_collision(entries, keys))
        while len(pending):
            slots[pending] += 1
            entries[pending] = self._slots.take(slots[pending], mode="wrap")
            pending = pending[
                is_collision(entries[pending], keys.take(pending, axis=0))
            ]
        return entries

    def _extended(self, chunks: pa.Array, ids: pa.Array) -> pa.Array:
        """Return all cached ids followed by ``ids``, and cache the new chunks that fit."""
        packed, offsets = get_bytes_and_offsets(ids)
        next_entry = self._size
        used_bytes = self._offsets[self._size]
        self._packed = _written(self._packed, used_bytes, packed)
        self._offsets = _written(self._offsets, next_entry, used_bytes + offsets)

        entries = np.arange(next_entry, next_entry + len(chunks))
        required_bytes = (
            entries * (_KEY_BYTES + self._offsets.itemsize) + used_bytes + offsets[1:]
        )
        self._remember(
            chunks[: np.count_nonzero(required_bytes <= _MAX_REMEMBERED_BYTES)]
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._packed)]
        return pa.Array.from_buffers(
            pa.large_binary(), next_entry + len(chunks), buffers
        )

    def _remember(self, chunks: pa.Array) -> None:
        """Insert ``chunks`` as the next entries. They must be distinct and not already cached."""
        keys = _compute_keys(*get_bytes_and_offsets(chunks))
        slots = _hash_to_slots(keys)
        entries = np.arange(self._size, self._size + len(keys))
        self._keys = _written(self._keys, self._size, keys)
        self._size += len(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_pending = self._slots[slots] != entries
            slots = (slots[is_pending] + 1) % len(self._slots)
            entries = entries[is_pending]


def _compute_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a 128-bit key per chunk from its bytes and length, or a digest if it is too long."""
    padded = np.concatenate(
        [data[offsets[0] : offsets[-1]], np.zeros(_KEY_BYTES, np.uint8)]
    )
    offsets = offsets - offsets[0]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    windows = np.ndarray(
        len(padded) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", padded, strides=1
    )
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _PREFIX_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths

    long_indices = np.flatnonzero(lengths == _KEY_BYTES)
    chunks = binary_array(padded, offsets).take(long_indices).dictionary_encode()
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
    digests = b"".join(
        blake2b(chunk, digest_size=_KEY_BYTES - 1).digest() for chunk in distinct
    )
    digests = np.frombuffer(digests, np.uint8).reshape(-1, _KEY_BYTES - 1)
    keys.view(np.uint8)[long_indices, :-1] = digests[chunks.indices.to_numpy()]
    return keys


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    """Hash each key to its initial probe slot."""
    hashes = keys[:, 0] * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes += keys[:, 1]
    hashes *= _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` to ``buffer`` at ``start`` and return it, reallocating if needed."""
    end = start + len(values)
    if end > len(buffer):
        prefix = buffer[:start]
        buffer = np.empty((2 * end, *buffer.shape[1:]), buffer.dtype)
        buffer[:start] = prefix
    buffer[start:end] = values
    return buffer
