import pyarrow as pa

from trendrank.llm.batches import get_bytes_and_offsets
from trendrank.llm.chunk_cache import ChunkCache


def get_cache_misses(cache, chunks):
    """Look up chunks with a stub encoder that reverses their bytes, and return the cache misses."""
    misses = []

    def encode(uncached):
        misses.extend(uncached.to_pylist())
        return pa.array(
            [chunk[::-1] for chunk in uncached.to_pylist()], pa.large_binary()
        )

    ids = cache.ids_of(*get_bytes_and_offsets(pa.array(chunks, pa.binary())), encode)
    assert ids.to_pylist() == [chunk[::-1] for chunk in chunks]
    return misses


def test_distinguishes_chunks_differing_by_one_byte_or_length():
    chunks = [bytes(length) for length in range(300)]
    chunks += [
        bytes(before) + b"x" + bytes(after)
        for before in range(20)
        for after in range(20)
    ]
    cache = ChunkCache()
    assert get_cache_misses(cache, []) == []
    assert get_cache_misses(cache, chunks[::2] * 2) == chunks[::2]
    assert get_cache_misses(cache, chunks) == chunks[1::2]
    assert get_cache_misses(cache, chunks[::-1]) == []


def test_full_cache_with_collisions_retains_earliest_chunks_and_returns_all_ids(
    monkeypatch,
):
    monkeypatch.setattr("trendrank.llm.chunk_cache._SLOT_BITS", 6)
    monkeypatch.setattr(
        "trendrank.llm.chunk_cache._MAX_REMEMBERED_BYTES", 63 * (24 + 4)
    )
    monkeypatch.setattr("trendrank.llm.chunk_cache._CHUNKS_PER_LOOKUP", 7)
    chunks = [b"%04d" % i for i in range(200)]
    cache = ChunkCache()
    assert get_cache_misses(cache, chunks[:40]) == chunks[:40]
    assert get_cache_misses(cache, chunks) == chunks[40:]
    assert get_cache_misses(cache, chunks[::-1]) == chunks[:62:-1]
    assert get_cache_misses(cache, chunks[:63]) == []
