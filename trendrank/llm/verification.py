"""Compare blocks of shingle sets by exact Jaccard similarity, emitting link counts, not pairs."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from trendrank.llm.batches import Batches
from trendrank.llm.shingles import sorted_unique

LINK_SCHEMA = "member binary, root binary, n_links bigint"

# Each set counts as at least this many shingles, which limits the number of sets per block.
MIN_WEIGHT = 512

_MATRIX_COLUMNS = 4096

Link = tuple[bytes, bytes, int]


def verify_blocks(batches: Batches, percent: int, block_shingles: int) -> Batches:
    """Compare each block with itself and with its probe rows, in block-sized chunks.

    Input must be sorted by block (``host``, ``at``) and ``lane``, with the block's own rows before
    its probe rows (``visits``). Links within an ``in_core`` block are already known and skipped.

    Each comparison emits one row per linked ``member``, with the number of documents it links to
    and its ``root``, the smallest member of its connected component in that comparison.
    """

    def generate_links() -> Iterator[Link]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (*_, lane), group in groupby(rows, itemgetter("host", "at", "lane")):
            block_rows = []
            for is_probe, members in groupby(group, itemgetter("visits")):
                if not is_probe:
                    block_rows = list(members)
                    if lane == 0 and not block_rows[0]["in_core"]:
                        yield from _find_similar_links(block_rows, block_rows, percent)
                elif block_rows:
                    for probe_rows in _chunk_members(members, block_shingles):
                        yield from _find_similar_links(probe_rows, block_rows, percent)

    for links in batched(generate_links(), 10_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*links))), ["member", "root", "n_links"]
        )


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying indicator matrices."""
    flat_tokens = [np.concatenate(left), np.concatenate(right)]
    shared = np.intersect1d(*map(sorted_unique, flat_tokens), assume_unique=True)
    sizes = np.zeros((len(left), len(right)), np.int64)
    if sizes.size == 1 or len(shared) == 0:
        return sizes + len(shared)

    def build_matrices(
        sets: Sequence[np.ndarray], tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])
        columns = np.minimum(np.searchsorted(shared, tokens), len(shared) - 1)
        chunk_ids = np.where(shared[columns] == tokens, columns // _MATRIX_COLUMNS, -1)
        for chunk_id, start in enumerate(range(0, len(shared), _MATRIX_COLUMNS)):
            matrix = np.zeros(
                (len(sets), min(_MATRIX_COLUMNS, len(shared) - start)), np.float32
            )
            in_chunk = chunk_ids == chunk_id
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    for left_matrix, right_matrix in zip(
        build_matrices(left, flat_tokens[0]), build_matrices(right, flat_tokens[1])
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _chunk_members(
    members: Iterable[dict], block_shingles: int
) -> Iterator[list[dict]]:
    chunk, weight = [], 0
    for member in members:
        chunk.append(member)
        weight += max(len(member["tokens"]) // 8, MIN_WEIGHT)
        if weight >= block_shingles:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def _find_similar_links(
    left: list[dict], right: list[dict], percent: int
) -> Iterator[Link]:
    members = left if left is right else left + right
    if len(members) == 1:
        return
    left_slice = slice(len(left))
    right_slice = slice(-len(right), None)
    sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
    sizes = np.array([len(token_set) for token_set in sets])
    overlaps = compute_intersection_sizes(sets[left_slice], sets[right_slice])
    is_linked = 100 * overlaps >= percent * (
        sizes[left_slice, None] + sizes[right_slice] - overlaps
    )
    if left is right:
        is_linked = np.triu(is_linked, 1)

    doc_counts = np.array([member["copies"] for member in members])
    n_links = np.zeros_like(doc_counts)
    n_links[left_slice] += is_linked @ doc_counts[right_slice]
    n_links[right_slice] += doc_counts[left_slice] @ is_linked

    member_ids = [member["member"] for member in members]
    sorted_indices = sorted(range(len(member_ids)), key=member_ids.__getitem__)
    roots = np.argsort(sorted_indices)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for side, other_side, adjacency in (
            (left_slice, right_slice, is_linked),
            (right_slice, left_slice, is_linked.T),
        ):
            min_adjacent_roots = np.where(
                adjacency, roots[other_side], len(member_ids)
            ).min(axis=1)
            roots[side] = np.minimum(roots[side], min_adjacent_roots)
    for index in np.flatnonzero(n_links):
        yield member_ids[index], member_ids[sorted_indices[roots[index]]], int(
            n_links[index]
        )
