"""Find cliques of similar shingle sets without pairwise comparisons.

Let d(A, B) be the size of the symmetric difference. Two sets meet the Jaccard threshold iff
``(100 + percent) * d(A, B) <= (100 - percent) * (|A| + |B|)``. For any *centre* C, the triangle
inequality gives d(A, B) <= d(A, C) + d(B, C), so all sets with
``(100 + percent) * d(A, C) <= (100 - percent) * |A|`` form a clique. A poor centre makes the
clique smaller, but never causes false positives.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from trendrank.llm.batches import Batches, map_batches


def find_centres(blocks_df: DataFrame) -> DataFrame:
    """Compute the ``centre`` of each ``host``: the tokens present in a majority of its sets.

    Each host must have at most one block of sets. The centre's digest is the clique's
    ``component`` id.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        tokens = np.concatenate([_unpack_tokens(packed) for packed in block["tokens"]])
        distinct, counts = np.unique(tokens, return_counts=True)
        centre = distinct[2 * counts > block.num_rows].tobytes()
        digest = xxhash.xxh3_128_digest(centre)
        return pa.table(
            {"host": block["host"][:1], "component": [digest], "centre": [centre]}
        )

    schema = (
        f"{blocks_df.select('host').schema.toDDL()}, component binary, centre binary"
    )
    return (
        blocks_df.select("host", "tokens")
        .groupBy("host")
        .applyInArrow(compute_centre, schema)
    )


def find_clique_members(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return ``member`` and ``component`` of rows whose token set is in its centre's clique."""

    def is_clique_member(tokens: pa.Scalar, centre: pa.Scalar) -> bool:
        member_tokens = _unpack_tokens(tokens)
        distance = len(
            np.setxor1d(member_tokens, _unpack_tokens(centre), assume_unique=True)
        )
        return (100 + percent) * distance <= (100 - percent) * len(member_tokens)

    def filter_members(batches: Batches) -> Batches:
        for batch in batches:
            mask = pa.array(
                map(is_clique_member, batch["tokens"], batch["centre"]), pa.bool_()
            )
            yield batch.select(["member", "component"]).filter(mask)

    candidates_df = sets_df.select("member", "component", "tokens", "centre")
    return map_batches(candidates_df, filter_members, "member binary, component binary")


def _unpack_tokens(tokens: pa.Scalar) -> np.ndarray:
    return np.frombuffer(tokens.as_buffer(), np.int64)
