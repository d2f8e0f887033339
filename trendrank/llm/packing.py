"""Pack documents into training sequences by power-of-two decomposition.

A 2,600-token document is split into pieces of 1024, 1024, 512, 32 and 8 tokens. Each piece is a
separate sequence, and sequences are bucketed by length so a trainer can sample each batch from one
bucket. This avoids padding and cross-document attention (Pouransari et al., "Dataset
Decomposition", 2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.batches import (
    Batches,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from trendrank.llm.corpus import select_id_and_text, read_corpus
from trendrank.llm.tokenizing import (
    Encoder,
    get_default_vocabulary_path,
    with_ids_checksum,
)
from trendrank.operators.joins import broadcast_if_small
from trendrank.operators.ordered import with_running_aggregates
from trendrank.sources.scratch import materialize, create_scratch_folder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids array<int>, length bigint"
)


def split_power_of_two_pieces(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = n_tokens[:, None] // lengths
    piece_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(n_tokens)), piece_counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(n_tokens)), piece_counts.ravel())


def write_buckets(
    docs: DataFrame,
    path: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 0,
    max_length: int = 1024,
) -> None:
    """Tokenize and split each text, and write the pieces to ``path/length=N`` without a shuffle.

    ``end_id`` is appended to each document, so a null or empty text yields one piece of length 1.
    Long texts yield as many ``max_length`` pieces as fit. All rows are packed, including those with
    null or duplicate ids. Other columns are ignored, and empty input produces no buckets.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(vocabulary or get_default_vocabulary_path())
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = encoder.value.encode(batch["text"], end_id)
            n_tokens = np.diff(doc_offsets)
            doc_indices, lengths = split_power_of_two_pieces(n_tokens, max_length)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - doc_offsets[doc_indices],
                    "doc_tokens": n_tokens[doc_indices],
                    "ids": list_array(token_ids, offsets),
                    "length": lengths,
                }
            )

    map_batches(
        select_id_and_text(docs), tokenize_and_split, PIECE_SCHEMA
    ).write.partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the buckets and assign zero-based sequence ids in ascending order of length.

    ``sequence_id`` is the cumulative row count of earlier files plus the row's index in its file,
    so only per-file counts are sorted, never the token ids.
    """
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)
    pieces = pieces.select("*", "_metadata.file_name", "_metadata.row_index")
    file_keys = ["length", "file_name"]
    row_counts = materialize(pieces.groupBy(*file_keys).count())
    file_offsets = with_running_aggregates(
        row_counts, [], file_keys, {"before": (F.sum, F.col("count"))}
    )
    sequence_id = F.coalesce("before", F.lit(0)) + F.col("row_index")
    return pieces.join(
        broadcast_if_small(file_offsets, row_counts.count()), file_keys
    ).select(
        sequence_id.alias("sequence_id"),
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def pack_documents(docs: DataFrame, output: str | None = None, **options) -> DataFrame:
    """Write the buckets under ``output`` and return their sequences; see ``write_buckets``."""
    path = f"{output or create_scratch_folder(docs.sparkSession)}/sequences"
    write_buckets(docs, path, **options)
    return read_sequences(docs.sparkSession, path).withColumn(
        "offset", F.lit(0).cast("bigint")
    )


def power_of_two_packing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all documents and return each piece's position and token id checksum."""
    pieces = with_ids_checksum(pack_documents(read_corpus(spark, data_dir), output))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
