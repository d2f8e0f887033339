"""Store tokenised documents as ORC files that can be read stripe by stripe and pruned by id.

A token store is a directory of ORC files with one row per document: ``doc_id``, ``text_hash``,
``n_tokens`` and ``ids``. Rows are sorted by ``doc_id`` within and across files. ORC run-length
encodes the integers and keeps min/max statistics for every file, stripe and row group, plus a
Bloom filter per row group, so lookups by ``doc_id`` skip nearly all unrelated data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendrank.llm.batches import Batches, list_array, map_batches, slice_text_batches
from trendrank.llm.corpus import select_id_and_text, read_corpus
from trendrank.llm.tokenizing import (
    Encoder,
    get_default_vocabulary_path,
    with_ids_checksum,
)
from trendrank.operators.ordered import with_running_aggregates
from trendrank.sources.scratch import materialize, create_scratch_folder

TOKEN_SCHEMA = "doc_id bigint, text_hash bigint, n_tokens bigint, ids array<int>"
_SORT_COLUMNS = ("doc_id", "text_hash")


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    vocabulary: str | None = None,
    end_id: int = 2,
    stripe_bytes: int = 16 * 1024 * 1024,
    rows_per_index: int = 1000,
) -> None:
    """Encode each text, append ``end_id`` and write a store to ``path``, which must not exist.

    Texts are sorted before encoding because they are smaller than their token ids. Null or empty
    text encodes to just ``end_id``, and long texts are not split across rows. Null ``doc_id``
    values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by ``text_hash``.
    Other columns are ignored, and empty input produces an empty store.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(vocabulary or get_default_vocabulary_path())
    )

    def encode(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            key_columns = {name: batch[name] for name in _SORT_COLUMNS}
            token_columns = {
                "n_tokens": np.diff(offsets),
                "ids": list_array(ids, offsets),
            }
            yield pa.record_batch(key_columns | token_columns)

    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": rows_per_index,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # Rows are large, so check the current stripe's size more often than the default.
        "orc.rows.between.memory.checks": 500,
    }
    schema = StructType.fromDDL(TOKEN_SCHEMA)
    # Non-nullable elements let Spark copy the ids without per-element null checks.
    schema["ids"].dataType.containsNull = False
    map_batches(sorted_docs, encode, schema).write.options(**orc_options).orc(
        path, compression="zstd"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store's stripes in parallel. Passing ``doc_ids`` filters and prunes row groups."""
    tokens = spark.read.schema(TOKEN_SCHEMA).orc(path)
    return (
        tokens
        if doc_ids is None
        else tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokens: DataFrame) -> DataFrame:
    """Return each row's ``start`` offset in the global token stream, token count and checksum."""
    checksums = materialize(with_ids_checksum(tokens))
    with_offsets = with_running_aggregates(
        checksums, [], _SORT_COLUMNS, {"start": (F.sum, F.col("n_tokens"))}
    )
    start = F.coalesce("start", F.lit(0)).alias("start")
    return with_offsets.select("doc_id", start, "n_tokens", "ids_crc32")


def orc_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids, read the files back and return their manifest."""
    path = f"{output or create_scratch_folder(spark)}/tokens"
    write_token_files(read_corpus(spark, data_dir), path)
    return build_token_manifest(read_token_files(spark, path))
