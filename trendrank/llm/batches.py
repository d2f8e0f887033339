"""Run vectorised Python over Arrow batches of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from trendrank.operators.parsing import evaluate_once

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays take tens of times the size of the input slice.
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUM_CHUNK_SIZE = 2048


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a function that imports this library."""
    _prepare_workers(df.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(run, schema)


def with_text_column(
    df: DataFrame,
    name: str,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: pa.DataType,
    *inputs: Column,
) -> DataFrame:
    """Add or replace a column by applying ``func`` to slices of ``text`` and any extra ``inputs``.

    The other columns never leave the JVM, so they may have any name and any type.
    """
    _prepare_workers(df.sparkSession)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            func, slice_text_batches(map(pa.RecordBatch.from_struct_array, structs))
        )
        _release_unused_memory()

    result = F.arrow_udf(run, from_arrow_type(return_type))(
        F.struct(F.expr("text AS text"), *inputs)
    )
    return evaluate_once(df, name, result)


def _prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers and limit the Arrow batch size.

    On a cluster, the library is installed or shipped with ``--py-files``. In local mode, workers
    are pointed at this copy. The batch size defaults to ``SLICE_BYTES`` unless the session sets
    it: with Spark's 64 MB default, the JVM's off-heap buffers grow by gigabytes.
    """
    conf, context = spark.conf, spark.sparkContext
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    if context.master.startswith("local"):
        context.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so that reused workers do not hold memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices whose ``text`` size is at most ``SLICE_BYTES`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array of the lists ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow array of the byte strings ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_over_partitions(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], size: int, dtype: type
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partial_sum`` returns for each partition.

    The vectors are shuffled in chunks and summed incrementally, so no process holds more than one
    vector's worth of data, regardless of the number of partitions.
    """
    schema = "start int, chunk binary"

    def to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(chunks), pa.int32()), "chunk": packed}
        )

    def split_partial_sum(batches: Batches) -> Batches:
        vector = partial_sum(batches).astype(dtype, copy=False)
        chunks = {
            start: vector[start : start + _SUM_CHUNK_SIZE]
            for start in range(0, size, _SUM_CHUNK_SIZE)
        }
        yield to_batch({start: chunk for start, chunk in chunks.items() if chunk.any()})

    def sum_chunks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    chunk.as_buffer(), dtype
                )
        yield to_batch(sums)

    chunks_df = map_batches(df, split_partial_sum, schema).repartition("start")
    total = np.zeros(size, dtype)
    for start, chunk in map_batches(chunks_df, sum_chunks, schema).collect():
        total[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(chunk, dtype)
    return total
