"""Find and remove passages of benchmark items in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A document word
is *matched* if it lies in an occurrence of ``width`` consecutive words of an item, or of an
entire shorter item. Documents are scanned against a broadcast suffix automaton of the items, in
one pass and without a shuffle.

A benchmark larger than ``block_bytes`` is split into blocks. Each additional block rescans the
texts and stores only its matches, which are joined to the documents before the final pass.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trendrank.llm.batches import with_text_column
from trendrank.llm.corpus import select_id_and_text, read_corpus, unique_column_name
from trendrank.llm.suffix_automaton import SuffixAutomaton
from trendrank.llm.words import ALPHANUMERIC, Words, find_runs, split_words
from trendrank.operators.ordered import with_running_aggregates
from trendrank.sources.scratch import materialize

WINDOW_WORDS = 13
MAX_COVERAGE_PERCENT = 5

# An automaton takes about a hundred times the size of its items in each Python worker.
BLOCK_BYTES = 4 * 1024 * 1024

# Word and UTF-8 byte offsets are zero-based, and ends are exclusive.
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "start_byte", "end_byte")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.int64())),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("overlap", _OVERLAP_TYPE), ("rest", pa.string()), ("is_still_hit", pa.bool_())]
)

Span = tuple[int, int]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the matched ``spans`` and benchmark ``item_ids`` for every row of ``docs``.

    ``longest_match`` is the length of the longest match within a single item. A document is
    ``contaminated`` if it has matches covering at least ``max_coverage_percent`` of its words.

    In both inputs, null and empty texts have no words and long texts are not truncated. Null and
    duplicate document ids are preserved. Item ids are deduplicated, and an item with a null id
    produces matches but is omitted from ``item_ids``. Other columns are ignored. An empty
    benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    *prior_automata, last_automaton = _broadcast_automata(benchmark, width, block_bytes)
    df = _with_prior_matches(select_id_and_text(docs), "earlier", prior_automata)
    overlaps = with_text_column(
        df, "overlap", partial(_scan, last_automaton), _OVERLAP_TYPE, F.col("earlier")
    )
    overlap = F.col("overlap")
    return overlaps.select(
        "doc_id",
        "overlap.*",
        _count_matched_words(overlap).alias("n_hit"),
        _is_contaminated(overlap, max_coverage_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the remaining texts.

    Removing a span makes the surrounding words adjacent. If they form a new match, the document is
    also dropped, so the output contains no matches. All columns are preserved regardless of name
    or type, and texts without matches, including nulls, are unchanged. Edge cases are handled as
    in ``find_overlaps``.
    """
    *prior_automata, last_automaton = _broadcast_automata(benchmark, width, block_bytes)
    temp_col = unique_column_name(docs, "overlap")
    removal = F.col(temp_col)
    df = _with_prior_matches(docs, temp_col, prior_automata)
    cleaned_df = (
        with_text_column(
            df,
            temp_col,
            partial(_remove_overlaps, last_automaton),
            _REMOVAL_RESULT_TYPE,
            F.col(temp_col).alias("earlier"),
        )
        .where(
            ~_is_contaminated(removal.overlap, max_coverage_percent)
            & ~removal.is_still_hit
        )
        .withColumn("text", F.coalesce(removal.rest, "text"))
    )
    if prior_automata:
        modified_df = materialize(
            cleaned_df.where(removal.rest.isNotNull()).select("text")
        )
        digest_col = unique_column_name(docs, "digest")
        new_matches = _find_matches(modified_df, prior_automata).select(
            F.col("digest").alias(digest_col)
        )
        cleaned_df = cleaned_df.join(
            new_matches, _text_digest() == F.col(digest_col), "left_anti"
        )
    return cleaned_df.drop(temp_col)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    overlaps = find_overlaps(read_corpus(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _count_matched_words(overlap: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        overlap.spans, zero, lambda acc, span: acc + span.end - span.start
    )


def _is_contaminated(overlap: Column, max_coverage_percent: float) -> Column:
    num_matched = _count_matched_words(overlap)
    return (num_matched > 0) & (
        100 * num_matched >= max_coverage_percent * overlap.n_words
    )


def _broadcast_automata(
    benchmark: DataFrame, width: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast one automaton per block. Each broadcast stays on disk until a task reads it."""
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        words = split_words(block["text"].combine_chunks(), ALPHANUMERIC)
        item_words = np.split(words.vocabulary[words.codes], words.offsets[1:-1])
        items = list(zip(block["item_id"].to_pylist(), item_words))
        yield benchmark.sparkSession.sparkContext.broadcast(
            SuffixAutomaton(items, width)
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield at least one block of items, each no larger than ``block_bytes`` plus one item."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(
        F.col("text") != ""
    )
    text_bytes = F.octet_length("text")
    if (items.agg(F.sum(text_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    items = materialize(
        items.distinct().withColumn("hash", F.xxhash64("item_id", "text"))
    )
    offsets_df = with_running_aggregates(
        items, [], ["hash"], {"before": (F.sum, text_bytes)}
    )
    block_expr = F.floor(F.coalesce("before", F.lit(0)) / block_bytes)
    blocks_df = materialize(offsets_df.withColumn("block", block_expr))
    for (block_id,) in blocks_df.select("block").distinct().collect():
        yield blocks_df.where(F.col("block") == block_id).toArrow()


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _find_matches(texts: DataFrame, automata: Sequence[Broadcast]) -> DataFrame:
    """Return the ``digest`` of each distinct matched text and its ``hits`` across all automata."""

    def match_block(automaton: Broadcast) -> DataFrame:
        overlaps = with_text_column(
            texts, "overlap", partial(_scan, automaton), _OVERLAP_TYPE
        )
        matches = overlaps.where("overlap.longest_match > 0")
        return materialize(
            matches.select(_text_digest().alias("digest"), "overlap.*").distinct()
        )

    merged_overlap = F.struct(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("spans", "item_ids")
        ),
    )
    block_matches = reduce(DataFrame.union, map(match_block, automata))
    return materialize(
        block_matches.groupBy("digest").agg(merged_overlap.alias("hits"))
    )


def _with_prior_matches(
    docs: DataFrame, name: str, automata: Sequence[Broadcast]
) -> DataFrame:
    """Add a column with the matches from ``automata``, or null if there are none.

    The matches are materialised, so Spark knows their actual size when planning the join.
    """
    if not automata:
        return docs.withColumn(name, F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE)))
    digest_col = unique_column_name(docs, "digest")
    matches = _find_matches(docs.select("text"), automata).toDF(digest_col, name)
    return docs.join(matches, _text_digest() == F.col(digest_col), "left").drop(
        digest_col
    )


def _scan(automaton: Broadcast, rows: pa.RecordBatch) -> pa.Array:
    """Compute the overlap of each ``text``, merging in matches from ``earlier`` if present."""
    prior_matches = rows["earlier"] if "earlier" in rows.schema.names else None
    return _compute_overlaps(
        split_words(rows["text"], ALPHANUMERIC), automaton.value, prior_matches
    )


def _remove_overlaps(automaton: Broadcast, rows: pa.RecordBatch) -> pa.Array:
    """Remove matched spans from each text and rescan the result.

    Return the overlap, the cleaned text (``rest``, null if nothing matched) and whether it still
    has a match.
    """
    overlaps = _scan(automaton, rows)
    cleaned_bytes: list[bytes | None] = [None] * rows.num_rows
    for idx in pc.indices_nonzero(overlaps.field("longest_match")).to_pylist():
        data, spans = (
            rows["text"][idx].as_buffer().to_pybytes(),
            overlaps[idx]["spans"].as_py(),
        )
        starts = [0, *(span["end_byte"] for span in spans)]
        ends = [*(span["start_byte"] for span in spans), len(data)]
        cleaned_bytes[idx] = b"".join(
            data[start:end] for start, end in zip(starts, ends)
        )
    cleaned = pa.array(cleaned_bytes, pa.binary()).view(pa.string())
    match_lengths = _scan(automaton, pa.record_batch({"text": cleaned})).field(
        "longest_match"
    )
    return pa.StructArray.from_arrays(
        [overlaps, cleaned, pc.greater(match_lengths, 0)], type=_REMOVAL_RESULT_TYPE
    )


def _compute_overlaps(
    words: Words, automaton: SuffixAutomaton, prior_matches: pa.Array | None
) -> pa.Array:
    counts = words.counts
    longest = np.zeros_like(counts)
    spans: list[list[Span]] = [[] for _ in counts]
    item_ids: list[set[int | None]] = [set() for _ in counts]
    if prior_matches is not None:
        for idx in pc.indices_nonzero(prior_matches.is_valid()).to_pylist():
            prior = prior_matches[idx].as_py()
            longest[idx], item_ids[idx] = prior["longest_match"], set(prior["item_ids"])
            spans[idx] = [(span["start"], span["end"]) for span in prior["spans"]]

    for idx, start, end in _iter_candidate_runs(words, automaton):
        matches = list(automaton.matches(words.vocabulary[words.codes[start:end]]))
        if matches:
            offset = start - words.offsets[idx]
            longest[idx] = max(longest[idx], max(length for _, length, _ in matches))
            spans[idx] += _merged(
                [(offset + stop - length, offset + stop) for stop, length, _ in matches]
            )
            item_ids[idx] |= automaton.items_of({state for _, _, state in matches})

    def add_byte_offsets(word_offset: int, start: int, end: int) -> tuple[int, ...]:
        first = word_offset + start
        last = word_offset + end - 1
        return (
            start,
            end,
            words.first_byte[first],
            words.first_byte[last] + words.n_bytes[last],
        )

    output_spans = [
        [add_byte_offsets(word_offset, *span) for span in _merged(text_spans)]
        for word_offset, text_spans in zip(words.offsets, spans)
    ]
    columns = (
        counts,
        longest,
        output_spans,
        [sorted(ids - {None}) for ids in item_ids],
    )
    arrays = [
        pa.array(values, field.type) for values, field in zip(columns, _OVERLAP_TYPE)
    ]
    return pa.StructArray.from_arrays(arrays, type=_OVERLAP_TYPE)


def _iter_candidate_runs(
    words: Words, automaton: SuffixAutomaton
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each run of benchmark words long enough to match.

    An out-of-vocabulary word resets the automaton to its root, so only these runs need scanning.
    """
    in_vocabulary = np.fromiter(automaton.knows(words.vocabulary), np.bool_)[
        words.codes
    ]
    starts, ends = find_runs(in_vocabulary, words.offsets)
    is_candidate = ends - starts >= automaton.shortest_window
    text_indices = (
        np.searchsorted(words.offsets, starts[is_candidate], side="right") - 1
    )
    return zip(
        text_indices.tolist(),
        starts[is_candidate].tolist(),
        ends[is_candidate].tolist(),
    )


def _merged(spans: Sequence[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
