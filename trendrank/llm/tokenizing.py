"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
import zlib
from array import array
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from trendrank.llm.batches import (
    Batches,
    binary_array,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
)
from trendrank.llm.chunk_cache import ChunkCache
from trendrank.llm.words import match_byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNKS_PER_RUN = 64
# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD = (
    r"^ ?[A-Za-zÀ-ÖØ-öø-\x{24F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}]+$"
)
# Any pair of these UTF-8 lead and continuation bytes encodes a Latin or Cyrillic letter.
_LETTER_LEAD_BYTE = rb"[\xC3-\xC8\xD0\xD1]"
_LETTER_CONTINUATION_BYTE = rb"[\x80-\x96\x98-\xB6\xB8-\xBF]"


def get_default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a
    word. Splitting texts there and encoding each distinct chunk once is several times faster.
    Other tokenizers receive whole texts. Broadcast the encoder so that only the driver needs
    the vocabulary file and each worker reuses its chunk cache across tasks.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or t.single_word or " " in t.content
                for t in added_tokens
            )
        )
        added_token_bytes = [token.content.encode() for token in added_tokens]
        first_bytes = re.escape(
            b"".join(token_bytes[:1] for token_bytes in added_token_bytes)
        )
        # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
        self._begins_word = rb"[^\x00-\x20\xC2\xE1-\xE3%s]" % first_bytes
        self._follows_word = rb"[^0-9A-Za-z\x80-\xFF%s]" % re.escape(
            b"".join(added_token_bytes)
        )
        self._token_sizes = _token_sizes(self._tokenizer) if self._can_cut else None
        can_join = self._token_sizes is not None
        self._words_stay_apart = can_join and _preserves_word_boundaries(
            self._tokenizer
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        """The chunk cache, created lazily so that it is not broadcast."""
        return ChunkCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[text_offsets] = True
        if self._can_cut:
            is_boundary |= self._is_boundary(data, is_boundary)
        boundaries = np.flatnonzero(is_boundary)

        packed_ids, chunk_offsets = get_bytes_and_offsets(
            self._cache.ids_of(data, boundaries, self._ids_of)
        )
        offsets = chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        ids = np.insert(packed_ids.view(np.int32), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _is_boundary(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Flag offsets that no token spans: both ends of a word, and a newline preceding it."""
        is_boundary = np.zeros_like(is_text_start)
        is_boundary[:-2] = self._is_space_before_word(data) & ~is_text_start[1:-1]
        delimiters = np.flatnonzero(
            match_byte_class(data, self._follows_word) & ~is_boundary[:-1]
        )

        def matches_at(offset: int, byte_class: bytes) -> np.ndarray:
            return match_byte_class(
                data.take(delimiters + offset, mode="clip"), byte_class
            )

        after_letter = (
            matches_at(-2, _LETTER_LEAD_BYTE)
            & matches_at(-1, _LETTER_CONTINUATION_BYTE)
            & ~is_text_start[delimiters - 1]
        )
        is_boundary[delimiters[matches_at(-1, rb"[0-9A-Za-z]") | after_letter]] = True
        newlines = delimiters[
            matches_at(0, rb"\n")
            & matches_at(1, self._begins_word)
            & ~is_text_start[delimiters + 1]
        ]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
        return is_boundary

    def _is_space_before_word(self, data: np.ndarray) -> np.ndarray:
        """Flag spaces that precede a word. The mask excludes the last byte.

        Such a space is a boundary regardless of the preceding byte.
        """
        return (data[:-1] == ord(" ")) & match_byte_class(data, self._begins_word)[1:]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk.

        Regex pre-tokenization takes a quarter of the tokenizer's time, so plain words skip it
        when no merge can cross a word boundary.
        """
        texts = _decode_utf8(chunks)
        if not self._words_stay_apart:
            return self._encoded(texts)
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_indices = np.flatnonzero(is_word)
        other_indices = np.flatnonzero(~is_word)
        ids = []
        for indices, use_regex in ((word_indices, False), (other_indices, True)):
            self._tokenizer.pre_tokenizer.use_regex = use_regex
            ids.append(self._encoded(texts.take(indices)))
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([word_indices, other_indices]))
        )

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        """Run the tokenizer and return the packed token ids of each chunk.

        The tokenizer's per-text overhead is about the cost of encoding one word. To amortise it, a
        chunk that starts with a space and a word is concatenated with the previous chunk. The ids
        are then split back into chunks using the byte length of each token.
        """
        data, chunk_offsets = get_bytes_and_offsets(chunks)
        if self._token_sizes is None:
            ids, offsets = self._tokenize(data, chunk_offsets)
        else:
            can_join = np.zeros(len(data) + 1, np.bool_)
            can_join[:-2] = self._is_space_before_word(data)
            is_joined = can_join[chunk_offsets]
            # Exclude single-space chunks, since the following word belongs to a different chunk.
            is_joined[:-1] &= np.diff(chunk_offsets) > 1
            is_joined[::_CHUNKS_PER_RUN] = False
            ids, _ = self._tokenize(data, chunk_offsets[~is_joined])
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_sizes[ids]), chunk_offsets
            )
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), buffers)

    def _tokenize(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each ``data[starts[i]:starts[i + 1]]`` and return flattened ids and offsets."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = (
            binary_array(data, starts).cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        ids, offsets = array("i"), [0]
        for batch in batched(texts, 64):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets, np.int64)


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token in a byte-level tokenizer, or None if it can vary."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    has_fixed_sizes = (
        isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(model.token_to_id(char) is not None for char in ByteLevel.alphabet())
        and all(
            token.content.isascii()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not has_fixed_sizes:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a byte-level BPE model encodes words identically alone and concatenated."""
    if tokenizer.model.ignore_merges or tokenizer.model.dropout:
        return False
    decoder = decoders.ByteLevel()
    # Byte-level tokens represent a space as Ġ.
    tokens_with_space = (
        decoder.decode([token]) for token in tokenizer.get_vocab() if "Ġ" in token[1:]
    )
    return not any(re.search(r"\S ", text) for text in tokens_with_space)


def _decode_utf8(chunks: pa.Array) -> pa.Array:
    """Decode byte strings as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return chunks.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        )


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian uint32."""
    without_ids = df.drop("ids")

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(batch["ids"].offsets.to_numpy().tolist())
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    return map_batches(
        df, add_checksums, f"{without_ids.schema.toDDL()}, ids_crc32 bigint"
    )
