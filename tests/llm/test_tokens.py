import os
import time
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    sorted_rows,
    with_conflicting_columns,
    write_corpus,
)
from trendrank.llm.batches import slice_text_batches
from trendrank.llm.packing import (
    split_power_of_two_pieces,
    pack_documents,
    power_of_two_packing,
)
from trendrank.llm.token_files import (
    orc_token_files,
    read_token_files,
    write_token_files,
)
from trendrank.llm.tokenizing import Encoder, get_default_vocabulary_path

DOCUMENTS = [(7 * i % 61, make_text(9 * i, i)) for i in range(61)] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_default_vocabulary_path())


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


TEXT_FRAGMENTS = [
    *" \n\t\r.,'|<>-_aZ09sé😀\x00\x1c\x85\xa0 　",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
tricky_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.none() | tricky_text | st.text(), max_size=6))
def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=2
    )
    ids_per_text = [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert ids_per_text == [[*ids_of(text), 2] for text in texts]


def test_uncached_words_are_batched_and_tokenized_once(ids_of):
    words = ["".join(letters) for letters in product("aeknrsté", repeat=4)]
    text = " ".join(words)
    encoder = Encoder(get_default_vocabulary_path())
    encoder._tokenizer = tokenizer = Mock(wraps=encoder._tokenizer)
    for input_text in (text, " ".join([words[0], *words[:0:-1]])):
        ids, _ = encoder.encode(pa.array([input_text]), end_id=0)
        assert list(ids) == [*ids_of(input_text), 0]
    tokenizer_inputs = [
        segment
        for call in tokenizer.encode_batch_fast.call_args_list
        for segment in call.args[0]
    ]
    assert "".join(tokenizer_inputs) == text
    assert len(tokenizer_inputs) < len(words) / 20


def test_lookup_does_not_slow_down_as_cache_grows():
    encoder = Encoder(get_default_vocabulary_path())

    def time_lookup():
        start = time.thread_time()
        encoder.encode(pa.array(["a few known words"]), end_id=0)
        return time.thread_time() - start

    baseline_seconds = min(time_lookup() for _ in range(30))
    words = map("".join, product("aeinorstl", repeat=6))
    encoder.encode(pa.array([" ".join(words)]), end_id=0)
    assert min(time_lookup() for _ in range(30)) < 4 * baseline_seconds


def test_plain_words_skip_pre_tokenizer_regex(ids_of):
    encoder = Encoder(get_default_vocabulary_path())
    tokenizer = encoder._tokenizer
    text_by_use_regex = defaultdict(str)

    def record_and_encode(segments, **kwargs):
        text_by_use_regex[tokenizer.pre_tokenizer.use_regex] += "".join(segments)
        return tokenizer.encode_batch_fast(segments, **kwargs)

    encoder._tokenizer = Mock(
        pre_tokenizer=tokenizer.pre_tokenizer, encode_batch_fast=record_and_encode
    )
    text = "The café owner's 3rd λόγος слово a×b"
    ids, _ = encoder.encode(pa.array([text]), end_id=0)
    assert list(ids) == [*ids_of(text), 0]
    assert text_by_use_regex == {
        False: "The café owner λόγος слово",
        True: "'s 3rd a×b",
    }


def test_two_byte_characters_encode_correctly_within_and_between_words(encoder, ids_of):
    text = "".join(
        " _ __ the_ _the th_e _.\n\n_ \n_'s".replace("_", chr(n)) for n in range(2048)
    )
    ids, _ = encoder.encode(pa.array([text]), end_id=0)
    assert list(ids) == [*ids_of(text), 0]


@pytest.mark.parametrize(
    ("merges", "options"),
    [([("a", "Ġ")], {}), ([("ł", "Ġ")], {}), ([], {"ignore_merges": True})],
)
def test_supports_vocabularies_requiring_pre_tokenization(tmp_path, merges, options):
    tokens = [*sorted(ByteLevel.alphabet()), "Ġb", *map("".join, merges)]
    tokenizer = Tokenizer(
        BPE({token: i for i, token in enumerate(tokens)}, merges, **options)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    path = str(tmp_path / "vocabulary.json")
    tokenizer.save(path)
    text = "a b à c"
    ids, _ = Encoder(path).encode(pa.array([text]), end_id=0)
    assert list(ids[:-1]) == tokenizer.encode(text, add_special_tokens=False).ids


def test_trailing_whitespace_does_not_leak_into_next_text(tmp_path):
    merges = [("Ġ", "Ġ"), ("Ċ", "Ċ")]
    tokens = [*sorted(ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(BPE({token: i for i, token in enumerate(tokens)}, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    path = str(tmp_path / "vocabulary.json")
    tokenizer.save(path)
    texts = ["one  ", "two\n\n", "three\n\nfour  five"]
    ids, _ = Encoder(path).encode(pa.array(texts), end_id=0)
    assert list(ids) == [
        token_id for text in texts for token_id in (*tokenizer.encode(text).ids, 0)
    ]


def test_invalid_utf8_does_not_misalign_token_ids(ids_of):
    # Synthetic texts containing invalid UTF-8.
    texts = [b"one \xff two thr\xc3", b" four \xf0\x9f five", b"six two five four"]
    ids, offsets = Encoder(get_default_vocabulary_path()).encode(
        pa.array(texts).view(pa.string()), end_id=0
    )
    ids_per_text = [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert ids_per_text == [
        [*ids_of(text.decode(errors="replace")), 0] for text in texts
    ]


@pytest.mark.parametrize(
    ("lacking", "options", "added"),
    [("e", {}, []), ("", {"end_of_word_suffix": "</w>"}, []), ("", {}, ["é"])],
)
def test_supports_vocabularies_without_lossless_byte_mapping(
    tmp_path, lacking, options, added
):
    letters = sorted(set(ByteLevel.alphabet()) - set(lacking))
    tokenizer = Tokenizer(
        BPE({letter: i for i, letter in enumerate(letters)}, [], **options)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    path = str(tmp_path / "vocabulary.json")
    tokenizer.save(path)
    text = "the café near the green tree near a café"
    ids, _ = Encoder(path).encode(pa.array([text]), end_id=0)
    assert list(ids[:-1]) == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    text = "It's  ÉTÉ, isn't it? 12.5"
    ids, _ = Encoder(path).encode(pa.array([text]), end_id=0)
    assert (
        list(ids[:-1])
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_batch_slicing_preserves_row_boundaries_and_order(monkeypatch):
    monkeypatch.setattr("trendrank.llm.batches.SLICE_BYTES", 10)
    texts = ["aaaaaa", None, "bbbbbb", "c" * 35, "", "d"]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [])
    ]
    slices = [batch["text"].to_pylist() for batch in slice_text_batches(batches)]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_token_files_round_trip_in_doc_id_order(
    spark, split_hot_keys, tmp_path, ids_of
):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    manifest = (
        orc_token_files(spark, data_dir, output=str(tmp_path))
        .orderBy("start")
        .collect()
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    stored_rows = [row for path in files for row in orc.read_table(path).to_pylist()]

    expected = [(doc_id, [*ids_of(text), 2]) for doc_id, text in DOCUMENTS]
    assert sorted_rows(
        (row["doc_id"], row["ids"]) for row in stored_rows
    ) == sorted_rows(expected)
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    start_offsets = np.cumsum([0, *(len(row["ids"]) for row in stored_rows)])
    assert list(map(tuple, manifest)) == [
        (row["doc_id"], start, len(row["ids"]), checksum(row["ids"]))
        for row, start in zip(stored_rows, start_offsets)
    ]


def test_stripes_indexes_and_bloom_filters_prune_reads(spark, tmp_path, ids_of):
    docs_df = with_conflicting_columns(
        create_df(spark, [(2 * i, make_text(60, i)) for i in range(4000)])
    )
    path = tmp_path / "tokens"
    write_token_files(docs_df, str(path), stripe_bytes=64 * 1024, rows_per_index=1000)
    assert max(orc.ORCFile(file).nstripes for file in path.glob("*.orc")) > 1

    def read_with_scan_count(doc_id):
        tokens_df = read_token_files(spark, str(path), [doc_id])
        token_ids = [row.ids for row in tokens_df.collect()]
        scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return token_ids, scan.metrics().apply("numOutputRows").value()

    token_ids, rows_scanned = read_with_scan_count(2500)
    assert token_ids == [[*ids_of(make_text(60, 1250)), 2]] and rows_scanned <= 1000
    # The odd ID is within a row group's min/max range, so only the Bloom filter can prune that group.
    assert read_with_scan_count(2501) == ([], 0)


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_power_of_two_pieces(np.array([2600, 1, 1024, 7]), 1024)
    assert list(lengths) == [1024, 1024, 512, 32, 8, 1, 1024, 4, 2, 1]
    assert list(doc_indices) == [0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_each_token_is_packed_into_exactly_one_unpadded_sequence(
    spark, tmp_path, ids_of
):
    expected = []
    for doc_id, text in DOCUMENTS:
        ids, start = [*ids_of(text), 0], 0
        while start < len(ids):
            length = min(1024, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, checksum(ids[start:][:length]), len(ids))
            )
            start += length
    rows = power_of_two_packing(
        spark, write_corpus(tmp_path, documents=DOCUMENTS)
    ).collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)
    assert {row.offset for row in rows} == {0}


def test_sequences_are_numbered_by_length_bucket_and_reconstruct_documents(
    spark, tmp_path, ids_of
):
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS[:61])).repartition(3)
    rows = sorted(pack_documents(docs_df, str(tmp_path), max_length=64).collect())
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [len(row.ids) for row in rows] == sorted(row.length for row in rows)
    assert len(list((tmp_path / "sequences").glob("length=*"))) == 7
    ids_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        ids_by_doc[row.doc_id] += row.ids
    assert ids_by_doc == {doc_id: [*ids_of(text), 0] for doc_id, text in DOCUMENTS[:61]}


def test_handles_empty_input_and_rejects_invalid_max_length(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    assert orc_token_files(spark, data_dir).collect() == []
    assert power_of_two_packing(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_df(spark, []), max_length=1000)
