"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_df,
    sorted_rows,
    with_conflicting_columns,
    write_corpus,
)
from trendrank.llm.pii import (
    find_personal_data,
    personal_data_spans,
    redact_personal_data,
)
from trendrank.llm.pii_candidates import KINDS
from trendrank.llm.pii_examples import generate_synthetic_examples


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return sum(term // 10 + term % 10 for term in weighted_digits) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def find_base_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def redact_texts(spark, texts, **options):
    rows = redact_personal_data(create_df(spark, enumerate(texts)), **options).collect()
    return [text for _, text in sorted(rows)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        " ",
        "😀",
        "é",
        "+",
        "(",
        "x",
        "\n",
        "1.2.3.4",
        "0255",
    ]
    fragments += [
        "256",
        "7",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
        "0" * 24,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    docs = [*enumerate([*texts, "a@b.c_d@e.f"]), *EDGE_CASE_DOCUMENTS]
    rows = personal_data_spans(spark, write_corpus(tmp_path, documents=docs)).collect()

    def build_summary_row(doc_id, spans):
        counts = (
            sum(span.startswith(f"{kind}:") for span in spans)
            for kind in BASE_DETECTORS
        )
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = [
        build_summary_row(doc_id, find_base_spans(text)) for doc_id, text in docs
    ]
    assert sorted_rows(row[:6] for row in rows) == sorted_rows(expected)
    spans_by_doc = {row.doc_id: row.spans.split(",") for row in rows}
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_doc[doc_id] if span in find_base_spans(text)
        ] == find_base_spans(text)


def test_model_is_accurate_on_unseen_examples(spark):
    examples = generate_synthetic_examples(spark, count=1000, seed=1).withColumn(
        "doc_id", F.xxhash64("text")
    )
    rows = find_personal_data(examples).join(examples, "doc_id").collect()
    pii_rows = [row for row in rows if row.marked]
    detected = [
        any((s.start, s.end) == tuple(row.marked[0]) for s in row.spans)
        for row in pii_rows
    ]
    false_positives = [
        any(not span.is_base for span in row.spans) for row in rows if not row.marked
    ]
    assert sum(detected) / len(detected) > 0.95
    assert sum(false_positives) / len(false_positives) < 0.03


def test_ambiguous_candidates_are_classified_by_context(spark):
    key = "9c8b4543a718dcc7f0c184a7e3e3cdc64c6a8f70"
    cases = {
        f'set token = "{key}" first': 'set token = "[SECRET]" first',
        f"see commit {key} first": f"see commit {key} first",
        "please call 212-555-0134 today": "please call [PHONE] today",
        "spare part 212-555-0134 fits": "spare part 212-555-0134 fits",
        "my card 4920 5813 7264 0517 broke": "my card [CARD] broke",
        "my order 4920581372640517 came": "my order 4920581372640517 came",
        "ann [at] example [dot] com": "[EMAIL]",
        "at +1 (212) 555-0134 192.0.2.204 now": "at [PHONE] [IP] now",
    }
    assert redact_texts(spark, cases) == list(cases.values())


def test_base_spans_are_redacted_regardless_of_threshold(spark):
    unreachable_thresholds = dict.fromkeys(KINDS, 1.1)
    text = "call 212-555-0134 or ann@example.com"
    assert redact_texts(spark, [text], min_probability=unreachable_thresholds) == [
        "call 212-555-0134 or [EMAIL]"
    ]


def test_overlapping_spans_merge_into_one_placeholder(spark):
    texts = ["😀 4111111111111111@192.0.2.1 é", "a@example.com,b@example.com"]
    assert redact_texts(spark, texts) == ["😀 [EMAIL] é", "[EMAIL],[EMAIL]"]


def test_long_repetitive_texts_and_many_spans_do_not_overflow_or_hang(spark):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
    ]
    texts = [*repetitive_texts, "x@y" + ".z" * 100_000, "é ann@example.com " * 5000]
    assert redact_texts(spark, texts) == [
        *repetitive_texts,
        "[EMAIL]",
        "é [EMAIL] " * 5000,
    ]


def test_preserves_rows_without_pii_and_extra_columns(spark):
    docs = with_conflicting_columns(create_df(spark, EDGE_CASE_DOCUMENTS))
    extra_values = tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    expected = [row + extra_values for row in EDGE_CASE_DOCUMENTS]
    assert sorted_rows(redact_personal_data(docs).collect()) == sorted_rows(expected)
    assert find_personal_data(create_df(spark, [])).collect() == []
