import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    sorted_rows,
    with_conflicting_columns,
    words,
)
from trendrank.llm.quality_rules import (
    REPORTED_METRICS,
    STANDARD_RULES,
    Rule,
    RuleProfile,
    evaluate_documents,
    filter_documents,
    profile_rules,
)

# Synthetic low-quality texts, each violating exactly one rule.
REJECTED_TEXTS = {
    "too_short": make_text(49, 1),
    "repeated_phrases": " ".join(words(30, 2) * 2),
    "many_symbols": "# ".join(words(60, 3)),
    "repeated_lines": "".join(f"{make_text(9, i)}\nmenu\nmenu\n" for i in range(12)),
    "short_words": " ".join(
        random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=60)
    ),
    "long_words": " ".join(word * 5 for word in words(60, 5)),
    "few_letters": " ".join(str(1000 + i) for i in range(60)),
    "shouting": make_text(60, 6).upper(),
}


def reference_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "1",
        "\x01",
        "😀",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    docs = [
        *enumerate([*texts, "a a a", "a a a a", "a b c a b c"]),
        *EDGE_CASE_DOCUMENTS,
    ]
    evaluated_df = evaluate_documents(with_conflicting_columns(create_df(spark, docs)))
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in docs]
    assert sorted_rows(
        evaluated_df.select("doc_id", *REPORTED_METRICS).collect()
    ) == sorted_rows(expected)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 400,000 distinct trigrams, about 18 pairs collide on 32 bits of their hashes.
    text = " ".join(f"w{i}" for i in range(400_000)) + " w7 w8 w9"
    assert evaluate_documents(create_df(spark, [(1, text)])).first().n_repeat_words == 6


def test_rules_reject_violations_and_accept_boundary_values(spark):
    boundary_texts = [
        make_text(50, 7),
        " ".join(words(15, 8) + words(30, 9) + words(15, 8)),
    ]
    rows = evaluate_documents(
        create_df(spark, enumerate([*REJECTED_TEXTS.values(), *boundary_texts]))
    ).collect()
    assert [row.rejected_by for row in sorted(rows)] == [*REJECTED_TEXTS, None, None]
    assert [row.kept for row in sorted(rows)] == [False] * len(REJECTED_TEXTS) + [
        True,
        True,
    ]


def test_filter_preserves_all_columns_of_valid_documents(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(REJECTED_TEXTS.values()), *EDGE_CASE_DOCUMENTS])
    )
    valid_df = docs_df.filter("doc_id IS NULL OR doc_id IN (9004, 9006)")
    assert sorted_rows(filter_documents(docs_df).collect()) == sorted_rows(
        valid_df.collect()
    )
    assert filter_documents(create_df(spark, [])).collect() == []
    assert evaluate_documents(create_df(spark, [])).collect() == []


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "cheap", "twin", "other")]
    profile = RuleProfile(
        nanos={"slow": 1000, "cheap": 10, "twin": 11, "other": 20},
        rejections={
            frozenset({"slow", "cheap", "twin"}): 50,
            frozenset({"slow"}): 40,
            frozenset({"other"}): 5,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "other",
        "slow",
        "twin",
    ]


def test_profile_measures_cost_and_rejections(spark):
    docs_df = create_df(
        spark, [(i, make_text(20_000 if i % 2 else 5, i)) for i in range(20)]
    )
    profile = profile_rules(docs_df, STANDARD_RULES)
    assert profile.rejections == {frozenset(): 10, frozenset({"too_short"}): 10}
    assert profile.nanos["repeated_phrases"] > profile.nanos["too_short"]


def test_filter_short_circuits_after_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(
        "trendrank.llm.quality_rules.profile_rules", lambda *_: RuleProfile({}, {})
    )
    asserting_rule = Rule(
        "trap", lambda doc: F.assert_true(doc["n_words"] >= 50).isNotNull()
    )
    docs_df = create_df(spark, [(1, "short"), (2, make_text(60, 1))]).repartition(2)
    filtered_df = filter_documents(docs_df, [STANDARD_RULES[0], asserting_rule])
    assert [row.doc_id for row in filtered_df.collect()] == [2]
