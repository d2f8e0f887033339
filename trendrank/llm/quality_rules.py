"""Filter out low-quality documents with a rule cascade that short-circuits on the first rejection.

Rules are profiled on a sample and ordered by rejections per nanosecond. The order affects only
the evaluation cost and which rule a rejection is attributed to, never whether a document is kept.
All rules are built-in row-level expressions, so they need no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.corpus import select_id_and_text, read_corpus
from trendrank.llm.expressions import count_characters, let

SAMPLE_ROWS = 400

# Java's \S matches anything except a space and \x09 to \x0D.
_WORD = r"\S+"


def _n_dup_lines(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _n_repeat_words(text: Column, words: Column) -> Column:
    """Count the words covered by duplicate trigrams, exactly and in O(n log n) by sorting.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the
    low bits. The few with equal hashes are sorted again as "word word word position" strings to
    rule out hash collisions.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    candidate_starts = _duplicate_key_positions(
        F.transform(
            starts,
            lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 32) + start,
        ),
        key=lambda entry: F.shiftright(entry, 32),
        position=lambda entry: entry.bitwiseAND(2**32 - 1),
    )
    duplicate_starts = _duplicate_key_positions(
        F.transform(
            candidate_starts, lambda start: F.concat_ws(" ", *trigram_at(start), start)
        ),
        key=lambda entry: F.substring_index(entry, " ", 3),
        position=lambda entry: F.substring_index(entry, " ", -1),
    )
    positions = F.flatten(
        F.transform(duplicate_starts, lambda start: F.sequence(start, start + 2))
    )
    return F.when(F.size(words) < 4, 0).otherwise(F.size(F.array_distinct(positions)))


def _duplicate_key_positions(
    entries: Column,
    key: Callable[[Column], Column],
    position: Callable[[Column], Column],
) -> Column:
    """Return the positions of entries with duplicate keys. Entries must sort by their key."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(ordered) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: key(ordered[i - 1]) == key(ordered[i])
        )
        pairs = F.transform(
            duplicate_indices, lambda i: F.array(ordered[i - 1], ordered[i])
        )
        positions = F.transform(
            F.flatten(pairs), lambda entry: position(entry).cast("int")
        )
        return F.when(F.size(ordered) < 2, F.array()).otherwise(
            F.array_distinct(positions)
        )

    return let(F.sort_array(entries), find_adjacent_duplicates)


# Metrics available to rules, as functions of a document's text and its array of words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: count_characters(text, "#*$%&|<>"),
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
    "n_lines": lambda text, words: F.regexp_count(text, F.lit(r"\S[^\n]*")),
    "n_letters": lambda text, words: count_characters(text, r"\p{L}\p{M}"),
    "n_capitals": lambda text, words: count_characters(text, r"\p{Lu}"),
}
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Document:
    """The input to a rule: ``text``, ``words`` and every metric by name.

    A metric is computed where a rule uses it, unless it is already among the precomputed columns.
    """

    def __init__(
        self, text: Column, words: Column, precomputed: Mapping[str, Column]
    ) -> None:
        self.text = text
        self.words = words
        self._known = precomputed

    def __getitem__(self, metric: str) -> Column:
        if metric in self._known:
            return self._known[metric]
        return METRICS[metric](self.text, self.words).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Callable[[Document], Column]


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    ),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule("short_words", lambda doc: doc["word_chars"] < 2 * doc["n_words"]),
    Rule("long_words", lambda doc: doc["word_chars"] > 16 * doc["n_words"]),
    Rule("few_letters", lambda doc: 2 * doc["n_letters"] < doc["word_chars"]),
    Rule("shouting", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """Each rule's runtime on a sample in nanoseconds, and rejected row counts per set of rules."""

    nanos: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by the number of remaining rows rejected per unit of cost."""
        ordered, remaining, counts = [], list(rules), dict(self.rejections)

        def score_rule(rule: Rule) -> tuple[float, float]:
            cost = max(self.nanos.get(rule.name, 0), 1)
            return (
                sum(count for names, count in counts.items() if rule.name in names)
                / cost,
                -cost,
            )

        while remaining:
            ordered.append(best := max(remaining, key=score_rule))
            remaining.remove(best)
            counts = {
                names: count
                for names, count in counts.items()
                if best.name not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` rows, timing each with the JVM clock.

    The ``precomputed`` metrics are evaluated up front and do not count towards a rule's cost.
    """
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def time_rules(doc: Document) -> Column:
        return F.array(
            *(
                F.struct(
                    clock.alias("began"),
                    rule.rejects(doc).alias("no"),
                    clock.alias("ended"),
                )
                for rule in rules
            )
        )

    sample_df = select_id_and_text(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials_df = _compute_metrics(sample_df, precomputed, time_rules).select(
        F.col("result").alias("trials")
    )
    nanos = [
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    ]
    outcomes = (
        trials_df.groupBy("trials.no").agg(F.count("*"), F.array(*nanos)).collect()
    )
    names = [rule.name for rule in rules]
    return RuleProfile(
        nanos={
            name: sum(row[2][i] for row in outcomes) for i, name in enumerate(names)
        },
        rejections={
            frozenset(
                name for name, rejected in zip(names, rejection_flags) if rejected
            ): count
            for rejection_flags, count, _ in outcomes
        },
    )


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    metrics: Sequence[str] = REPORTED_METRICS,
) -> DataFrame:
    """Return the requested ``metrics``, ``rejected_by`` and ``kept`` for each row of ``docs``.

    Texts are not truncated. A null or empty text has no words and is rejected as too short. Null
    and duplicate ids are preserved, other columns are ignored, and empty input gives no rows. A
    metric exactly at its threshold passes.
    """
    cascade = _build_cascade(profile_rules(docs, rules, metrics).order(rules))
    evaluated_df = _compute_metrics(select_id_and_text(docs), metrics, cascade)
    rejected_by = F.col("result")
    return evaluated_df.select(
        "doc_id",
        *metrics,
        rejected_by.alias("rejected_by"),
        rejected_by.isNull().alias("kept"),
    )


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    cascade = _build_cascade(profile_rules(docs, rules).order(rules))
    text = F.coalesce("text", F.lit(""))
    return docs.filter(
        let(
            _split_words(text), lambda words: cascade(Document(text, words, {}))
        ).isNull()
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it fails a base rule and whether it passes all."""
    evaluated_df = evaluate_documents(read_corpus(spark, data_dir))
    doc = Document(
        F.lit(None), F.lit(None), {name: F.col(name) for name in REPORTED_METRICS}
    )
    base_failed = _build_cascade(BASE_RULES)(doc).isNotNull()
    return evaluated_df.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _build_cascade(rules: Sequence[Rule]) -> Callable[[Document], Column]:
    """Build a function that returns the first rejecting rule's name; ``coalesce`` short-circuits."""
    return lambda doc: F.coalesce(
        *(F.when(rule.rejects(doc), rule.name) for rule in rules)
    )


def _compute_metrics(
    docs: DataFrame, metrics: Sequence[str], result_fn: Callable[[Document], Column]
) -> DataFrame:
    """Return ``doc_id``, the metrics and a ``result`` that can reuse them, tokenizing only once."""
    text = F.col("text")

    def compute_from_words(words: Column) -> Column:
        def build_row(values: Column) -> Column:
            precomputed = {
                name: values[i].alias(name) for i, name in enumerate(metrics)
            }
            return F.struct(
                *precomputed.values(),
                result_fn(Document(text, words, precomputed)).alias("result"),
            )

        doc = Document(text, words, {})
        return let(F.array(*(doc[name] for name in metrics)), build_row)

    return docs.select(
        "doc_id", F.inline(F.array(let(_split_words(text), compute_from_words)))
    )
