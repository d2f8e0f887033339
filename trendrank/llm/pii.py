"""Detect and redact PII using regex candidate generators and a gradient-boosted tree classifier.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
*base* spans, which are always accepted. Ambiguous candidates, such as local phone numbers,
mistyped cards and access keys, are classified on format and context features. The fitted trees are
exported as one SQL expression, so inference is a single pass with no Python UDFs or shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.calibration import Calibration, fit_calibration
from trendrank.llm.corpus import select_id_and_text, read_corpus, unique_column_name
from trendrank.llm.expressions import let, prefix_scan
from trendrank.llm.pii_candidates import GENERATORS, KINDS, find_candidate_spans
from trendrank.llm.pii_examples import generate_synthetic_examples
from trendrank.sources.scratch import materialize

# Minimum probability for redacting a candidate; lower for kinds where a leak does more harm.
MIN_PROBABILITY = dict.fromkeys(KINDS, 0.5) | {
    "card": 0.3,
    "national_id": 0.3,
    "secret": 0.3,
}


@dataclass(frozen=True)
class SpanModel:
    """The GBT margin as SQL over ``candidate.features``, with its probability calibration."""

    margin: str
    calibration: Calibration

    def accepts(self, min_probability: Mapping[str, float]) -> str:
        """Build a SQL predicate: ``candidate`` meets the calibrated threshold for its kind."""
        thresholds = " ".join(
            f"WHEN '{kind}' THEN double('{self.calibration.threshold(min_probability[kind])}')"
            for kind in KINDS
        )
        return f"{self.margin} >= CASE candidate.kind {thresholds} END"


def fit_span_model(
    annotated_df: DataFrame, n_trees: int = 16, max_depth: int = 6
) -> SpanModel:
    """Fit a span classifier on texts with ``marked`` spans, using a 75/25 train/calibration split.

    A candidate is labelled positive if its intersection over union (IoU) with a marked span is
    at least 0.5.
    """

    def meets_iou_threshold(span: Column) -> Column:
        starts = (span.start, "candidate.start")
        ends = (span.end, "candidate.end")
        return 2 * (F.least(*ends) - F.greatest(*starts)) >= F.greatest(
            *ends
        ) - F.least(*starts)

    candidate = F.explode(find_candidate_spans(F.col("text"))).alias("candidate")
    examples_df = materialize(
        annotated_df.select("text", "marked", candidate)
        .filter("NOT candidate.is_base")
        .select(
            "candidate",
            F.exists("marked", meets_iou_threshold)
            .eqNullSafe(True)
            .cast("double")
            .alias("label"),
            (F.crc32("text") % 4 == 0).alias("calibrates"),
        )
    )
    features = array_to_vector(F.col("candidate.features")).alias("features")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, minInstancesPerNode=3, seed=0
    )
    gbt_model = classifier.fit(
        examples_df.filter("NOT calibrates").select(features, "label")
    )
    margin = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    # The lambda forces interpreted evaluation; codegen would exceed the JVM method size limit.
    score_sql = f"transform(array(candidate), candidate -> {margin})[0] AS score"
    calibration_df = examples_df.filter("calibrates").selectExpr(score_sql, "label")
    return SpanModel(margin, fit_calibration(calibration_df))


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic examples, cached for the session."""
    return fit_span_model(generate_synthetic_examples(spark))


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: Mapping[str, float] = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``) in text order.

    Offsets are in code points and ends are exclusive. Base spans of different kinds may overlap.
    A non-base span is dropped if another span contains it; ties between equal ranges go to the
    alphabetically first kind. Texts are not truncated, and null or empty texts have no spans.
    Null and duplicate ids are preserved, other columns are ignored, and empty input gives no rows.
    """
    return _with_spans(select_id_and_text(docs), "spans", model, min_probability).drop(
        "text"
    )


def redact_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: Mapping[str, float] = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and columns are
    preserved, and texts without spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    spans, text = F.col(spans_col), F.col("text")

    def redact_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            prefix = slice_text(max_ends[i], span.start)
            return F.when(span.start >= max_ends[i], F.concat(prefix, placeholder))

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # Array slices cost O(slice length), whereas each substring call would scan the whole text.
    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            _running_max_end(spans), lambda ends: redact_text(chars, ends)
        ),
    )
    spans_df = _with_spans(docs, spans_col, model, min_probability)
    return spans_df.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(text)
    ).drop(spans_col)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's spans as ``kind:start:end``, with counts and a hash of base spans."""
    kinds = F.lit(list(KINDS))

    def format_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
            return F.struct(
                F.array_position(kinds, span.kind), span.start, span.end, label
            )

        return F.array_join(F.sort_array(F.transform(spans, with_sort_key)).label, ",")

    def count_base_spans(kind: str) -> Column:
        base_spans = F.filter("spans", lambda span: span.is_base & (span.kind == kind))
        return F.size(base_spans).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_base_spans(generator.kind)
            for generator in GENERATORS
            if generator.is_base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert the next subtree of an MLlib ``toDebugString`` dump to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(candidate.features[{feature}] <= {threshold}D, {left}, {right})"


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans.end, 0), lambda a, b: F.greatest(a, b))


def _with_spans(
    docs: DataFrame,
    output_col: str,
    model: SpanModel | None,
    min_probability: Mapping[str, float],
) -> DataFrame:
    predicate = (model or default_span_model(docs.sparkSession)).accepts(
        min_probability
    )
    accepted = F.expr(
        f"filter({output_col}, candidate -> candidate.is_base OR {predicate})"
    )

    def with_sort_key(span: Column) -> Column:
        output_span = span.dropFields("features").alias("span")
        return F.struct(span.start, -span.end, ~span.is_base, output_span)

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda ends: F.filter(
                spans, lambda span, i: span.is_base | (span.end > ends[i])
            ),
        )

    candidates_df = docs.withColumn(output_col, find_candidate_spans(F.col("text")))
    return candidates_df.withColumn(
        output_col,
        let(F.sort_array(F.transform(accepted, with_sort_key)).span, drop_nested_spans),
    )
