"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the input directory.
All but the last preserve their input columns. See each operator's docstring for how it handles
null, empty and very long texts, duplicate rows, extra columns and empty tables.
"""

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.corpus import read_corpus, unique_column_name
from trendrank.llm.decontamination import decontaminate
from trendrank.llm.jaccard_join import drop_near_duplicates
from trendrank.llm.packing import pack_documents
from trendrank.llm.pii import redact_personal_data
from trendrank.llm.quality_rules import filter_documents
from trendrank.session import build_session
from trendrank.sources.folders import Folder
from trendrank.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching spans from the rest."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return _transform_text(docs, lambda df: decontaminate(df, benchmark))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped."""
    return _transform_text(docs, redact_personal_data)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's token ids into unpadded sequences of up to 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back.

    A rerun with the same ``output`` directory resumes after the last completed stage.
    """
    root = Folder(spark, output or create_scratch_folder(spark))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = root / name
        if not stage_dir.exists():
            temp_dir = root / f"_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_dir.path)
            temp_dir.rename_to(stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and recompute ``n_chars``, if present, for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    hash_col = unique_column_name(docs, "hash_before")
    transformed_df = transform(docs.withColumn(hash_col, F.xxhash64("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.xxhash64("text") == F.col(hash_col), F.col("n_chars")).otherwise(
        length
    )
    return transformed_df.withColumn("n_chars", n_chars).drop(hash_col)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
