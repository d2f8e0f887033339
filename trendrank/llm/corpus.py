"""Read the corpus tables, each stored as ``<data_dir>/<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendrank.sources.folders import Folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_TASK_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema.

    A single file smaller than a row group would run as one task. Processing text costs far more
    than shuffling it, so such a table is repartitioned across the available cores.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(CORPUS_SCHEMAS[name])
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    num_files, total_bytes = Folder(spark, path).files_and_bytes()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    if num_files == 1 and total_bytes < _ROW_GROUP_BYTES and num_partitions > 1:
        return df.repartition(num_partitions, schema.names[0])
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
