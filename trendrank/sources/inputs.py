"""Readers for input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trendrank.schemas import TABLE_SCHEMAS
from trendrank.sources.folders import Folder

# The site's category names mapped to the ids used in requests, in polling order.
SITE_CATEGORIES = {
    "番剧": 13,
    "国创": 167,
    "音乐": 3,
    "舞蹈": 129,
    "游戏": 4,
    "知识": 36,
    "美食": 211,
    "生活": 160,
    "鬼畜": 119,
    "时尚": 155,
    "娱乐": 5,
    "影视": 181,
    "科技": 188,
    "体育": 234,
    "汽车": 223,
    "动物圈": 217,
    "纪录片": 177,
    "电影": 23,
    "TV剧集": 11,
    "综艺": 71,
}

_JSON_TABLES = {
    "listing_responses",
    "listing_entries",
    "detail_responses",
    "topic_messages",
}
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. ``categories`` defaults to ``SITE_CATEGORIES``.

    Parsing JSON costs far more than shuffling it, so a raw JSON table with too few files or row
    groups to use every core is repartitioned first.
    """
    path = f"{data_dir}/{name}.parquet"
    if name == "categories" and not Folder(spark, path).exists():
        default_rows = [
            (rid, category, index)
            for index, (category, rid) in enumerate(SITE_CATEGORIES.items())
        ]
        return create_literal_table(spark, default_rows, TABLE_SCHEMAS[name])
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    df = spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    if name in _JSON_TABLES:
        file_count, total_bytes = Folder(spark, path).files_and_bytes()
        parallelism = spark.sparkContext.defaultParallelism
        if max(file_count, total_bytes // _ROW_GROUP_BYTES) < parallelism:
            return df.repartition(parallelism, df.columns[0])
    return df


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type))))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, recursively.

    ``batch_bytes`` splits a backlog into micro-batches, oldest files first. Rows must then be
    ordered across individual files, not just across loads.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)
