"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from trendrank.operators.growth import is_usable
from trendrank.operators.items import parse_entries
from trendrank.sources.inputs import read_table


def read_usable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snapshots with a non-null category, round and collection time, excluding markers."""
    return read_table(spark, data_dir, "video_snapshots").filter(is_usable())


def read_parsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``listing_entries`` and parse each item's fields into the ``parsed`` column."""
    return parse_entries(read_table(spark, data_dir, "listing_entries"))
