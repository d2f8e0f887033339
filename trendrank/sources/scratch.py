"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from trendrank.sources.folders import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="trendrank-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = Folder(spark, get_scratch_root(spark)) / f"trendrank-{uuid.uuid4().hex}"
    folder.create()
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It supports column pruning and gives the
    planner accurate size statistics, so a join broadcasts it only if it is actually small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
