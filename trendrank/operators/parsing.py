"""Parse JSON text once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.loose_json import parse_document


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add or replace a column, evaluating its expensive expression only once per row.

    Predicate pushdown copies a projected expression into the filter. Spark cannot push such a
    filter through a generator, so the value is produced by exploding a one-element array.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_json(df: DataFrame, json_col: Column | str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into a document column that can be queried with ``loose_json.read``."""
    return evaluate_once(df, output_col, parse_document(json_col))
