"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendrank.llm.corpus import CORPUS_SCHEMAS

SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vu ña".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "overlap spans key stays shard size ids result hash_before digest earlier".split()
)


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(word_count, seed):
    return " ".join(words(word_count, seed))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, make_text(60, "no id")),
    (9004, make_text(70, "repeated")),
    (9004, make_text(70, "repeated")),
    (9004, make_text(55, "same id")),
    (9005, "ÀB İ 😀 x y\x1cz\x00 中文，OK"),
    (9006, make_text(30_000, "long")),
    (-7, "one"),
]


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def with_edge_case_columns(docs):
    """Add columns whose names need quoting or whose types Arrow or Spark comparisons reject."""
    return docs.selectExpr(
        "*",
        "'page' AS `meta.url`",
        "1 AS `a ``quoted`` name`",
        "map('a', 1) AS tags",
        "parse_json('[1]') AS extra",
        "INTERVAL 1 YEAR AS age",
    )


def write_corpus(folder, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
