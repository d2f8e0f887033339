"""Compare a job's output with the reference query in its companion ``_sql`` module."""

import importlib
import importlib.util
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from trendrank.catalog import JOBS


def get_reference_sql(job_name):
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_reference_sql(result_df, job_name, data_dir):
    expected = run_sql(get_reference_sql(job_name), data_dir)
    assert_same_table(
        _normalize_item_json(result_df.toArrow()), _normalize_item_json(expected)
    )


def assert_same_table(actual, expected):
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            raise AssertionError(
                f"{actual.column_names}\ngot    {actual_row}\nwanted {expected_row}"
            )


def _normalize_item_json(table):
    """Re-serialize the ``item`` JSON so comparisons check values and types, not formatting."""
    if "item" not in table.column_names:
        return table
    items = [json.dumps(json.loads(item)) for item in table["item"].to_pylist()]
    return table.set_column(
        table.column_names.index("item"), "item", pa.array(items, pa.string())
    )


def _schema_signature(table):
    def get_type_name(arrow_type):
        if pa.types.is_timestamp(arrow_type):
            return "instant" if arrow_type.tz else "wall time"
        return str(arrow_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sorted_rows(table):
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if field.type != pa.float64()
    ]
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.sort_by(sort_keys).columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted
