"""Write small input tables from Python rows."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from trendrank.schemas import (
    COUNT_COLUMNS,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    get_column_name,
)

START = datetime(2024, 3, 3, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset):
    return START + timedelta(**offset)


def arrow_table(name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((col, _ARROW_TYPES[dtype]) for col, dtype in columns)
    )


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_snapshot(seq, bvid="A", views=0, round_id=1, **overrides):
    """Build a valid snapshot, collected at START + 5 minutes per round with no arrival delay."""
    collect_time = overrides.get("collect_time") or at(minutes=5 * (round_id or 0))
    return {
        "seq": seq,
        "bvid": bvid,
        "title": f"title of {bvid}",
        "category": "music",
        "round_id": round_id,
        "collect_time": collect_time,
        "arrived_at": collect_time,
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "view_count": views,
        **overrides,
    }


def message(row, **fields):
    """Convert a snapshot to a ``topic_messages`` row, merging ``fields`` into its payload."""
    payload = {name: row.get(get_column_name(name)) for name in MESSAGE_SCHEMA} | fields
    text = json.dumps(payload, ensure_ascii=False, default=str)
    return {"seq": row["seq"], "arrived_at": row["arrived_at"], "payload": text}


def make_entry(entry_id, item, **overrides):
    """Build a ``listing_entries`` row. ``item`` is JSON-encoded unless it is a string or None."""
    text = item if item is None or isinstance(item, str) else json.dumps(item)
    defaults = {
        "listing_id": 1,
        "pos": entry_id,
        "round_id": 1,
        "rid": 1,
        "fetched_at": START,
    }
    return {"entry_id": entry_id, "item": text, **defaults, **overrides}


def make_response(response_id, items, **overrides):
    """Build a ``listing_responses`` row for a successful ranking response."""
    return {
        "response_id": response_id,
        "round_id": 1,
        "poll_time": START,
        "fetched_at": START,
        "fetch_mode": "hot",
        "rid": 1,
        "body": json.dumps({"code": 0, "data": items}),
        **overrides,
    }


def make_detail(request_id, kind, bvid, counters, code=0, **overrides):
    """Build a ``detail_responses`` row."""
    data = counters if kind == "stat" else {"stat": counters}
    return {
        "request_id": request_id,
        "round_id": 1,
        "requested_at": START,
        "kind": kind,
        "bvid": bvid,
        "body": json.dumps({"code": code, "data": data}),
        **overrides,
    }


CATEGORIES = [
    {"rid": 1, "category": "music", "ord": 0},
    {"rid": 2, "category": "games", "ord": 1},
]


def collect_sorted_rows(df, *columns):
    """Collect the given columns of a DataFrame as sorted tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
