"""Column names and schemas for all of the library's inputs."""

COUNTERS = ("view", "like", "coin", "favorite", "danmaku", "reply", "share")
COUNT_COLUMNS = tuple(f"{counter}_count" for counter in COUNTERS)
DELTA_COLUMNS = tuple(f"{counter}_delta" for counter in COUNTERS)

# Category and marker values of the control row that ends a polling round.
MARKER_CATEGORY = "__MARKER__"
ROUND_END = "ROUND_END"

COUNTS_DDL = ", ".join(f"{column} bigint" for column in COUNT_COLUMNS)
DELTAS_DDL = ", ".join(f"{column} bigint" for column in DELTA_COLUMNS)

# The 16 fields of a snapshot message, in serialization order.
MESSAGE_SCHEMA = {
    "bvid": "string",
    "title": "string",
    "pubdate": "string",
    "category": "string",
    "duration": "bigint",
    **dict.fromkeys(COUNTERS, "bigint"),
    "engagement": "bigint",
    "collect_time": "string",
    "round_id": "bigint",
    "marker": "string",
}

# The first column of each table is its primary key.
TABLE_SCHEMAS = {
    "categories": "rid bigint, category string, ord int",
    "score_profiles": (
        "profile_name string, decay_lambda double, "
        + ", ".join(f"{counter}_weight double" for counter in COUNTERS)
    ),
    "listing_responses": (
        "response_id bigint, round_id bigint, poll_time timestamp, fetched_at timestamp, "
        "fetch_mode string, rid bigint, body string"
    ),
    "listing_entries": (
        "entry_id bigint, listing_id bigint, pos int, round_id bigint, rid bigint, "
        "fetched_at timestamp, item string"
    ),
    "detail_responses": (
        "request_id bigint, round_id bigint, requested_at timestamp, kind string, bvid string, "
        "body string"
    ),
    "topic_messages": "seq bigint, arrived_at timestamp, payload string",
    "video_snapshots": (
        "seq bigint, arrived_at timestamp, bvid string, title string, pubdate timestamp_ntz, "
        f"category string, duration bigint, {COUNTS_DDL}, engagement bigint, "
        "collect_time timestamp, round_id bigint, marker string"
    ),
    "saved_counters": f"bvid string, saved_at timestamp, {COUNTS_DDL}",
}


def get_column_name(message_field: str) -> str:
    """Return the table column name for a message field."""
    return f"{message_field}_count" if message_field in COUNTERS else message_field
