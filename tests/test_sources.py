"""Tests for tables, topics and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import START, collect_sorted_rows, write_tables
from tests.comparing import assert_same_table
from tests.odd_tables import make_edge_case_tables
from trendrank.operators.joins import prefilter_by_keys
from trendrank.operators.messages import decode_messages, encode_messages
from trendrank.sources import topics
from trendrank.sources.inputs import read_table
from trendrank.sources.loads import split_into_loads
from trendrank.sources.scratch import materialize, get_scratch_root
from trendrank.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    OverwriteTable,
)

SCHEMA = "key bigint, value string"


def create_key_value_df(spark, **keys):
    values_sql = ", ".join(f"({key}L, '{value}')" for value, key in keys.items())
    return spark.sql(f"VALUES {values_sql} AS pairs(key, value)")


def collect_as_dict(df):
    return dict(collect_sorted_rows(df, "value", "key"))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_as_dict(table.read()) == {}
    table.append(create_key_value_df(spark, a=1), batch=0)
    table.append(create_key_value_df(spark, repeated=1), batch=0)
    failing_df = spark.range(4).selectExpr(
        "id AS key", "if(id = 3, raise_error('no'), 'x') AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, batch=1)
    assert collect_as_dict(table.read()) == {"a": 1}
    table.append(create_key_value_df(spark, b=2), batch=1)
    assert collect_as_dict(spark.read.parquet(str(tmp_path))) == {"a": 1, "b": 2}


def test_writer_removes_only_its_own_superseded_batches(spark, tmp_path):
    OverwriteTable(spark, str(tmp_path), SCHEMA).replace(
        create_key_value_df(spark, earlier=0)
    )
    table = OverwriteTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 3):
        table.replace(create_key_value_df(spark, own=version))
    assert table.batches() == [0, 2, 3]
    assert table.superseded() == [str(tmp_path / "batch=0")]
    assert (collect_as_dict(table.read()), collect_as_dict(table.read(before=3))) == (
        {"own": 3},
        {"own": 2},
    )


def test_keyed_table_merges_and_evicts_rows_on_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.compact_after = 2
    retention_filter = F.col("value") != "stale"
    table.upsert(create_key_value_df(spark, a=1, stale=2), keep=retention_filter)
    table.upsert(create_key_value_df(spark, b=1, c=3), keep=retention_filter)
    table.upsert(create_key_value_df(spark, d=3), keep=retention_filter)
    assert collect_as_dict(table.read(before=2)) == {"b": 1, "stale": 2, "c": 3}
    assert collect_as_dict(table.read()) == {"b": 1, "d": 3}


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace_partitions(create_key_value_df(spark, a=1, b=2, c=2, d=3))
    table.replace_partitions(create_key_value_df(spark, e=2), emptied=[3])
    assert collect_as_dict(table.read()) == {"a": 1, "e": 2}
    assert collect_as_dict(table.read([2, 9], before=1)) == {"b": 2, "c": 2}
    assert table.partitions() == ["1", "2"]


def test_missing_categories_table_falls_back_to_defaults(spark, tmp_path):
    categories = collect_sorted_rows(
        read_table(spark, str(tmp_path), "categories"), "ord", "category", "rid"
    )
    assert len(categories) == 20 and categories[2] == (2, "音乐", 3)


def test_loads_cover_every_row_once_in_order(spark):
    df = create_key_value_df(spark, low=-(2**63) + 1, middle=0, high=2**63 - 1)
    loads = [
        list(collect_as_dict(load_df)) for load_df in split_into_loads(df, "key", 3)
    ]
    assert loads == [["low"], ["middle"], ["high"]]
    assert len(split_into_loads(create_key_value_df(spark, only=5), "key", 3)) == 1
    assert (
        len(split_into_loads(create_key_value_df(spark, first=0, last=99), "key", 4))
        == 2
    )


def test_scratch_tables_use_shared_checkpoint_directory(spark):
    (file_path,) = materialize(create_key_value_df(spark, a=1)).inputFiles()
    root = get_scratch_root(spark).removeprefix("file:")
    assert Path(file_path.removeprefix("file:")).is_relative_to(root)


def test_snapshots_round_trip_through_topic(spark, tmp_path):
    snapshots_df = read_table(
        spark,
        write_tables(tmp_path, **make_edge_case_tables(seed=2)),
        "video_snapshots",
    )
    snapshots_df = snapshots_df.filter("category IS DISTINCT FROM '__MARKER__'")
    topic = topics.open_topic(spark, str(tmp_path / "topic"))
    topic.publish(encode_messages(snapshots_df))
    decoded_df = decode_messages(topic.read()).withColumn(
        "pubdate", F.to_timestamp_ntz("pubdate")
    )
    assert_same_table(
        decoded_df.select(*snapshots_df.columns).toArrow(), snapshots_df.toArrow()
    )


def test_publish_appends_after_existing_messages(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    for token, seq_by_payload in [
        ("x", {"b": 5, "a": 0}),
        ("x", {"again": 1}),
        ("y", {"c": 0, "d": 1}),
    ]:
        messages_df = create_key_value_df(spark, **seq_by_payload).toDF(
            "seq", "payload"
        )
        topic.publish(messages_df.withColumn("arrived_at", F.lit(START)), token)
    assert collect_sorted_rows(topic.read(), "seq", "payload") == [
        (0, "a"),
        (5, "b"),
        (6, "c"),
        (7, "d"),
    ]


def test_kafka_records_preserve_order_per_key(spark):
    messages_df = spark.range(50, 0, -1).selectExpr(
        "id AS seq", "string(id % 3) AS message_key", "string(id) AS payload"
    )
    records = topics.to_kafka_records(messages_df).collect()
    assert [int(row.value) for row in records if row.key == "1"] == list(
        range(1, 51, 3)
    )


def test_kafka_offsets_map_to_unique_increasing_seq(spark):
    records_df = spark.sql(
        "VALUES (0L, 0, now(), binary('甲')), (0L, 1, now(), NULL), (1L, 0, now(), binary('c')) "
        "AS records(offset, partition, timestamp, value)"
    )
    messages = collect_sorted_rows(
        topics.from_kafka_records(records_df), "seq", "payload"
    )
    assert list(dict(messages).values()) == ["甲", None, "c"]


def test_open_topic_parses_and_validates_kafka_urls(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/snapshots?maxOffsetsPerTrigger=9"
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "snapshots",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://one:9092")


def test_total_order_rejects_multiple_kafka_partitions(spark):
    records_df = spark.sql(
        "VALUES (500L, 0, now(), binary('row')), (7L, 1, now(), binary('later marker')) "
        "AS records(offset, partition, timestamp, value)"
    )
    assert (
        len(
            topics.from_kafka_records(
                records_df.filter("partition = 0"), True
            ).collect()
        )
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="needs one partition"):
        topics.from_kafka_records(records_df, total_order=True).collect()


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.compact_after, table.always_merged_bytes = 3, 0
    table.upsert(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    for value, key in zip("abcdef", [0, 1, 0, 2, 1, 3]):
        table.upsert(create_key_value_df(spark, **{value: key}))
    assert collect_as_dict(table.read().filter("key < 4")) == {
        "c": 0,
        "e": 1,
        "d": 2,
        "f": 3,
    }
    assert collect_as_dict(table.read(before=6).filter("key < 3")) == {
        "c": 0,
        "e": 1,
        "d": 2,
    }
    assert table.read().count() == 5000
    assert spark.read.parquet(str(tmp_path)).filter("batch > 0").count() < 10


def test_prefilter_prunes_state_when_keys_exceed_broadcast_limit(spark):
    state_df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            state_df, keys_df, ["id"], wanted_rows=10**9
        ).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 10)) and len(retained_ids) < 2100
