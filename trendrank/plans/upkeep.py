"""Table maintenance: upsert new snapshots, compact rounds and enforce retention."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import as_of_time
from trendrank.functions.times import instant, add_duration, to_local_time
from trendrank.operators.ordered import last_per_key
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import COUNT_COLUMNS, COUNTS_DDL, TABLE_SCHEMAS
from trendrank.settings import Scoring
from trendrank.sources.inputs import create_literal_table, read_table
from trendrank.sources.loads import is_after_max, split_into_loads
from trendrank.sources.scratch import create_scratch_folder
from trendrank.sources.tables import AppendTable, KeyedTable, PartitionedTable

__all__ = ["upsert_saved_counters", "compact_round_snapshots", "expire_old_snapshots"]

log = logging.getLogger(__name__)

_NO_DAY = "none"
_RUN = "rows_removed bigint, seq bigint, unneeded_folders array<string>"


def upsert_saved_counters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert snapshots into ``last_counters``, the baseline from which later runs measure growth.

    The first run seeds the table from ``saved_counters``. A video's ``outcome`` records its status
    relative to the seed data: ``kept``, ``updated`` or ``inserted``.
    """
    table = last_counters_table(
        spark, f"{output or create_scratch_folder(spark)}/last_counters"
    )
    if not table.batches():
        seed_columns = {"seq": F.lit(None).cast("bigint"), "outcome": F.lit("kept")}
        table.upsert(
            read_table(spark, data_dir, "saved_counters").withColumns(seed_columns)
        )
    upsert_last_counters(table, read_usable_snapshots(spark, data_dir))
    return table.read().drop("seq")


def last_counters_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each video's latest counters and their source snapshot's ``seq``."""
    schema = f"{TABLE_SCHEMAS['saved_counters']}, outcome string, seq bigint"
    return KeyedTable(spark, path, schema, ["bvid"])


def upsert_last_counters(table: KeyedTable, snapshots: DataFrame) -> None:
    """Upsert each video's latest snapshot, unless the stored ``seq`` is equal or greater."""
    count_exprs = (f"coalesce({column}, 0) AS {column}" for column in COUNT_COLUMNS)
    updates = snapshots.selectExpr(
        "bvid", "seq", "collect_time AS saved_at", *count_exprs
    )
    stored = table.read().selectExpr("bvid", "seq AS stored_seq", "outcome")
    is_seeded = F.col("outcome").isin("kept", "updated")
    table.upsert(
        last_per_key(updates, ["bvid"], ["seq"])
        .join(stored, "bvid", "left")
        .filter("stored_seq IS NULL OR seq > stored_seq")
        .withColumn("outcome", F.when(is_seeded, "updated").otherwise("inserted"))
    )


def compact_round_snapshots(
    spark: SparkSession, data_dir: str, *, loads: int = 2, output: str | None = None
) -> DataFrame:
    """Merge snapshots into ``round_snapshots``, deduplicated by round, category and video."""
    table = round_snapshots_table(
        spark, f"{output or create_scratch_folder(spark)}/round_snapshots"
    )
    for load in split_into_loads(read_usable_snapshots(spark, data_dir), "seq", loads):
        merge_round_snapshots(table, load)
    return table.read()


def round_snapshots_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the compacted snapshot history table, partitioned by round."""
    schema = (
        "round_id bigint, category string, bvid string, seq bigint, collect_time timestamp, "
        f"title string, {COUNTS_DDL}"
    )
    return PartitionedTable(spark, path, schema, "round_id")


def merge_round_snapshots(table: PartitionedTable, snapshots: DataFrame) -> None:
    """Merge a load into the table, overwriting only the affected round partitions.

    Deduplication keeps the latest ``collect_time`` and breaks ties by lowest ``seq``. This is a
    total ordering, so the merge is idempotent and independent of load order.
    """
    round_ids = [
        row.round_id for row in snapshots.select("round_id").distinct().collect()
    ]
    candidates = table.read(round_ids).unionByName(
        snapshots.select(*table.schema.names)
    )
    order_by = ["collect_time", F.bitwise_not("seq")]
    deduplicated = last_per_key(candidates, ["round_id", "category", "bvid"], order_by)
    # Rebalance so that a small round is written as one file and a large one is split across tasks.
    table.replace_partitions(deduplicated.hint("rebalance", "round_id"))


def expire_old_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    output: str | None = None,
) -> DataFrame:
    """Ingest new rows into the ``snapshots`` table and delete those past the retention period.

    The input is not modified. Each run appends its cutoff, deleted row count and last ingested
    ``seq`` to ``retention_runs``. A run deletes only files that it wrote itself. Obsolete folders
    from earlier runs are recorded in ``unneeded_folders`` for the storage owner to delete.
    """
    output = output or create_scratch_folder(spark)
    schema = f"{TABLE_SCHEMAS['video_snapshots']}, collect_day string"
    table = PartitionedTable(spark, f"{output}/snapshots", schema, "collect_day")
    runs = AppendTable(spark, f"{output}/retention_runs", f"cutoff timestamp, {_RUN}")
    last_seq = _ingest_new_snapshots(
        table, read_table(spark, data_dir, "video_snapshots"), runs.read()
    )

    cutoff_time = add_duration(as_of_time(scoring), -scoring.retention)
    one_row = spark.range(1, numPartitions=1)
    cutoff, cutoff_day = one_row.select(
        F.unix_micros(cutoff_time), _day_partition(cutoff_time)
    ).first()
    rows_removed = _delete_expired_snapshots(table, instant(cutoff), cutoff_day)
    log.info("retention removed %d rows from %s", rows_removed, table.folder.path)
    report = create_literal_table(
        spark, [(rows_removed, last_seq, table.purge())], _RUN
    )
    runs.append(report.withColumn("cutoff", instant(cutoff)))
    return table.read().select("seq", "bvid", "round_id", "category", "collect_time")


def _ingest_new_snapshots(
    table: PartitionedTable, snapshots: DataFrame, runs: DataFrame
) -> int | None:
    """Ingest snapshots past the high-water mark of completed ``runs``; return their max ``seq``."""
    new_rows = snapshots.filter(is_after_max(runs, "seq")).withColumn(
        "collect_day", _day_partition("collect_time")
    )
    min_seq, max_seq, days = new_rows.agg(
        F.min("seq"), F.max("seq"), F.collect_set("collect_day")
    ).first()
    if days:
        # Overwrite any rows left by an interrupted run so that a retry does not duplicate them.
        table.replace_partitions(
            table.read(days).filter(F.col("seq") < min_seq).unionByName(new_rows)
        )
    return max_seq


def _delete_expired_snapshots(
    table: PartitionedTable, cutoff: Column, cutoff_day: str
) -> int:
    """Drop partitions before the cutoff day, rewrite that day and return the deleted row count."""
    is_retained = (F.col("collect_time") >= cutoff).eqNullSafe(True)
    candidate_days = [
        day for day in table.partitions() if day <= cutoff_day or day == _NO_DAY
    ]
    expired_counts = dict(
        table.read(candidate_days)
        .filter(~is_retained)
        .groupBy("collect_day")
        .count()
        .collect()
    )
    if expired_counts:
        table.replace_partitions(
            table.read(expired_counts).filter(is_retained), emptied=expired_counts
        )
    return sum(expired_counts.values())


def _day_partition(timestamp: Column | str) -> Column:
    return F.coalesce(
        to_local_time(timestamp).cast("date").cast("string"), F.lit(_NO_DAY)
    )
