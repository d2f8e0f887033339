"""Track item counts and completion for each poll of a running collector.

A poll is the set of responses that share ``round_id`` and ``poll_time``. It closes at its own
response for the last category, or as soon as a response from a later poll follows one of its own.
Responses arrive ordered by ``turn``.
"""

from collections.abc import Callable
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.operators.joins import as_of_join
from trendrank.operators.ordered import with_running_aggregates
from trendrank.sources.tables import AppendTable, KeyedTable, OverwriteTable
from trendrank.streaming.job import cached

POLL_KEYS = ["round_id", "poll_time"]
TURN_TYPE = "decimal(38,0)"

_POLL_DDL = "round_id bigint, poll_time timestamp"
_COUNT_COLUMNS = ("nonzero_items", "zero_items", "total_raw", "sent")
_TOTAL_TO_COUNT_COLUMN = {"nonzero_total": "nonzero_items", "zero_total": "zero_items"}
_DISPLAY_COLUMNS = ("category", "total_raw", "sent", *_TOTAL_TO_COUNT_COLUMN)
_TALLY_LINE_FORMAT = "  {category}: nonzero={nonzero_total} zero={zero_total}"


class PollTables:
    """Maintain the ``poll_tallies`` (one row per poll and category) and ``closed_polls`` tables."""

    def __init__(
        self, spark: SparkSession, output: str, state_dir: str, categories: DataFrame
    ) -> None:
        self.categories = categories
        self.last_ord = categories.agg(F.max("ord")).first()[0]
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*_COUNT_COLUMNS, *_TOTAL_TO_COUNT_COLUMN)
        )
        schema = f"{_POLL_DDL}, category string, {metrics_ddl}"
        self.tallies = KeyedTable(
            spark, f"{output}/poll_tallies", schema, [*POLL_KEYS, "category"]
        )
        last_seen_ddl = f"{_POLL_DDL}, turn {TURN_TYPE}, fetched_at timestamp"
        schema = f"{last_seen_ddl}, closed_by bigint, is_own boolean"
        self.closed = AppendTable(spark, f"{output}/closed_polls", schema)
        self.open = OverwriteTable(spark, f"{state_dir}/open_polls", last_seen_ddl)

    def count(self, responses: DataFrame, items: DataFrame, batch_id: int) -> None:
        """Add ``items`` to the tallies. Each needs a ``response_id`` and a flag per count."""
        item_counts = items.groupBy("response_id").agg(
            *(F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
        )
        categorized = responses.join(self.categories.select("rid", "category"), "rid")
        existing = self.tallies.read(before=batch_id)
        sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        aggregates = {
            total: (F.sum, F.col(count))
            for total, count in _TOTAL_TO_COUNT_COLUMN.items()
        }
        inclusive_totals = {
            total: F.expr(f"nvl({total}, 0) + {count}")
            for total, count in _TOTAL_TO_COUNT_COLUMN.items()
        }
        with cached(
            categorized.join(item_counts, "response_id", "left").fillna(
                0, _COUNT_COLUMNS
            )
        ) as batch_counts:
            previous_totals = existing.groupBy("category").agg(*sum_exprs)
            running_totals = with_running_aggregates(
                batch_counts,
                ["category"],
                ["turn"],
                aggregates,
                earlier=previous_totals,
            )
            updates = running_totals.withColumns(inclusive_totals).select(
                *existing.columns
            )
            partials = updates.unionByName(
                existing.join(batch_counts, POLL_KEYS, "left_semi")
            )
            max_exprs = (F.max(total).alias(total) for total in _TOTAL_TO_COUNT_COLUMN)
            self.tallies.upsert(
                partials.groupBy(*POLL_KEYS, "category").agg(*sum_exprs, *max_exprs),
                batch_id,
            )

    def close(
        self, responses: DataFrame, batch_id: int, end_of_input: bool = False
    ) -> DataFrame:
        """Record and return newly closed polls, with their closing ``turn`` and ``fetched_at``.

        ``is_own`` indicates that the closing response belongs to the poll. If ``end_of_input`` is
        set, every remaining poll closes after its last response.
        """
        position = F.struct("turn", "response_id", "fetched_at")
        is_last_category = F.col("ord") == F.lit(self.last_ord)
        enriched = responses.join(self.categories.select("rid", "ord"), "rid", "left")
        enriched = enriched.withColumn("stamp", position)
        poll_bounds = enriched.unionByName(
            self.open.read(batch_id), allowMissingColumns=True
        ).groupBy(*POLL_KEYS)
        poll_bounds = poll_bounds.agg(
            F.min("stamp").alias("first"),
            F.min(F.when(is_last_category, F.col("stamp"))).alias("final"),
            F.bool_or(F.isnull("stamp")).alias("was_open"),
            F.max("turn").alias("turn"),
            F.max("fetched_at").alias("fetched_at"),
        )
        with cached(poll_bounds):
            polls = _with_next_poll_response(poll_bounds, enriched).withColumn(
                "end", F.least("final", "successor")
            )
            polls = polls.join(
                self.closed.read(before=batch_id), POLL_KEYS, "left_anti"
            )
            newly_closed = polls.filter(
                F.isnotnull("end") | F.lit(end_of_input)
            ).selectExpr(
                *POLL_KEYS,
                "nvl(end.turn, turn) AS turn",
                "nvl(end.fetched_at, fetched_at) AS fetched_at",
                "end.response_id AS closed_by",
                "end <=> final AS is_own",
            )
            self.closed.append(newly_closed, batch_id)
            self.open.replace(
                poll_bounds.join(self.closed.read(), POLL_KEYS, "left_anti"), batch_id
            )
        return self.closed.read_batch(batch_id)

    def report(self, closed_polls: DataFrame, log: Callable[[str], None]) -> None:
        """Log each poll's totals, then the running totals per category in polling order."""
        tallies = self.tallies.read().join(
            self.categories.select("category", "ord"), "category"
        )
        rows = closed_polls.join(tallies, POLL_KEYS, "left").orderBy(
            "turn", *POLL_KEYS, "ord"
        )
        rows = rows.select(
            "round_id", F.unix_micros("poll_time").alias("poll_time"), *_DISPLAY_COLUMNS
        )
        for (round_id, _), poll_rows in groupby(
            rows.toLocalIterator(), attrgetter(*POLL_KEYS)
        ):
            category_rows = [row for row in poll_rows if row.category is not None]
            total_raw, sent = (
                sum(row[name] for row in category_rows)
                for name in ("total_raw", "sent")
            )
            lines = (_TALLY_LINE_FORMAT.format(**row.asDict()) for row in category_rows)
            log(
                "\n".join(
                    [
                        f"round {round_id} closed: total_raw={total_raw} sent={sent}",
                        *lines,
                    ]
                )
            )

    def read(self) -> DataFrame:
        """Return all tallies with the ID of the poll's closing response (``closed_by``), if any."""
        return self.tallies.read().join(
            self.closed.read().select(*POLL_KEYS, "closed_by"), POLL_KEYS, "left"
        )


def _with_next_poll_response(poll_bounds: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``successor``: the earliest later-poll response after this poll's first response."""
    with_age = poll_bounds.withColumn("age", -F.unix_micros("poll_time"))
    first_responses = with_age.groupBy("age").agg(F.min("first").alias("first"))
    candidates = with_running_aggregates(
        first_responses, [], ["age"], {"successor": (F.min, F.col("first"))}
    )
    polls = with_age.join(candidates.drop("first"), "age").drop("age")

    is_out_of_order = F.expr("NOT was_open AND successor.turn < first.turn").eqNullSafe(
        True
    )
    out_of_order = polls.filter(is_out_of_order)
    if out_of_order.isEmpty():
        return polls
    # A later poll started before these did. The greater of two timestamps has a 1 at their first
    # differing bit, so an as-of join on bit prefixes finds the successor without a cross join.
    nearest = F.struct(-F.col("turn"), "stamp").alias("nearest")
    matches = as_of_join(
        out_of_order.select(*POLL_KEYS, "first", _explode_bit_prefixes(0)),
        responses.select("turn", nearest, _explode_bit_prefixes(1)),
        ["prefix"],
        row_time=-F.col("first.turn"),
        fact_time=-F.col("turn"),
        row_id=POLL_KEYS,
        fact="nearest",
    )
    successors = matches.groupBy(*POLL_KEYS).agg(
        F.min("nearest.stamp").alias("successor")
    )
    corrected = out_of_order.drop("successor").join(successors, POLL_KEYS)
    return polls.filter(~is_out_of_order).unionByName(corrected)


def _explode_bit_prefixes(bit_value: int) -> Column:
    """Emit a row per ``poll_time`` bit equal to ``bit_value``, with higher bits as ``prefix``."""
    time_sql = f"(unix_micros(poll_time) + {3 * 2**61})"
    positions_sql = (
        f"filter(sequence(0, 61), bit -> getbit({time_sql}, bit) = {bit_value})"
    )
    return F.expr(
        f"explode(transform({positions_sql}, bit -> shiftright({time_sql}, bit + 1))) AS prefix"
    )
