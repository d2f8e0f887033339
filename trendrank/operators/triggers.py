"""Model the streaming consumer's micro-batch triggers, each of which scores only its latest round."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.times import period_end
from trendrank.settings import TRIGGER_INTERVAL


def trigger_time(interval: timedelta = TRIGGER_INTERVAL) -> Column:
    """Return a message's trigger time: the end of the interval containing ``arrived_at``."""
    return period_end("arrived_at", interval)


def get_latest_rounds(df: DataFrame) -> DataFrame:
    """Return the latest round ID for each ``trigger_time`` as ``newest_round``."""
    return df.groupBy("trigger_time").agg(F.max("round_id").alias("newest_round"))


def profile_triggers(messages: DataFrame, is_usable: Column) -> DataFrame:
    """Return each trigger's message counts, time range and latest round among usable messages."""
    usable_round = F.when(is_usable, F.col("round_id")).alias("usable_round")
    round_stats = messages.groupBy("trigger_time", usable_round).agg(
        F.count("*").alias("messages"),
        F.min("collect_time").alias("earliest"),
        F.max("collect_time").alias("latest"),
        F.count_if(is_usable).alias("usable"),
    )
    return round_stats.groupBy("trigger_time").agg(
        F.sum("messages").alias("messages"),
        F.min("earliest").alias("min_collect_time"),
        F.max("latest").alias("max_collect_time"),
        F.sum("usable").alias("usable"),
        F.max("usable_round").alias("max_round"),
        F.coalesce(F.max_by("usable", "usable_round"), F.lit(0)).alias(
            "round_messages"
        ),
    )
