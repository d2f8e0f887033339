"""Format a round's category and video rankings as a text report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.times import format_timestamp_micros, to_site_time

# Report line templates. The headings translate to "[round N] category scores" and
# "[round N] top videos of each category".
LEADERBOARD_HEADING = "[轮次%d] 分类分数对比:"
LEADERBOARD_LINE = "  TOP%d %s avg_score=%.4f sum_delta=%d cnt=%d"
VIDEOS_HEADING = "[轮次%d] 每个分区 Top%d 视频:"
CATEGORY_HEADING = "  分类: %s"
VIDEO_LINE = "    #%d bvid=%s title=%s score=%.4f"
TITLE_WIDTH = 40

# Trigger notice templates. They translate to "[batch N]", "range", "only markers or no valid data
# within 24 hours, skipped", "no round_id, skipped" and "processing round_id=R, rows=N".
NOTICE = "[批次%d] %s"
SIZE_NOTICE = "batch_df.count=%d"
RANGE_NOTICE = "collect_time_ts范围: min=%s max=%s"
NO_DATA_NOTICE = "仅有 marker或无24小时内有效数据，跳过"
NO_ROUND_NOTICE = "无 round_id，跳过"
ROUND_NOTICE = "处理 round_id=%d 数据量=%d"
NO_TIME = "None"


def build_trigger_notices(profiles: DataFrame) -> DataFrame:
    """Build three notice lines per ``profile_triggers`` row. Requires a ``batch_no`` column."""

    def format_time(time_col: str) -> Column:
        return F.coalesce(
            format_timestamp_micros(to_site_time(time_col).cast("string")),
            F.lit(NO_TIME),
        )

    lines = F.array(
        F.format_string(SIZE_NOTICE, "messages"),
        F.format_string(
            RANGE_NOTICE,
            format_time("min_collect_time"),
            format_time("max_collect_time"),
        ),
        F.when(F.col("usable") == 0, NO_DATA_NOTICE)
        .when(F.isnull("max_round"), NO_ROUND_NOTICE)
        .otherwise(F.format_string(ROUND_NOTICE, "max_round", "round_messages")),
    )
    return profiles.select("trigger_time", "batch_no", F.posexplode(lines)).select(
        "trigger_time",
        (F.col("pos") + 1).alias("line_no"),
        "batch_no",
        F.format_string(NOTICE, "batch_no", "col").alias("notice"),
    )


def build_report_lines(
    leaderboard: DataFrame, videos: DataFrame, top_n: int, scope: str = "round_id"
) -> DataFrame:
    """Build ``report_line`` rows per scope, numbered by ``line_no``: categories, then top videos."""
    category, empty_str = F.col("category"), F.lit("")
    rank, rn = F.col("place"), F.col("rn")
    leaderboard_cols = (rank, category, F.round("avg_score", 4), "sum_delta", "cnt")
    title = F.substring(F.coalesce("title", empty_str), 1, TITLE_WIDTH)
    leaderboard_lines = F.array(
        F.when(
            rank == 1, _format_line(0, empty_str, rank, LEADERBOARD_HEADING, "round_id")
        ),
        _format_line(1, empty_str, rank, LEADERBOARD_LINE, *leaderboard_cols),
        F.when(
            rank == 1,
            _format_line(2, empty_str, rank, VIDEOS_HEADING, "round_id", F.lit(top_n)),
        ),
    )
    video_lines = F.array(
        F.when(
            rn == 1, _format_line(3, category, F.lit(0), CATEGORY_HEADING, category)
        ),
        _format_line(
            3, category, rn, VIDEO_LINE, rn, "bvid", title, F.round("score", 4)
        ),
    )
    lines = leaderboard.select(
        scope, F.inline(F.array_compact(leaderboard_lines))
    ).unionByName(videos.select(scope, F.inline(F.array_compact(video_lines))))
    window = Window.partitionBy(scope).orderBy("section", "group", "position")
    return lines.select(
        scope, F.row_number().over(window).alias("line_no"), "report_line"
    )


def _format_line(
    section: int, group: Column, position: Column, template: str, *values: Column | str
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        group.alias("group"),
        position.alias("position"),
        F.format_string(template, *values).alias("report_line"),
    )
