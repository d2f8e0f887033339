"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from trendrank.plans import estimates
from trendrank.plans.common_sql import (
    GROWTH_CTE,
    HOUR_MICROS,
    USABLE_SNAPSHOTS_CTE,
    period_start,
)
from trendrank.schemas import COUNT_COLUMNS


@pytest.fixture(scope="module", params=["odd", "crowd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write far more distinct videos than a sketch holds, including heavy hitters and an empty ID."""
    snapshots_df = spark.range(150_000).selectExpr(
        "id AS seq",
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 31 = 0 THEN concat('hit', int(sqrt(id % 29)))
            ELSE string(id) END AS bvid""",
        "if(id % 7 = 0, 'small', 'large') AS category",
        "timestamp_seconds(1709424000 + id DIV 15) AS collect_time",
        "1L AS round_id",
        *(f"id * id % 10007 AS {column}" for column in COUNT_COLUMNS),
    )
    return write_snapshots(snapshots_df, tmp_path_factory.mktemp("crowd"))


def write_snapshots(snapshots_df, data_dir):
    snapshots_df.write.parquet(str(data_dir / "video_snapshots.parquet"))
    return str(data_dir)


def run_exact_query(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_rolling_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables, tmp_path
):
    def collect_estimates(data_dir):
        windows_df = estimates.approx_rolling_videos(spark, data_dir)
        rows = windows_df.withColumn(
            "window_end", F.unix_micros("window_end")
        ).collect()
        return {row[:2]: row[2:] for row in rows}

    exact_counts = run_exact_query(
        f"""WITH {USABLE_SNAPSHOTS_CTE}, copies AS (
            SELECT *, {period_start("collect_time", HOUR_MICROS)} + unnest(range(1, 25)) * {HOUR_MICROS} AS ends
            FROM used)
        SELECT ends, category, count(*), count(DISTINCT bvid) FROM copies
        GROUP BY ends, ROLLUP (category)""",
        tables,
    )
    approx_counts = collect_estimates(tables)
    assert approx_counts == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05)) for row in exact_counts
    }
    snapshots_df = spark.read.parquet(f"{tables}/video_snapshots.parquet")
    with_duplicates = collect_estimates(
        write_snapshots(snapshots_df.union(snapshots_df).repartition(3), tmp_path)
    )
    assert with_duplicates == {
        key: (2 * num_rows, num_videos)
        for key, (num_rows, num_videos) in approx_counts.items()
    }


def test_approx_most_listed_finds_all_heavy_hitters(spark, tables):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in estimates.approx_most_listed(spark, tables).collect()
    }
    exact_counts = run_exact_query(
        f"""WITH {USABLE_SNAPSHOTS_CTE}
        SELECT category, bvid, count(*), sum(count(*)) OVER (PARTITION BY category)::BIGINT
        FROM used GROUP BY category, bvid""",
        tables,
    )
    assert len(heavy_hitters) > 2
    for category, bvid, num_rows, total in exact_counts:
        if (category, bvid) in heavy_hitters:
            assert num_rows >= 0.004 * total
            assert heavy_hitters[category, bvid] == (
                total,
                pytest.approx(num_rows, abs=0.001 * total),
            )
        else:
            assert num_rows < 0.005 * total


def test_growth_quantiles_on_synthetic_data(spark, tables):
    assert_quantile_ranks_within_tolerance(spark, tables)


def test_growth_quantiles_on_largest_sample(spark, data_root):
    assert_quantile_ranks_within_tolerance(spark, str(data_root / "sf0.1"))


def assert_quantile_ranks_within_tolerance(spark, data_dir):
    growth_by_category = defaultdict(list)
    query = f"WITH {GROWTH_CTE} SELECT category, growth::DOUBLE FROM grown WHERE NOT first_sighting"
    for category, value in run_exact_query(query, data_dir):
        growth_by_category[category].append(value)
    rows = estimates.approx_growth_quantiles(spark, data_dir).collect()
    assert {row.category: row.snapshots for row in rows} == {
        c: len(v) for c, v in growth_by_category.items()
    }
    for row in rows:
        values = np.array(growth_by_category[row.category])
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in values
            assert (values <= value).mean() >= quantile - 0.005
            assert (values < value).mean() <= quantile + 0.005
