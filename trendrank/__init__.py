"""Find trending videos from periodic snapshots of their engagement counters using Apache Spark."""

from trendrank.settings import Collecting, Scoring

__all__ = ["Collecting", "Scoring"]
