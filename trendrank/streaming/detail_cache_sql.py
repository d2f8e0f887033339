"""Batch SQL equivalent of the ``detail_cache`` streaming job."""

from trendrank.plans.lookups_sql import CACHE_LOOKUP_CTE, unpack_counts_sql

STREAM_DETAIL_CACHE = f"""
WITH {CACHE_LOOKUP_CTE} SELECT entry_id, bvid, request_id, {unpack_counts_sql("offer")} FROM served"""
