"""Structured Streaming jobs with exactly-once results across stops and restarts."""

from orebody.streaming.aggregates import compact, latest_rows, start_update_aggregation

__all__ = [
    "compact",
    "latest_rows",
    "start_update_aggregation",
]
