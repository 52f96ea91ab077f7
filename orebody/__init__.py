"""orebody: batch text and table mining on Spark.

Composable DataFrame operators for numeric profiling, article and news word
statistics, publishing shares, popularity rollups, word co-occurrence and
near-duplicate search (shingling, MinHash, LSH), plus readers and writers for
delimited and tagged text. Everything runs as Spark jobs; the caller owns the
session.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
