"""quarry: batch and streaming jobs for clustering quality, product ratings and corpus statistics.

Every operator takes and returns lazy Spark DataFrames built from built-in expressions, so
Catalyst plans, prunes and pushes down the whole query. Entry points that read tables from a
folder live in :mod:`quarry.plans`; streaming jobs live in :mod:`quarry.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
