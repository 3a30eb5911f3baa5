"""regcoda: Spark-native analytics for coded registries.

A coded registry holds one row per schema variable, tagged with nominal
categories (actor type, function, valuation type) and an observability
status (OBSERVED / PARTIAL / MNAR).  The library cleans such registries,
profiles them, tests category independence, expands variables onto
transaction points, mines item patterns, builds and scores agent
interaction graphs, classifies traffic months, and trains access-status
classifiers.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
