"""pricelake: Spark jobs for a product catalog and its daily price history.

The library loads delivered catalog files into typed, validated tables, works out
which products still need prices, fetches and flattens nested price feeds, merges
them with insert-if-absent and last-write-wins rules, exchanges tables as CSV with
bad-row handling, and publishes a denormalized price table plus analytics over it.

Every job is a function from DataFrames to DataFrames built on the public
DataFrame API; reads and writes sit at the edges (``pricelake.sources``).
"""

__all__ = ["session", "schemas"]
