"""Table-level operators: staging, building blocks, marts, metrics, checks and analytics.

Every operator is a pure function from DataFrames to a DataFrame; nothing here
triggers a Spark action except the size check on broadcast lookups.
"""
