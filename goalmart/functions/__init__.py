"""Scalar and aggregate functions. Each returns a `Column` expression that uses only built-in Spark functions."""
