"""Checks for constraints that Parquet does not enforce. Each returns or stores violations without modifying its input."""
