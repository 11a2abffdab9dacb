"""Transformations that build the shop's tables and reports as DataFrames from typed messages."""
