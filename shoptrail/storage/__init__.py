"""Storage layer: Parquet and CSV writers, incrementally merged tables, and scratch space."""
