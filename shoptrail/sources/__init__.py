"""Message sources: Parquet tables, CSV exports, object stores and historical replays."""
