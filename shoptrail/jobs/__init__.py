"""Idempotent batch jobs that write tables. Retrying after a failure does not duplicate rows."""
