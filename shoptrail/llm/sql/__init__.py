"""DuckDB reference queries for the corpus reports, written for clarity rather than scale.

Each table must be registered as a view of the same name. Reports with model-derived or audited
columns have no reference query.
"""

from importlib import resources


def get_sql_statement(report_name: str) -> str | None:
    """Return the reference SQL for a report in :mod:`shoptrail.llm.queries`, or None if it has none."""
    sql_file = resources.files(__name__) / f"{report_name}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
