"""Reference DuckDB SQL that defines the queries' expected results, written for clarity rather than scale.

The statements expect each table as a view of the same name. The tests compare every query with its SQL.
A ``-- include: name`` line is replaced with the contents of ``name.sql``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)

# SQL files are named after what they compute, which matches the query name except in these cases.
_SQL_FILE_BY_QUERY = {
    "user_stats_csv_export": "user_stats",
    "user_stats_incremental": "user_stats",
    "warehouse_load_restart": "warehouse_partitions",
    "fact_events_incremental": "event_dates_by_batch",
    "fact_orders_upsert": "current_orders",
    "user_profile_upsert": "current_profiles",
    "stream_order_files": "exported_order_facts",
    "stream_fact_events": "fact_events",
    "stream_orders_once": "distinct_order_messages",
    "stream_user_stats": "user_stats",
    "stream_hourly_events": "hourly_events",
    "stream_sliding_revenue": "sliding_revenue",
    "stream_gap_sessions": "gap_sessions",
    "stream_checkout_to_order": "checkout_outcomes",
    "stream_abandoned_carts": "abandoned_carts",
}


def get_query_sql(query_name: str) -> str | None:
    """Return a query's full reference SQL, or None if the query has no SQL equivalent."""
    name = _SQL_FILE_BY_QUERY.get(query_name, query_name)
    return (
        prepend_typed_views(_load_sql(name))
        if (_SQL_DIR / f"{name}.sql").is_file()
        else None
    )


def prepend_typed_views(statement: str) -> str:
    """Prepend the typed view definitions that ``statement`` may reference."""
    return f"{_load_sql('typed_inputs')}SELECT * FROM (\n{statement})"


def _load_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
    return re.sub(r"-- include: (\w+)\n", lambda match: _load_sql(match[1]), sql)
