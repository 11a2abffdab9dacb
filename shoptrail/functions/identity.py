"""Column expressions for user keys and identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Separates user id and email in a user key. All anonymous visitors share the bare separator as their key.
KEY_SEPARATOR = "||"
ANONYMOUS_KEY = KEY_SEPARATOR

DEVICE_PREFIX = "anon:"


def user_key() -> Column:
    """Build the ``user_id||email`` key with a lowercase email. Null parts become empty; nothing is trimmed."""
    return expr(f"ifnull(user_id, '') || '{KEY_SEPARATOR}' || ifnull(lower(email), '')")


def with_user_key(df: DataFrame) -> DataFrame:
    """Add a ``user_key`` column if it is missing. The event fact table does not store one."""
    return df if "user_key" in df.columns else df.withColumn("user_key", user_key())


def is_identified() -> Column:
    """Return whether a row's ``user_key`` contains a user id or an email."""
    return col("user_key") != ANONYMOUS_KEY


def identifiers() -> Column:
    """Return an array of the row's non-empty user, email and device identifiers, in that priority order."""
    return expr(f"""array_compact(array(
            'user:' || nullif(user_id, ''),
            'email:' || lower(nullif(email, '')),
            '{DEVICE_PREFIX}' || nullif(anonymous_id, '')
        ))""")
