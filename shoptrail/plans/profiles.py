"""Current and historical account profiles built from identify messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.operators.as_of import join_as_of
from shoptrail.operators.ordered import previous, row_number, with_running_aggregates
from shoptrail.sources.messages import MESSAGE_ORDER, filter_valid_timestamps
from shoptrail.storage.scratch import materialize

TRAITS = ("email", "full_name", "country", "loyalty_tier")


def build_versioned_traits(identifies: DataFrame) -> DataFrame:
    """Convert each identify message to a partial profile, versioning non-null traits by message order.

    The versions make the result of :func:`merge_profiles` independent of arrival order.
    """
    version_columns = ", ".join(MESSAGE_ORDER)
    return identifies.where("user_id IS NOT NULL").selectExpr(
        "user_id",
        *(
            f"if({name} IS NULL, NULL, struct({version_columns}, {name} AS value)) AS {name}"
            for name in TRAITS
        ),
        "timestamp AS first_seen",
        "timestamp AS last_seen",
    )


def merge_profiles(stamped: DataFrame) -> DataFrame:
    """Merge versioned profiles into one per account, keeping the latest value of each trait."""
    return stamped.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in TRAITS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def drop_trait_versions(stamped: DataFrame) -> DataFrame:
    """Replace each versioned trait struct with its value."""
    value_exprs = (f"{name}.value AS {name}" for name in TRAITS)
    return stamped.selectExpr("user_id", *value_exprs, "first_seen", "last_seen")


def tier_history(identifies: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 loyalty tier history, with ``valid_from`` and exclusive ``valid_to``."""
    deduplicated = (
        filter_valid_timestamps(identifies, "user_id", "loyalty_tier")
        .groupBy("user_id", "timestamp")
        .agg(
            expr(
                "max_by(loyalty_tier, struct(message_id, received_at)) AS loyalty_tier"
            )
        )
    )
    with_previous_tier = with_running_aggregates(
        deduplicated, "user_id", ["timestamp"], before=previous("loyalty_tier")
    )
    changes = with_previous_tier.where(
        "loyalty_tier IS DISTINCT FROM before.loyalty_tier"
    ).drop("before")
    numbered_changes = with_running_aggregates(
        materialize(changes, "tier-changes"),
        "user_id",
        ["timestamp"],
        number=row_number(),
    )

    # Each change opens a new version and closes the previous one.
    return (
        numbered_changes.selectExpr(
            "*", "explode(array(int(number), int(number - 1))) AS version"
        )
        .where("version > 0")
        .groupBy("user_id", "version")
        .agg(
            expr("min_by(loyalty_tier, number) AS loyalty_tier"),
            expr("min(timestamp) AS valid_from"),
            expr("max(if(number > version, timestamp, NULL)) AS valid_to"),
        )
    )


def orders_with_tier(orders: DataFrame, identifies: DataFrame) -> DataFrame:
    """Join each order row to its account's latest reported loyalty tier as of the order time."""
    joined = join_as_of(
        orders.select("message_id", "order_id", "user_id", "timestamp", "order_value"),
        filter_valid_timestamps(identifies, "user_id", "loyalty_tier"),
        key="user_id",
        time="timestamp",
        values=["loyalty_tier"],
        tie_break=["message_id", "received_at"],
    )
    return joined.selectExpr(
        "message_id",
        "order_id",
        "user_id",
        "timestamp AS order_time",
        "order_value",
        "as_of.loyalty_tier AS loyalty_tier",
        "as_of.timestamp AS tier_time",
    )
