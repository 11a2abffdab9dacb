"""Job that quarantines orders that fail type validation."""

from pyspark.sql import DataFrame

from shoptrail.plans.facts import fact_orders
from shoptrail.plans.quality import validate_orders
from shoptrail.sources.catalog import DELIVERY_COLUMNS, ORDERS
from shoptrail.sources.messages import typed
from shoptrail.storage.writers import replace_table, write_and_reload


def quarantine_orders(
    raw_df: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write each raw order to either the valid or the quarantine table, and return the quarantine table.

    Valid rows are cast to their target types. Invalid rows keep all raw columns plus
    ``failed_checks``, so they can be fixed and reprocessed.
    """
    validation_df = validate_orders(raw_df)
    valid_df = typed(validation_df.where("failed_checks IS NULL"), ORDERS)
    delivery_columns = (name for name in DELIVERY_COLUMNS if name in raw_df.columns)
    replace_table(fact_orders(valid_df, *delivery_columns), valid_path)
    return write_and_reload(
        validation_df.where("failed_checks IS NOT NULL"), quarantine_path
    )
