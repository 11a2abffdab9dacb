"""Queries for user data erasure and pseudonymized exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.jobs.privacy import erase_users, export_pseudonymous
from shoptrail.jobs.warehouse import Warehouse
from shoptrail.queries.dates import LAST_MONTH_START, SNAPSHOT_DATE
from shoptrail.session import aggregate_pushdown_settings
from shoptrail.sources.messages import MessageTables
from shoptrail.storage.scratch import materialize, scratch_folder


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and report the erased and retained data per fact and snapshot partition."""
    tables = MessageTables(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.write_facts(tables.events, tables.orders)
    warehouse.backfill_snapshots(
        tables.events, tables.orders, [LAST_MONTH_START, SNAPSHOT_DATE]
    )
    with aggregate_pushdown_settings(spark):
        row_counts = warehouse.audit().select(
            "table_name", "partition_date", "row_count"
        )
        before_df = materialize(row_counts, "audit").alias("before")
    erase_users(warehouse, spark.read.parquet(f"{data_dir}/erasure_requests.parquet"))
    join_condition = expr(
        "before.table_name = after.table_name AND before.partition_date <=> after.partition_date"
    )
    return before_df.join(
        warehouse.audit().alias("after"), join_condition, "left"
    ).selectExpr(
        "before.table_name",
        "before.partition_date",
        "before.row_count - ifnull(after.row_count, 0) AS erased_rows",
        "ifnull(after.row_count, 0) AS kept_rows",
        "ifnull(after.user_keys, 0) AS kept_users",
        "after.revenue AS kept_revenue",
    )


def pseudonymous_export(
    spark: SparkSession, data_dir: str, secret: str = "for trials only"
) -> DataFrame:
    """Export events and orders with tokenized IDs. The default secret provides no protection."""
    tables = MessageTables(spark, data_dir)
    return export_pseudonymous(
        tables.events, tables.orders, secret, scratch_folder(spark, "export")
    )
