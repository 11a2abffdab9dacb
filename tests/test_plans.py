"""Tests for predicate pushdown, column pruning and skew handling when one key has a third of all rows."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shoptrail.models.recommendations import explode_ranks
from shoptrail.operators.ordered import (
    HOT_KEY_ROWS_SETTING,
    row_number,
    with_running_aggregates,
)
from shoptrail.operators.pairs import tiled_pairs
from shoptrail.operators.timelines import trailing_sums
from shoptrail.queries import all_queries
from shoptrail.sources import csv_exports
from tests.support import assert_same_table, physical_plan, create_isolated_session


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with no partition coalescing, no automatic broadcasts and untruncated plan output."""
    return create_isolated_session(
        spark,
        {
            HOT_KEY_ROWS_SETTING: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
            "spark.sql.shuffle.partitions": 24,
        },
    )


@pytest.fixture(scope="module")
def skewed(wide_spark):
    return wide_spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS second"
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition of the final stage."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        ("search_term_conversion", "EqualTo(event_name,Search)", "email"),
        ("user_snapshot_changes", "LessThan(received_at", "page_url"),
        ("linear_attribution", "IsNotNull(context_campaign_source)", "page_url"),
        ("uploaded_csv_read", "StringStartsWith(object_name,uploads/)", "updated_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    wide_spark, awkward_shop, query, pushed, unread
):
    plan = physical_plan(all_queries()[query](wide_spark, awkward_shop))
    assert pushed in plan
    assert unread not in plan


def test_csv_lines_are_shuffled_only_above_broadcast_threshold(
    wide_spark, small_exports, monkeypatch
):
    broadcast_df = csv_exports.read_csv(wide_spark, small_exports)
    monkeypatch.setattr(csv_exports, "_MAX_BROADCAST_BYTES", 100)
    shuffled_df = csv_exports.read_csv(wide_spark, small_exports)

    assert "hashpartitioning" not in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_same_table(shuffled_df, broadcast_df)


def test_running_aggregates_distribute_hot_key_across_partitions(skewed):
    numbered_df = with_running_aggregates(
        skewed, "key", ["second"], number=row_number()
    )
    assert largest_partition_share(numbered_df.where("number > 0")) < 0.15


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_evaluate_input_once(wide_spark, skewed, key):
    row_counter = wide_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    numbered_df = with_running_aggregates(
        skewed.mapInArrow(count_rows, skewed.schema),
        key,
        ["second"],
        number=row_number(),
    )
    assert numbered_df.where("number > 0").count() == row_counter.value == 30_000


def test_explode_ranks_distributes_heavy_user_across_partitions(wide_spark):
    ranks = explode_ranks(
        wide_spark.range(1).selectExpr("id + 100000 AS seen"), col("seen") + 5
    )
    assert (
        tuple(ranks.selectExpr("count(*)", "count(DISTINCT rank)", "max(rank)").first())
        == (100_005,) * 3
    )
    assert largest_partition_share(ranks) < 0.15


def test_sliding_window_sums_distribute_hot_key_across_partitions(skewed):
    summed_df = trailing_sums(skewed, "key", 60, total=lit(1))
    assert largest_partition_share(summed_df.where("total > 0")) < 0.15


def test_tiled_pairs_distributes_large_group_across_partitions(wide_spark):
    members = wide_spark.range(300).selectExpr(
        "0 AS group", "300 AS group_size", "id AS item"
    )
    assert largest_partition_share(tiled_pairs(members, tile_size=20)) < 0.15
