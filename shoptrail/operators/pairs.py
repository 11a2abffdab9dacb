"""Pair generation and co-occurrence counts that avoid self-joining a large group in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from shoptrail.operators.joins import lookup_join


def tiled_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Return all pairs within each ``group`` as structs ``a`` and ``b``, with ``a.item < b.item``.

    ``members`` has ``group``, ``group_size``, ``item`` and any additional columns. Each group is
    hashed into buckets of about ``tile_size`` members, and each pair of buckets gets its own join
    key, so no task has to hold or scan a whole group.
    """
    payload = [name for name in members.columns if name not in ("group", "group_size")]
    num_buckets = f"int(ceil(group_size / {tile_size}))"
    replicated = members.select(
        "group",
        struct(*payload).alias("member"),
        expr(f"pmod(hash(item), {num_buckets}) AS own"),
        expr(f"explode(sequence(0, {num_buckets} - 1)) AS other"),
    )
    left = replicated.selectExpr(
        "group", "own AS part_a", "other AS part_b", "member AS a"
    )
    right = replicated.selectExpr(
        "group", "other AS part_a", "own AS part_b", "member AS b"
    )

    # Fix the partition count: AQE would coalesce by input size, but the join's output is far larger.
    join_keys = ["group", "part_a", "part_b"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .where("a.item < b.item")
        .select("a", "b")
    )


def recurring_pairs(memberships: DataFrame, tile_size: int = 500) -> DataFrame:
    """Find exactly the item pairs that share two or more groups, given distinct ``(group, item)`` rows.

    Returns ``item_a``, ``item_b``, ``groups_both``, ``groups_a`` and ``groups_b``.

    Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item is
    excluded from its largest group. At most one of a pair's shared groups can be the largest of
    either item, so a recurring pair still co-occurs in another, and one lookup corrects its
    count. A very large catch-all group therefore generates no pairs.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("group_size"))
    with_sizes = lookup_join(memberships, group_sizes, ["group"], "inner")
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("groups"),
        F.max(struct("group_size", "group")).alias("largest"),
    )
    prefixes = lookup_join(with_sizes, item_stats, ["item"], "inner").where(
        "group != largest.group"
    )

    candidates = (
        tiled_pairs(prefixes, tile_size)
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.groups AS groups_a",
            "b.groups AS groups_b",
            "least(a.largest, b.largest).group AS group",
            "if(a.largest < b.largest, b.item, a.item) AS item",
        )
        .groupBy("item_a", "item_b", "groups_a", "groups_b", "group", "item")
        .agg(count("*").alias("met"))
    )
    return (
        lookup_join(
            candidates, memberships.withColumn("sat_out", lit(1)), ["group", "item"]
        )
        .selectExpr(
            "item_a",
            "item_b",
            "met + ifnull(sat_out, 0) AS groups_both",
            "groups_a",
            "groups_b",
        )
        .where("groups_both >= 2")
    )
