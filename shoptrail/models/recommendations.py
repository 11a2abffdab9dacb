"""Product recommendations from clusters of products that are browsed in the same sessions.

A user's score for a product is the share of their activity in its cluster (``shelf``) times the
product's share of that cluster, blended with its overall popularity. The ranking within a cluster
is thus the same for all users, so only its top products can be candidates. This gives an exact
top-k without a user-product cross join or a product self-join.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from shoptrail.functions.times import SECONDS_PER_HOUR, time_bucket, utc_date
from shoptrail.models.evaluation import Backtest
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import row_number, with_running_aggregates
from shoptrail.sources.messages import filter_identified, filter_valid_timestamps
from shoptrail.storage.scratch import materialize, release

# A user's candidates in one cluster are generated in blocks of this size to spread them across tasks.
_RANKS_PER_BLOCK = 1_000

# Every product also belongs to a catalogue-wide cluster, in which each user has this prior interest.
_CATALOGUE = "catalogue"
_PRIOR_INTEREST = 1.0


def recommend_products(
    tracks: DataFrame, cutoff: date, per_user: int = 5, shelves: int | None = None
) -> Backtest:
    """Recommend the top unseen products to each user with product interactions before ``cutoff``.

    ``shelves`` is the number of clusters and defaults to twice the square root of the product count.
    The backtest metrics count the recommendations that users interacted with in the following month.
    """
    interactions = filter_valid_timestamps(
        filter_identified(tracks), "product_id"
    ).select(
        "user_key",
        "product_id",
        xxhash64("user_key", time_bucket("timestamp", SECONDS_PER_HOUR)).alias(
            "sitting"
        ),
        utc_date("timestamp").alias("day"),
    )
    day = col("day")
    history = materialize(
        interactions.where(day < cutoff).drop("day").distinct(), "history"
    )
    recommendations = materialize(
        _top_unseen_products(history, _cluster_products(history, shelves), per_user),
        "suggestions",
    )

    holdout = interactions.where((day >= cutoff) & (day < add_months(lit(cutoff), 1)))
    actuals = holdout.selectExpr("user_key", "product_id", "true AS hit").distinct()
    metrics = recommendations.join(
        actuals, ["user_key", "product_id"], "left"
    ).selectExpr("count(*) AS suggestions", "count(hit) AS hits")
    return Backtest(recommendations, metrics.first().asDict())


def _cluster_products(history: DataFrame, shelves: int | None) -> DataFrame:
    """Return each product's ``popularity`` and cluster label (``shelf``, null if unassigned).

    Uses label propagation seeded with the most popular products. Sessions take the most common label
    of their products, then products that of their sessions, until no more products gain a label.
    """
    products = materialize(
        history.groupBy("product_id").agg(count("*").alias("popularity")), "products"
    )
    shelves = shelves or math.ceil(2 * math.sqrt(products.count()))
    seeds = products.orderBy(desc("popularity"), "product_id").limit(shelves)
    labels = materialize(
        seeds.selectExpr("product_id", "'around ' || product_id AS shelf"), "votes"
    )
    num_labelled = 0
    while num_labelled < (num_labelled := labels.count()):
        sessions = _majority_vote(
            lookup_join(history, labels, ["product_id"], "inner"), "sitting"
        )
        new_labels = materialize(
            _majority_vote(
                lookup_join(history, sessions, ["sitting"], "inner"), "product_id"
            ),
            "votes",
        )
        release(labels)
        labels = new_labels
    return materialize(products.join(labels, "product_id", "left"), "shelves")


def explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``rank`` from 1 to ``max_rank``, spreading long ranges across tasks."""
    blocks = df.withColumn(
        "_first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    )
    ranks = sequence("_first", least(col("_first") + _RANKS_PER_BLOCK - 1, max_rank))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("rank", explode(ranks))
        .drop("_first")
    )


def _majority_vote(votes: DataFrame, key: str) -> DataFrame:
    vote_counts = votes.groupBy(key, "shelf").count()
    return vote_counts.groupBy(key).agg(
        expr("max_by(shelf, struct(count, shelf)) AS shelf")
    )


def _top_unseen_products(
    history: DataFrame, products: DataFrame, per_user: int
) -> DataFrame:
    memberships = products.withColumn(
        "shelf", expr(f"explode(array_compact(array(shelf, '{_CATALOGUE}')))")
    )
    total = products.agg(F.sum("popularity")).first()[0] or 1
    volumes = memberships.groupBy("shelf").agg(F.sum("popularity").alias("volume"))
    ranked = with_running_aggregates(
        memberships, "shelf", [desc("popularity"), "product_id"], rank=row_number()
    )

    seen = history.groupBy("user_key", "product_id").count()
    interests = (
        lookup_join(seen, memberships, ["product_id"], "inner")
        .groupBy("user_key", "shelf")
        .agg(
            expr(f"sum(if(shelf = '{_CATALOGUE}', 0, count)) AS interest"),
            expr("count(*) AS seen"),
        )
    )
    # A cluster's top ``seen + per_user`` products include its top ``per_user`` unseen products.
    candidate_ranks = explode_ranks(interests, col("seen") + per_user)
    candidates = (
        lookup_join(
            candidate_ranks,
            lookup_join(ranked, volumes, ["shelf"], "inner"),
            ["shelf", "rank"],
            "inner",
        )
        .groupBy("user_key", "product_id")
        .agg(
            expr(
                f"max(popularity * (interest / volume + {_PRIOR_INTEREST / total!r}D)) AS score"
            )
        )
        .join(seen, ["user_key", "product_id"], "left_anti")
    )
    score_window = Window.partitionBy("user_key").orderBy(desc("score"), "product_id")
    return (
        candidates.withColumn("position", F.row_number().over(score_window))
        .where(col("position") <= per_user)
        .select("user_key", "position", "product_id", "score")
    )
