"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from shoptrail.functions.numbers import finite_or_null
from shoptrail.plans.user_stats import user_stats
from shoptrail.sources.messages import filter_identified
from shoptrail.storage.scratch import materialize

_TOTALS = ("total_events", "total_sessions", "total_orders", "total_revenue")


def segment_users(
    events: DataFrame, orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each identified user's four totals and ``segment``, numbered from least to most engaged.

    Users are clustered on their log-transformed, standardised totals.
    """
    stats = user_stats(
        filter_identified(events),
        orders.withColumn("order_value", finite_or_null("order_value")),
    )
    totals = (f"ifnull({name}, 0) AS {name}" for name in _TOTALS)
    users = materialize(stats.selectExpr("user_key", *totals), "users")
    if users.isEmpty():
        return users.withColumn("segment", lit(0))

    log_exprs = ", ".join(
        f"log1p(least(greatest({name}, 0), 1e300))" for name in _TOTALS
    )
    log_features = users.withColumn(
        "logged", array_to_vector(expr(f"array({log_exprs})"))
    )
    scaler = StandardScaler(inputCol="logged", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005, solver="row").fit(
        scaled_features
    )

    engagement = [center.sum() for center in model.clusterCenters()]
    ranking = sorted(range(len(engagement)), key=engagement.__getitem__)
    segment = array_position(lit(ranking), col("prediction")) - 1
    return model.transform(scaled_features).select(
        *users.columns, segment.cast("int").alias("segment")
    )
