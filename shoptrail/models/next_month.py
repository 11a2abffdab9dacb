"""Predict each user's purchase propensity, churn risk and revenue for the month after a cutoff.

The models train on every earlier month with any activity, using features as of the start of that
month; the month ``n`` months back has weight ``1 / n``. Recency features use exponential decay, and
counts are log-transformed so that an outlier, such as an account with a third of all traffic, does
not dominate the fit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from shoptrail.functions.numbers import finite_or_null
from shoptrail.functions.times import utc_date
from shoptrail.models.evaluation import (
    Backtest,
    evaluate_forecast,
    evaluate_probabilities,
)
from shoptrail.sources.messages import (
    CHECKOUT_STARTED,
    filter_identified,
    filter_valid_timestamps,
    union_with_orders,
)
from shoptrail.storage.scratch import materialize, release

_REGULARIZATION = 0.01

# Feature aggregates over a user's daily activity before a cutoff; ``age`` is the number of days before it.
_HISTORY_AGGREGATES = {
    "past_events": "sum(events)",
    "past_order_rows": "sum(orders)",
    "past_revenue": "sum(revenue)",
    "recent_events": "sum(if(in_last_month, events, 0))",
    "previous_revenue": "sum(if(in_last_month, revenue, 0))",
    "active_days": "count_if(events > 0)",
    "days_this_week": "sum(sign(events) * pow(0.5, age / 7))",
    "days_lately": "sum(sign(events) * pow(0.5, age / 30))",
    "checkouts_lately": "sum(checkouts * pow(0.5, age / 30))",
    "orders_lately": "sum(orders * pow(0.5, age / 30))",
    "revenue_lately": "sum(revenue * pow(0.5, age / 30))",
    "days_away": "min(least(age, 365))",
    "days_known": "max(least(age, 90))",
    "has_both_ids": "max(has_both_ids)",
}

# Label aggregates over a user's daily activity in the month starting at the cutoff.
_OUTCOME_AGGREGATES = {
    "next_events": "sum(events)",
    "next_orders": "sum(orders)",
    "actual_revenue": "sum(revenue)",
}

_ACTIVITY_FEATURES = (
    "past_events",
    "recent_events",
    "active_days",
    "days_this_week",
    "days_lately",
    "days_away",
    "days_known",
    "past_order_rows",
    "orders_lately",
    "checkouts_lately",
    "has_both_ids",
)
_SPENDING_FEATURES = (
    "revenue_lately",
    "orders_lately",
    "days_lately",
    "past_revenue / past_order_rows",
)


def purchase_propensity(events: DataFrame, orders: DataFrame, cutoff: date) -> Backtest:
    """Predict the probability (``score``) that each user with events before ``cutoff`` orders in the next month."""
    train_df, test_df = _build_train_test_sets(
        events, orders, cutoff, "past_events > 0"
    )
    scored = test_df.select(
        "user_key",
        "past_order_rows",
        expr("next_orders > 0 AS ordered"),
        _fit_probability(train_df, "next_orders > 0").alias("score"),
    )
    return Backtest(scored, evaluate_probabilities(scored, "score", "ordered"))


def churn_risk(events: DataFrame, orders: DataFrame, cutoff: date) -> Backtest:
    """Predict the ``risk`` that a user active in the month before ``cutoff`` has no events in the next month."""
    train_df, test_df = _build_train_test_sets(
        events, orders, cutoff, "recent_events > 0"
    )
    scored = test_df.select(
        "user_key",
        "recent_events",
        expr("next_events = 0 AS churned"),
        _fit_probability(train_df, "next_events = 0").alias("risk"),
    )
    return Backtest(scored, evaluate_probabilities(scored, "risk", "churned"))


def customer_value(events: DataFrame, orders: DataFrame, cutoff: date) -> Backtest:
    """Compute each existing customer's ``predicted_revenue`` for the month starting at ``cutoff``.

    Uses a two-part (hurdle) model: the probability of any spend times the predicted amount given
    positive spend, calibrated to match the weighted total revenue of the training months.
    """
    train_df, test_df = _build_train_test_sets(
        events, orders, cutoff, "past_order_rows > 0"
    )
    has_spend = "actual_revenue > 0"
    uncalibrated = _fit_probability(train_df, has_spend) * _fit_amount(
        train_df.where(has_spend), "actual_revenue"
    )
    actual, expected = (
        F.sum(col("weight") * amount)
        for amount in (col("actual_revenue"), uncalibrated)
    )
    calibration_factor = train_df.select(try_divide(actual, expected)).first()[0]
    predicted = greatest(
        finite_or_null(uncalibrated * (calibration_factor or 0.0)), lit(0.0)
    )
    scored = test_df.select(
        "user_key",
        "previous_revenue",
        "actual_revenue",
        predicted.alias("predicted_revenue"),
    )
    metrics = evaluate_forecast(
        scored, "predicted_revenue", "previous_revenue", "actual_revenue"
    )
    return Backtest(scored, metrics)


def _build_train_test_sets(
    events: DataFrame, orders: DataFrame, cutoff: date, population_filter: str
) -> tuple[DataFrame, DataFrame]:
    """Build point-in-time features and labels for the users matching ``population_filter``.

    The training set uses the earlier monthly cutoffs, and the test set uses ``cutoff``.
    """
    user_days = (
        filter_valid_timestamps(filter_identified(union_with_orders(events, orders)))
        .groupBy("user_key", utc_date("timestamp").alias("day"))
        .agg(
            expr("count_if(NOT is_order) AS events"),
            expr("count_if(is_order) AS orders"),
            expr(f"count_if(event_name = '{CHECKOUT_STARTED}') AS checkouts"),
            expr("max(int(user_id IS NOT NULL AND email IS NOT NULL)) AS has_both_ids"),
            F.sum(finite_or_null("order_value")).alias("revenue"),
        )
    )
    month_diff = expr(f"12 * ({cutoff.year} - year(day)) + {cutoff.month} - month(day)")
    month_offset = month_diff + (
        col("day") < add_months(lit(cutoff), -month_diff)
    ).cast("int")
    user_days = materialize(
        user_days.withColumn("own_month", month_offset).where("own_month >= 0"),
        "user-days",
    )
    months = sorted(
        {0, *(month for (month,) in user_days.select("own_month").distinct().collect())}
    )
    aggregates = [
        expr(f"ifnull({aggregate} FILTER (WHERE {day_filter}), 0) AS {name}")
        for definitions, day_filter in (
            (_HISTORY_AGGREGATES, "age > 0"),
            (_OUTCOME_AGGREGATES, "age <= 0"),
        )
        for name, aggregate in definitions.items()
    ]
    examples = materialize(
        user_days.withColumn(
            "months_back",
            explode(F.filter(lit(months), lambda n: n <= col("own_month"))),
        )
        .withColumn("as_of", add_months(lit(cutoff), -col("months_back")))
        .where("day < add_months(as_of, 1)")
        .selectExpr(
            "*",
            "date_diff(as_of, day) AS age",
            "day >= add_months(as_of, -1) AS in_last_month",
        )
        .groupBy("user_key", "months_back")
        .agg(*aggregates)
        .where(population_filter),
        "examples",
    )
    release(user_days)
    train_df = examples.where("months_back > 0").withColumn(
        "weight", 1 / col("months_back")
    )
    return train_df, examples.where("months_back = 0")


def _fit_probability(train_df: DataFrame, label_expr: str) -> Column:
    """Fit a logistic regression for ``label_expr`` and return the probability as a column expression.

    Falls back to the Laplace-smoothed positive rate if the label is constant.
    """
    row_count, positive_count = train_df.selectExpr(
        "count(*)", f"count_if({label_expr})"
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    features = [_clipped_log1p_sql(name) for name in _ACTIVITY_FEATURES]
    labelled = _assemble_training_data(train_df, features, label_expr)
    model = LogisticRegression(regParam=_REGULARIZATION, weightCol="weight").fit(
        labelled
    )
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def _fit_amount(train_df: DataFrame, amount_col: str) -> Column:
    """Fit a log-scale regression for ``amount_col`` and return its prediction, clipped to the training range."""
    features = [_clipped_log1p_sql(name) for name in _SPENDING_FEATURES]
    labelled = _assemble_training_data(
        train_df, features, _clipped_log1p_sql(amount_col)
    )
    min_label, max_label = labelled.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return expm1(lit(min_label or 0.0))
    model = LinearRegression(
        regParam=_REGULARIZATION, solver="normal", weightCol="weight"
    ).fit(labelled)
    log_prediction = _linear_predictor(model.intercept, model.coefficients, features)
    return expm1(least(greatest(log_prediction, lit(min_label)), lit(max_label)))


def _clipped_log1p_sql(expression: str) -> str:
    return f"log1p(least(greatest(double({expression}), 0), 1e300))"


def _assemble_training_data(
    train_df: DataFrame, features: Sequence[str], label_expr: str
) -> DataFrame:
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    return train_df.select(
        vector.alias("features"), expr(f"double({label_expr}) AS label"), "weight"
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring does not need feature vectors."""
    terms = (
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    )
    return expr(" + ".join(terms)) + intercept
