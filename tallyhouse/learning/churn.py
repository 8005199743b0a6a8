"""Store churn prediction from historical order activity."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tallyhouse.learning.training import build_training_set
from tallyhouse.rules import CHURN_BANDS
from tallyhouse.storage.scratch import checkpointed

logger = logging.getLogger(__name__)

# A store has churned if it is inactive for this many days.
HORIZON_DAYS = CHURN_BANDS[-1][1]

# Interval between training snapshots, which go back to each store's first transaction.
_TRAINING_CUTOFF_INTERVAL_DAYS = 30

_FEATURES = ("silence", "long_silence", "overdue", "recent_orders", "yearly_orders")


def build_labeled_snapshots(
    fact: DataFrame, days_back: list[int], then_every: int | None = None
) -> DataFrame:
    """Build a point-in-time snapshot with a `churned` label for each store and cutoff.

    `days_back` lists the cutoffs in days before the latest transaction. If `then_every` is set,
    earlier cutoffs are added at that interval, back to the store's first transaction. Everything
    except the label is computed from transactions before the cutoff. A store with no such
    transactions has no row for that cutoff.
    """
    order_dates = checkpointed(
        fact.filter("transaction_date is not null")
        .select("store_id", "transaction_date")
        .distinct()
    )
    cutoffs = lit(days_back)
    if then_every:
        max_days_back = greatest(
            F.max("days_ago").over(Window.partitionBy("store_id")), lit(days_back[-1])
        )
        cutoffs = array_union(
            cutoffs, sequence(lit(days_back[-1]), max_days_back, lit(then_every))
        )
    order_age = col("age")
    prior_order_age = when(order_age > 0, order_age)
    return (
        order_dates.filter("store_id is not null")
        .withColumn(
            "days_ago",
            date_diff(
                order_dates.agg(F.max("transaction_date")).scalar(), "transaction_date"
            ),
        )
        .withColumn("cutoffs", cutoffs)
        .withColumn("days_back", explode("cutoffs"))
        .withColumn("age", col("days_ago") - col("days_back"))
        .groupBy("store_id", "days_back")
        .agg(
            F.min(prior_order_age).alias("inactivity_days"),
            F.max(prior_order_age).alias("tenure_days"),
            count(prior_order_age).alias("order_days"),
            count_if(order_age.between(1, HORIZON_DAYS)).alias("recent_order_days"),
            count_if(order_age.between(1, 365)).alias("yearly_order_days"),
            (count_if(order_age.between(-HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .filter("inactivity_days is not null")
    )


def _feature_expressions() -> dict[str, Column]:
    inactivity = col("inactivity_days")
    # Smooth with a prior of one 30-day gap, so the estimate is usable for a store with a single order.
    mean_order_gap = (col("tenure_days") - inactivity + 30) / col("order_days")
    return {
        "silence": log1p(inactivity),
        "long_silence": log1p(greatest(inactivity - 30, lit(0)) / 30),
        "overdue": log1p(inactivity / mean_order_gap),
        "recent_orders": log1p("recent_order_days"),
        "yearly_orders": log1p("yearly_order_days"),
    }


def predict_churn_risk(fact: DataFrame, days_back: int = HORIZON_DAYS) -> DataFrame:
    """Predict each store's churn probability as of a cutoff `days_back` days before the latest transaction.

    A logistic regression is trained on earlier snapshots whose labels were known before the cutoff.
    With the default cutoff, the actual `churned` outcome is also known, so the result is a backtest.
    If either class is missing from the training data, logs a warning and scores on inactivity alone.
    """
    snapshots = build_labeled_snapshots(
        fact,
        [days_back, days_back + HORIZON_DAYS + 1],
        then_every=_TRAINING_CUTOFF_INTERVAL_DAYS,
    )
    snapshots = checkpointed(snapshots.withColumns(_feature_expressions()))
    log_odds = _fit_log_odds(snapshots.filter(col("days_back") > days_back))
    probability = F.round(1 / (1 + exp(-log_odds)), 8).alias("churn_probability")
    return snapshots.filter(col("days_back") == days_back).select(
        "store_id", "inactivity_days", "churned", probability
    )


def churn_outlook(fact: DataFrame) -> DataFrame:
    """Predict each store's churn probability over the horizon starting the day after the latest transaction."""
    return predict_churn_risk(fact, days_back=-1).drop("churned")


def _fit_log_odds(snapshots: DataFrame) -> Column:
    """Fit a logistic regression to historical snapshots and return the churn log odds as a column expression."""
    example_count, churned_count = snapshots.agg(
        count("*"), count_if("churned")
    ).first()
    if not 0 < churned_count < example_count:
        logger.warning(
            "No churn model can be fitted to %d churners among %d past states",
            churned_count,
            example_count,
        )
        # Fall back to a heuristic that gives a 50% probability after HORIZON_DAYS of inactivity.
        return 2 * log(col("inactivity_days") / HORIZON_DAYS)
    labeled = snapshots.withColumn("label", col("churned").cast("double"))
    training_set = build_training_set(
        labeled, example_count, ["store_id", "days_back"], _FEATURES
    )
    model = LogisticRegression(regParam=1 / example_count, maxIter=50, tol=1e-5).fit(
        training_set
    )
    terms = (
        col(name) * weight
        for name, weight in zip(_FEATURES, model.coefficients.tolist(), strict=True)
    )
    return sum(terms, lit(model.intercept))
