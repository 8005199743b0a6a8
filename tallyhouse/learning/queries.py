"""Queries that fit the models to the input tables in `data_dir` and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.churn import predict_churn_risk
from tallyhouse.learning.forecast import forecast_category_revenue
from tallyhouse.learning.segments import segment_stores
from tallyhouse.models.views import Views


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment stores into three performance tiers using k-means on lifetime revenue and volume."""
    return segment_stores(Views(spark, data_dir).store_totals)


def store_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's churn probability as of 90 days before the latest transaction, with the actual outcome."""
    return predict_churn_risk(Views(spark, data_dir).staged)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast for the last six months, with a flat baseline and the actual revenue."""
    return forecast_category_revenue(Views(spark, data_dir).category_lines)
