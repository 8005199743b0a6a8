"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.learning.churn import (
    HORIZON_DAYS,
    predict_churn_risk,
    build_labeled_snapshots,
)
from tallyhouse.learning.forecast import forecast_category_revenue
from tallyhouse.learning.queries import (
    category_revenue_forecast,
    store_churn_prediction,
    store_segments,
)
from tallyhouse.learning.segments import segment_stores
from tallyhouse.models.marts import CATEGORY
from tallyhouse.models.views import Views
from tallyhouse.operators.frames import create_local_df
from tests.brute_force import area_under_curve
from tests.support import data_folder, collect_sorted

STORE_TOTALS_SCHEMA = (
    "store_id string, total_revenue double, total_volume_liters double"
)
CATEGORY_LINES_SCHEMA = f"{CATEGORY} string, sales_month date, revenue double"


def squared_error(clusters) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segmentation_converges_and_is_no_worse_than_revenue_terciles(spark, size):
    stores_pdf = (
        store_segments(spark, data_folder(size)).toPandas().sort_values("total_revenue")
    )
    points = stores_pdf[["total_revenue", "total_volume_liters"]].to_numpy()
    labels = stores_pdf.cluster.astype(int).to_numpy()
    centers = (
        stores_pdf.groupby("cluster")[["center_revenue", "center_volume"]]
        .first()
        .to_numpy()
    )
    clusters = [points[labels == label] for label in range(3)]

    assert list(centers[:, 0]) == sorted(centers[:, 0])
    assert (
        np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1) == labels
    ).all()
    assert np.allclose(centers, [cluster.mean(axis=0) for cluster in clusters])
    assert squared_error(clusters) <= squared_error(np.array_split(points, 3))


@pytest.mark.parametrize(
    ("revenues", "clusters"),
    [
        ([5.0], "0"),
        ([None, 0.0], "00"),
        ([1.0, 1.0, 9.0], "001"),
        ([0.0] * 500 + [0.01, 1e12], "0" * 500 + "12"),
    ],
    ids=["one store", "one point", "two points", "one giant"],
)
def test_segment_count_is_capped_by_distinct_points(spark, revenues, clusters):
    stores_df = create_local_df(
        spark,
        [(f"{i:03d}", revenue, revenue) for i, revenue in enumerate(revenues)],
        STORE_TOTALS_SCHEMA,
    )
    assert (
        "".join(
            cluster
            for _, cluster in collect_sorted(
                segment_stores(stores_df), "store_id", "cluster"
            )
        )
        == clusters
    )


def test_segmentation_is_independent_of_partitioning(spark):
    points = np.random.default_rng(3).uniform(0, 100, (200, 2)).tolist()
    stores_df = create_local_df(
        spark, [(str(i), *point) for i, point in enumerate(points)], STORE_TOTALS_SCHEMA
    )
    assert collect_sorted(segment_stores(stores_df.repartition(5))) == collect_sorted(
        segment_stores(stores_df.coalesce(1))
    )


def test_churn_model_matches_inactivity_auc_and_beats_constant_baseline(spark):
    predictions_pdf = store_churn_prediction(spark, data_folder("sf0.1")).toPandas()
    model_auc = area_under_curve(
        predictions_pdf.churn_probability, predictions_pdf.churned
    )
    assert predictions_pdf.churn_probability.between(0, 1).all()
    assert (
        model_auc
        >= area_under_curve(predictions_pdf.inactivity_days, predictions_pdf.churned)
        - 0.01
    )
    assert (
        (predictions_pdf.churn_probability - predictions_pdf.churned) ** 2
    ).mean() < predictions_pdf.churned.var(ddof=0)


def test_churn_model_does_not_leak_post_cutoff_data(spark):
    lines_df = Views(spark, data_folder("sf0.01")).staged
    cutoff = lines_df.agg(F.max("transaction_date")).first()[0] - timedelta(
        HORIZON_DAYS
    )
    masked_df = lines_df.withColumn(
        "store_id", when(col("transaction_date") < cutoff, col("store_id"))
    )
    columns = ("store_id", "inactivity_days", "churn_probability")
    assert collect_sorted(predict_churn_risk(lines_df), *columns) == collect_sorted(
        predict_churn_risk(masked_df), *columns
    )


def test_order_on_cutoff_date_affects_label_not_features(spark):
    cutoff = date(2024, 6, 1)
    order_offsets = [
        ("back", -5),
        ("back", 0),
        ("gone", -1),
        ("newcomer", 0),
        (None, HORIZON_DAYS),
    ]
    orders = [(store_id, cutoff + timedelta(days)) for store_id, days in order_offsets]
    risk_df = predict_churn_risk(
        create_local_df(
            spark,
            [*orders, ("undated", None)],
            "store_id string, transaction_date date",
        )
    )
    assert collect_sorted(risk_df, "store_id", "inactivity_days", "churned") == [
        ("back", 5, False),
        ("gone", 1, True),
    ]


def test_forecast_beats_flat_baseline_on_holdout(spark):
    forecast_pdf = category_revenue_forecast(spark, data_folder("sf0.1")).toPandas()
    absolute_errors = (
        forecast_pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast_pdf.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert np.isfinite(forecast_pdf.forecast_revenue).all()
    assert absolute_errors.forecast_revenue < absolute_errors.baseline_revenue


def test_forecast_learns_december_peak_without_holdout_leakage(spark):
    months = [
        date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    history = [
        ("RUM", month, 300.0 if month.month == 12 else 100.0) for month in months[:-6]
    ]
    edge_case_rows = [
        ("RUM", months[3], 9e6),
        ("RUM", None, 5.0),
        (None, months[0], 5.0),
        ("NEW", months[-1], 5.0),
    ]

    def run_forecast(last_revenue: float) -> list[tuple]:
        lines_df = create_local_df(
            spark,
            [*history, *edge_case_rows, ("RUM", months[-1], last_revenue)],
            CATEGORY_LINES_SCHEMA,
        )
        return collect_sorted(
            forecast_category_revenue(lines_df),
            CATEGORY,
            "sales_month",
            "forecast_revenue",
        )

    expected = [
        ("RUM", month, pytest.approx(300 if month.month == 12 else 100, rel=0.1))
        for month in months[-6:]
    ]
    assert run_forecast(1.0) == run_forecast(9999.0) == expected


def test_forecast_uses_earliest_months_of_five_year_history(spark):
    months = [date(2020 + offset // 12, offset % 12 + 1, 1) for offset in range(60)]

    def run_forecast(early_revenue: float) -> list[float]:
        history = [
            ("RUM", month, early_revenue if month < months[18] else 100.0)
            for month in months
        ]
        return (
            forecast_category_revenue(
                create_local_df(spark, history, CATEGORY_LINES_SCHEMA)
            )
            .toArrow()["forecast_revenue"]
            .to_pylist()
        )

    assert run_forecast(100.0) == pytest.approx([100] * 6)
    assert max(run_forecast(200.0)) < 99


def test_churn_model_trains_on_full_history_and_logs_when_it_cannot_fit(spark, caplog):
    def make_orders(store_id: str, day_offsets: range) -> list[tuple]:
        return [
            (store_id, date(2020, 1, 1) + timedelta(offset)) for offset in day_offsets
        ]

    schema = "store_id string, transaction_date date"
    regular_orders = make_orders("steady", range(0, 1501, 10))
    snapshots_df = build_labeled_snapshots(
        create_local_df(spark, regular_orders, schema), [0, 100], then_every=700
    )
    assert collect_sorted(snapshots_df, "days_back") == [(0,), (100,), (800,)]

    # The only inactive period in the training data ended three years before the cutoff.
    predict_churn_risk(
        create_local_df(
            spark,
            regular_orders
            + make_orders("back", range(1))
            + make_orders("back", range(300, 1501, 10)),
            schema,
        )
    )
    assert "No churn model" not in caplog.text
    predict_churn_risk(create_local_df(spark, regular_orders, schema))
    assert "No churn model" in caplog.text
