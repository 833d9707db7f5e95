"""Evaluate the models on held-out sales and labels."""

import json
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.models.anomalies import score_stock_anomalies
from tallyhouse.models.cancellation import predict_cancellation_risk
from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.operators.events import parse_log, extract_stock_updates
from tallyhouse.operators.stock import compute_stock_totals
from tallyhouse.plans import predictions, predictions_sql
from tallyhouse.plans.common import (
    LAST_MONTH_START,
    YEAR_START,
    load_sold_lines_and_tables,
)
from tallyhouse.sources.tables import open_table
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, table

parametrize_extract_sizes = pytest.mark.parametrize(
    "extract", ["sample_dir", "large_dir"]
)


@parametrize_extract_sizes
def test_forecast_outperforms_naive_and_zero_baselines(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    weekly_demand = run_sql(predictions_sql.WEEKLY_DEMAND, extract_dir).to_pylist()
    units_sold = {
        (row["product_id"], row["week_start"]): row["units"] for row in weekly_demand
    }
    known_products = sorted(
        {product for product, week in units_sold if week < LAST_MONTH_START}
    )
    weeks = [LAST_MONTH_START + timedelta(weeks=offset) for offset in range(4)]
    rows = collect_sorted_rows(predictions.demand_forecast(spark, extract_dir))
    assert [row[:3] for row in rows] == [
        (p, w, units_sold.get((p, w), 0)) for p in known_products for w in weeks
    ]

    def compute_msle(forecasts) -> float:
        return np.mean((np.log1p(forecasts) - np.log1p([row[2] for row in rows])) ** 2)

    forecasts = [row[3] for row in rows]
    assert min(forecasts) >= 0
    assert compute_msle(forecasts) <= 0.8 * compute_msle(
        [units_sold.get((row[0], date(2026, 5, 25)), 0) for row in rows]
    )
    assert compute_msle(forecasts) < compute_msle(0)


def test_future_sales_do_not_leak_into_forecast(spark, sample_dir):
    (sold_lines,) = load_sold_lines_and_tables(spark, sample_dir)
    train_lines = sold_lines.where(
        col("sold_at") < timestamp_ntz_literal(LAST_MONTH_START)
    )
    full_forecast, train_only_forecast = (
        forecast_demand(lines, LAST_MONTH_START) for lines in (sold_lines, train_lines)
    )
    assert collect_sorted_rows(
        full_forecast.drop("actual_units")
    ) == collect_sorted_rows(train_only_forecast.drop("actual_units"))


@parametrize_extract_sizes
def test_cancellation_risk_meets_auc_and_calibration_thresholds(
    spark, request, extract
):
    scored = predictions.cancellation_risk(
        spark, request.getfixturevalue(extract)
    ).toPandas()
    num_positives = scored.cancelled.sum()
    num_negatives = (~scored.cancelled).sum()
    auc = (
        scored.risk.rank()[scored.cancelled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.65
    assert 1 / 1.5 <= scored.risk.mean() / scored.cancelled.mean() <= 1.5
    assert scored.risk.between(0, 1).all()


def test_scored_sale_status_does_not_leak_into_risk(spark, unruly_dir):
    headers = open_table(spark, unruly_dir, "sale_headers")
    is_scored = (col("sold_at") >= timestamp_ntz_literal(YEAR_START)) & isnotnull(
        "status"
    )
    relabelled = headers.withColumn(
        "status", when(is_scored, "ANULADA").otherwise(col("status"))
    )
    risks = [
        collect_sorted_rows(
            predict_cancellation_risk(df, YEAR_START), "sale_id", "risk"
        )
        for df in (headers, relabelled)
    ]
    assert risks[0] == risks[1]
    assert len(risks[0]) == headers.where(is_scored).count()
    assert all(0 < risk < 1 for _, risk in risks[0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_root, scale):
    extract_dir = str(data_root / scale)
    segmented = predictions.customer_segments(spark, extract_dir)
    assert_matches_sql(
        segmented.drop("segment"), predictions_sql.CUSTOMER_RFM, extract_dir
    )

    rows = np.array(collect_sorted_rows(segmented), dtype=float)
    features, segments = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4].astype(int) - 1
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    ("extract", "accuracy"), [("sample_dir", 0.6), ("large_dir", 0.85)]
)
def test_category_suggestions_meet_accuracy_threshold(
    spark, request, extract, accuracy
):
    extract_dir = request.getfixturevalue(extract)
    labelled = predictions.suggest_categories(spark, extract_dir).where("labelled")
    joined = labelled.join(
        open_table(spark, extract_dir, "products"), "product_id"
    ).toPandas()
    assert (joined.suggested_category_id == joined.category_id).mean() >= accuracy


def collect_category_suggestions(spark, *products: tuple) -> list:
    rows = [
        dict(product_id=i, name=name, category_id=category_id)
        for i, (name, category_id) in enumerate(products)
    ]
    categories = table(spark, "categories", [(1, None), (2, None), (3, None)])
    return [
        row[2]
        for row in collect_sorted_rows(
            suggest_categories(table(spark, "products", rows), categories)
        )
    ]


def test_category_suggestion_normalizes_names_and_ignores_own_label(spark):
    other_products = [
        ("Jabón azul", 1),
        ("Mesa azul", 2),
        ("Mesa roja", 2),
        ("???", 99),
        ("", 3),
        (None, 3),
    ]
    for own_label in (2, 3, None):
        assert (
            collect_category_suggestions(
                spark, ("  JABÓN   grande", own_label), *other_products
            )[0]
            == 1
        )
    assert collect_category_suggestions(spark, *other_products)[2:] == [2, 2]
    assert collect_category_suggestions(spark, ("Mesa", 2), ("Silla", None)) == [
        None,
        2,
    ]


def test_recommendations_match_brute_force_top_k(spark, data_root, tiny_slices):
    extract_dir = str(data_root / "sf0.001")
    sold_lines, products, inventory, headers = load_sold_lines_and_tables(
        spark, extract_dir, "products", "inventory", "sale_headers"
    )
    category_by_product = dict(
        collect_sorted_rows(products, "product_id", "category_id")
    )
    in_stock = compute_stock_totals(
        products.where("status = 'ACTIVO'"), inventory
    ).where("total_stock > 0")
    eligible_products = [product for product, _ in collect_sorted_rows(in_stock)]
    pairs = collect_sorted_rows(sold_lines, "customer_id", "product_id")
    purchased = {(c, p) for c, p in pairs if c is not None and p in category_by_product}
    buyer_counts = Counter(p for _, p in purchased)
    category_counts = Counter(category_by_product[p] for _, p in purchased)
    customer_category_counts = Counter(
        (c, category_by_product[p]) for c, p in purchased
    )
    customer_counts = Counter(c for c, _ in purchased)

    def score(customer, product) -> float:
        affinity = customer_category_counts[
            customer, category_by_product[product]
        ] / max(category_counts[category_by_product[product]], 1)
        return (
            buyer_counts[product]
            * (affinity + 3 / len(purchased))
            / (customer_counts[customer] + 3)
        )

    expected = []
    for (customer,) in collect_sorted_rows(
        headers.select("customer_id").dropna().distinct()
    ):
        candidates = [
            product
            for product in eligible_products
            if (customer, product) not in purchased
        ]
        top_products = sorted(
            candidates, key=lambda product: (-score(customer, product), product)
        )[:5]
        expected += [
            (customer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    actual = predictions.recommend_products(spark, extract_dir)
    assert (
        collect_sorted_rows(actual, "customer_id", "position", "product_id") == expected
    )


def test_cold_start_recommendations_rank_popular_products_before_unsold(
    spark, shop_dir
):
    tables = load_sold_lines_and_tables(spark, shop_dir, "products", "inventory")
    recommendations = recommend_products(
        *tables, spark.range(9, 10).toDF("customer_id")
    )
    ranking = collect_sorted_rows(
        recommendations.where("customer_id = 9"), "position", "product_id"
    )
    assert [product for _, product in ranking] == [1, 2, 5, 3]


def test_forecast_is_stable_when_a_product_is_added(spark):
    def forecast(products: int) -> float:
        sold_lines = spark.range(products * 20).selectExpr(
            "id div 20 AS product_id",
            "timestampadd(WEEK, -int(id % 20), TIMESTAMP_NTZ '2026-05-26') AS sold_at",
            "20 - id % 20 AS quantity",
        )
        return forecast_demand(sold_lines, LAST_MONTH_START).first().forecast_units

    assert forecast(49) == pytest.approx(forecast(50), rel=1e-3)


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    sold_lines, *tables = load_sold_lines_and_tables(
        spark, sample_dir, "products", "inventory"
    )
    is_train = col("sold_at") < timestamp_ntz_literal(YEAR_START)
    holdout_pairs = set(
        collect_sorted_rows(sold_lines.where(~is_train), "customer_id", "product_id")
    )

    def count_hits(**options) -> int:
        recommendations = recommend_products(
            sold_lines.where(is_train), *tables, **options
        )
        return len(
            holdout_pairs
            & set(collect_sorted_rows(recommendations, "customer_id", "product_id"))
        )

    assert count_hits() > 1.1 * count_hits(prior_purchases=1e12)


def test_injected_anomalies_rank_above_routine_bulk_updates(spark):
    def build_payload(
        user, product_id, stock_before, stock_after, reason="Venta"
    ) -> str:
        details = {
            "cantidad_anterior": stock_before,
            "cantidad_nueva": stock_after,
            "motivo": reason,
        }
        envelope = {
            "tipo_evento": "ACTUALIZACION_STOCK",
            "usuario": user,
            "producto_id": product_id,
        }
        return json.dumps(envelope | {"detalles": details})

    rng = random.Random(2)
    # Synthetic updates: a theft, a typo, two malformed rows, then normal sales.
    payloads = [build_payload("ana", 1, 100, 40, None), build_payload("ana", 1, 900, 9)]
    payloads += [build_payload(None, None, 5, 4), build_payload("ana", 1, "5", 4)]
    payloads += [
        build_payload("ana", 1, 100, 100 - rng.randint(1, 3)) for _ in range(200)
    ]
    payloads += [
        build_payload("eva", 2, 5000, 5000 - rng.randint(800, 1200)) for _ in range(40)
    ]
    updates = extract_stock_updates(
        parse_log(table(spark, "event_log", enumerate(payloads)))
    )

    ranking = [row.log_id for row in score_stock_anomalies(updates).collect()]
    assert set(ranking[:2]) == {0, 1}
    assert sorted(ranking) == [log_id for log_id in range(len(payloads)) if log_id != 3]


@pytest.mark.parametrize(
    "plan",
    [
        predictions.demand_forecast,
        predictions.cancellation_risk,
        predictions.customer_segments,
        predictions.suggest_categories,
        predictions.recommend_products,
        predictions.unusual_stock_updates,
    ],
)
def test_models_handle_dirty_and_empty_tables(spark, unruly_dir, empty_dir, plan):
    outputs = [row[-1] for row in collect_sorted_rows(plan(spark, unruly_dir))]
    assert outputs
    assert np.isfinite(np.array(outputs, dtype=float)).all()
    assert plan(spark, empty_dir).isEmpty()
