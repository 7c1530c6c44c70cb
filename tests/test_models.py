"""Tests for model accuracy on held-out sales, data leakage, and edge-case or very small inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from starmart.models import demand, queries
from starmart.models.recommendations import SMOOTHING
from starmart.models.repurchase import RepurchaseModel
from starmart.models.segments import SegmentModel
from starmart.settings import BLOCK_ROWS
from tests.building import customer, collect_sorted, product, make_sale
from tests.comparing import assert_matches_sql, run_sql
from tests.odd_rows import generate_edge_case_tables

SALES_JOIN_SQL = (
    "fact_sales JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)"
)
PURCHASES_SQL = f"SELECT DISTINCT customer_id, product_key, category FROM {SALES_JOIN_SQL} JOIN dim_product USING (product_key)"


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def make_leakage_test_tables(folder_of, cutoff_key):
    """Write the edge-case tables and a copy with altered lifetime values and altered sales on or after the cutoff."""
    tables = generate_edge_case_tables(seed=1)
    overrides = {"customer_key": 2, "product_key": 3, "quantity": 77}
    sales = [
        sale | overrides if sale["date_key"] >= cutoff_key else sale
        for sale in tables["fact_sales"]
    ]
    customers = [row | {"lifetime_value": 1} for row in tables["dim_customer"]]
    return folder_of(**tables), folder_of(
        **tables | {"fact_sales": sales, "dim_customer": customers}
    )


@pytest.mark.parametrize(
    ("query", "cutoff_key", "keys", "prediction"),
    [
        (queries.customer_repurchase_model, 20250301, ["customer_id"], "probability"),
        (
            queries.product_recommendations,
            20250301,
            ["customer_id", "position", "product_key"],
            "score",
        ),
        (
            queries.category_demand_forecast,
            20250504,
            ["category", "forecast_date"],
            "forecast_units",
        ),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, folder_of, query, cutoff_key, keys, prediction
):
    folders = make_leakage_test_tables(folder_of, cutoff_key)
    baseline, perturbed = (
        collect_sorted(query(spark, folder), *keys, prediction) for folder in folders
    )
    assert baseline and baseline == perturbed
    assert all(0 <= row[-1] < float("inf") for row in baseline)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_repurchase_meets_recency_auc_and_beats_base_rate_brier_score(
    spark, data_dir, size
):
    result = queries.customer_repurchase_model(spark, str(data_dir / size))
    expected_sql = f"""
        SELECT customer_id, (DATE '2025-03-01' - max(date) FILTER (date < '2025-03-01'))::INTEGER AS recency_days,
               bool_or(date BETWEEN '2025-03-01' AND '2025-05-31') AS bought
        FROM {SALES_JOIN_SQL} GROUP BY 1 HAVING recency_days IS NOT NULL"""
    assert_matches_sql(result.drop("probability"), expected_sql, data_dir / size)

    pdf = result.toArrow().to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert roc_auc(pdf.probability, pdf.bought) >= roc_auc(
        -pdf.recency_days, pdf.bought
    )
    assert ((pdf.probability - pdf.bought) ** 2).mean() <= 0.9 * pdf.bought.var(ddof=0)


def test_repurchase_falls_back_to_base_rate_for_single_class_labels(spark, folder_of):
    folder = folder_of(
        dim_customer=[customer(1)], fact_sales=[make_sale(1, date_key=20241101)]
    )
    (row,) = queries.customer_repurchase_model(spark, folder).collect()
    assert tuple(row) == ("C1", 120, False, pytest.approx(1 / 3))


def test_repurchase_handles_zero_variance_features(spark, folder_of):
    purchases = [(1, 20241101), (2, 20241101), (2, 20250101)]
    sales = [
        make_sale(key, customer_key=customer_key, date_key=date_key)
        for key, (customer_key, date_key) in enumerate(purchases)
    ]
    folder = folder_of(dim_customer=[customer(1), customer(2)], fact_sales=sales)
    assert collect_sorted(
        queries.customer_repurchase_model(spark, folder), "round(probability, 3)"
    ) == [(0.5,), (0.5,)]


@pytest.mark.parametrize(("periods", "odds"), [(1, 1 / 2), (3, 1 / 4)])
def test_each_training_period_adds_one_example_per_buyer(spark, periods, odds):
    purchases_df = spark.createDataFrame(
        [("C1", date(2023, 1, 1))], "customer_id string, date date"
    )
    assert RepurchaseModel.fit(
        purchases_df, date(2025, 3, 1), 3, periods
    ).intercept == pytest.approx(np.log(odds))


def test_model_save_and_load_round_trip(warehouse_of):
    warehouse = warehouse_of()
    with pytest.raises(LookupError):
        RepurchaseModel.load(warehouse.tables())
    repurchase_model = RepurchaseModel(3, 0.1, {"recency": -1 / 3})
    segment_model = SegmentModel([1.0], [2.0], [[0.5]])
    for model in (RepurchaseModel(1, 0.0, {}), segment_model, repurchase_model):
        warehouse.run(model.save)
    assert RepurchaseModel.load(warehouse.tables()) == repurchase_model
    assert SegmentModel.load(warehouse.tables()) == segment_model


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, size):
    result = queries.customer_behaviour_clusters(spark, str(data_dir / size))
    expected_sql = f"""
        SELECT customer_id, (DATE '2025-05-31' - max(date))::INTEGER AS recency_days,
               count(DISTINCT date) AS purchase_days, sum(total_amount)::DECIMAL(22, 2) AS total_spent
        FROM {SALES_JOIN_SQL} WHERE date <= '2025-05-31' GROUP BY 1"""
    assert_matches_sql(result.drop("cluster"), expected_sql, data_dir / size)

    pdf = result.toArrow().to_pandas()
    features = np.log1p(
        pdf[["recency_days", "purchase_days", "total_spent"]]
        .to_numpy(float)
        .clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster) == set(range(5))
    centroids = np.array(
        [features[pdf.cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.cluster].sum() <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("spend", "expected"),
    [([-5, -5, -5], [0, 0, 0]), ([9, 1, 9], [1, 0, 1]), ([7], [0])],
)
def test_fewer_distinct_customers_than_segments(spark, folder_of, spend, expected):
    folder = folder_of(
        dim_customer=[customer(key) for key in range(len(spend))],
        fact_sales=[
            make_sale(key, customer_key=key, total_amount=amount)
            for key, amount in enumerate(spend)
        ],
    )
    segments = collect_sorted(
        queries.customer_behaviour_clusters(spark, folder), "customer_id", "cluster"
    )
    assert [cluster for _, cluster in segments] == expected


def read_purchases(folder, condition):
    """Return the products purchased by each customer and the category of each product."""
    purchases, categories = defaultdict(set), {}
    for row in run_sql(f"{PURCHASES_SQL} WHERE {condition}", folder).to_pylist():
        purchases[row["customer_id"]].add(row["product_key"])
        categories[row["product_key"]] = row["category"]
    return purchases, categories


def collect_recommendations(spark, folder):
    recommendations = defaultdict(list)
    for customer_id, position, item, score in collect_sorted(
        queries.product_recommendations(spark, folder)
    ):
        recommendations[customer_id].append((item, score))
        assert position == len(recommendations[customer_id])
    return recommendations


@pytest.mark.parametrize("block_rows", [4, 12, 256])
def test_recommendations_match_brute_force_scoring(
    spark, odd_folder, configure, block_rows
):
    configure({BLOCK_ROWS.name: block_rows})
    history, categories = read_purchases(odd_folder, "date < '2025-03-01'")
    buyer_counts = Counter(item for items in history.values() for item in items)
    category_counts = Counter(categories[item] for item in buyer_counts.elements())

    recommendations = collect_recommendations(spark, odd_folder)
    assert set(recommendations) <= set(history)
    for customer_id, purchased in history.items():
        purchased_per_category = Counter(categories[item] for item in purchased)
        affinity = {
            category: purchased_per_category[category] / count
            + SMOOTHING / buyer_counts.total()
            for category, count in category_counts.items()
        }
        scores = {
            i: buyer_counts[i] * affinity[categories[i]] / (len(purchased) + SMOOTHING)
            for i in set(buyer_counts) - purchased
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:10]
        assert recommendations[customer_id] == [
            (item, pytest.approx(scores[item])) for item in top_items
        ]


def test_recommends_all_candidates_when_fewer_than_ten_remain(spark, folder_of):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 99)]
    folder = folder_of(
        dim_customer=[customer(1), customer(2)],
        dim_product=[product(key) for key in (1, 2, 3, 4)],
        fact_sales=[
            make_sale(n, date_key=20250101, customer_key=c, product_key=p)
            for n, (c, p) in enumerate(purchases)
        ],
    )
    assert collect_sorted(
        queries.product_recommendations(spark, folder).drop("score")
    ) == [("C2", 1, 2), ("C2", 2, 3)]


def test_recommendations_beat_bestseller_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    history = read_purchases(folder, "date < '2025-03-01'")[0]
    holdout = read_purchases(folder, "date >= '2025-03-01'")[0]
    buyer_counts = Counter(item for items in history.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = collect_recommendations(spark, folder)
    hits = 0
    bestseller_hits = 0
    for customer_id, purchased in history.items():
        items = {item for item, _ in recommendations[customer_id]}
        assert len(items - purchased) == 10
        hits += len(items & holdout[customer_id])
        unseen = [
            item for item in bestsellers[: len(purchased) + 10] if item not in purchased
        ]
        bestseller_hits += len(holdout[customer_id].intersection(unseen[:10]))
    assert hits > 1.2 * bestseller_hits


@pytest.mark.parametrize(
    "last_day", [date(2025, 5, 31), date(2024, 11, 28), date(2025, 1, 28)]
)
def test_forecast_beats_weekly_naive_baseline_across_seasons(spark, data_dir, last_day):
    cutoff = last_day - timedelta(days=27)
    result = queries.category_demand_forecast(
        spark, str(data_dir / "sf0.1"), as_of=last_day
    )
    expected_sql = f"""
        SELECT category, DATE '{cutoff}' + ahead AS forecast_date,
               sum(if(date = DATE '{cutoff}' + ahead, quantity, 0))::BIGINT AS actual_units,
               sum(if(date = DATE '{cutoff}' + ahead % 7 - 7, quantity, 0))::BIGINT AS naive_units
        FROM (SELECT category, date, quantity, unnest(range(28))::INTEGER AS ahead
              FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key))
        WHERE category IS NOT NULL GROUP BY 1, 2 HAVING min(date) < DATE '{cutoff}'"""
    assert_matches_sql(result.drop("forecast_units"), expected_sql, data_dir / "sf0.1")

    sse_exprs = (
        f"sum(pow({column} - actual_units, 2))"
        for column in ("forecast_units", "naive_units")
    )
    ((forecast_sse, naive_sse),) = collect_sorted(result, *sse_exprs)
    assert forecast_sse < naive_sse


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    cutoff = date(2025, 5, 4)
    history = [
        ("Toys", cutoff - timedelta(lag), 7000 if lag % 7 == 1 else 1000)
        for lag in range(1, 7 * 70 + 1)
    ]
    units_df = spark.createDataFrame(
        [*history, ("New", cutoff, 5)], "category string, date date, units bigint"
    )
    result = collect_sorted(
        demand.forecast(units_df, cutoff, 2), "forecast_date", "forecast_units"
    )
    assert [row[1] for row in result] == pytest.approx(
        ([1000] * 6 + [7000]) * 2, rel=1e-3
    )
