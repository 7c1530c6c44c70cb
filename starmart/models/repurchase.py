"""Predict the probability that a customer buys again within a given number of months.

The model is a logistic regression on purchase recency and frequency. It is trained on snapshots
at earlier cutoff dates, whose labels are already known at training time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import shift_months
from starmart.models.store import StoredModel
from starmart.sources import scratch

# Aggregates over ``age``: the days from a purchase to the cutoff, or null for purchases on or after it.
FEATURES = {
    "recency": "log1p(min(age))",
    "tenure": "log1p(max(age))",
    "days_ever": "log1p(count(age))",
    "days_in_year": "log1p(count_if(age <= 365))",
    "days_in_quarter": "log1p(count_if(age <= 91))",
    "silent_share": "min(age) / max(age)",
}

# Light regularization keeps the coefficients finite on small, perfectly separable training sets.
_L2_PENALTY = 1e-3

# Coefficients are rounded because further digits depend on task completion order.
_DIGITS = 6


@dataclass(frozen=True)
class RepurchaseModel(StoredModel):
    """Repurchase propensity model. ``purchases`` must hold distinct (``customer_id``, ``date``) pairs."""

    months: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, purchases: DataFrame, cutoff: date, months: int, periods: int = 2
    ) -> RepurchaseModel:
        """Train on purchases before ``cutoff``, falling back to the base rate if either class is missing.

        Each of the last ``periods`` windows of ``months`` yields one training example per prior buyer.
        Using multiple windows prevents a single season from biasing all predicted probabilities.
        """
        if periods < 1:
            raise ValueError("At least one period is needed to learn from")
        training_cutoffs = [
            shift_months(cutoff, -months * lag) for lag in range(1, periods + 1)
        ]
        examples = scratch.save(
            _build_feature_snapshots(
                purchases.where(F.col("date") < cutoff), training_cutoffs, months
            ),
            buyers=F.count_if("bought"),
        )
        positive_count = examples.figures["buyers"]
        negative_count = examples.count - examples.figures["buyers"]
        if not positive_count or not negative_count:
            return cls(
                months, math.log((positive_count + 1) / (negative_count + 1)), {}
            )

        labelled = examples.rows.withColumn("label", F.col("bought").cast("double"))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
                labelled
            )
        )
        weights = dict(
            zip(
                FEATURES,
                model.coefficients.toArray().round(_DIGITS).tolist(),
                strict=True,
            )
        )
        return cls(months, round(model.intercept, _DIGITS), weights)

    def score(self, purchases: DataFrame, cutoff: date) -> DataFrame:
        """Predict each prior buyer's ``probability`` of purchasing within ``months`` from ``cutoff``.

        ``bought`` is the outcome observed so far in ``purchases``. It is never used as a feature.
        """
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return _build_feature_snapshots(purchases, [cutoff], self.months).select(
            "customer_id",
            "recency_days",
            "bought",
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )


def _build_feature_snapshots(
    purchases: DataFrame, cutoffs: Sequence[date], months: int
) -> DataFrame:
    """Build one row per customer and cutoff, with features from before it and the label from the next ``months``."""
    return (
        purchases.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.expr("if(date < cutoff, datediff(cutoff, date), NULL)"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min("age").alias("recency_days"),
            F.expr(
                f"bool_or(date >= cutoff AND date < add_months(cutoff, {months})) AS bought"
            ),
            *(F.expr(feature).alias(name) for name, feature in FEATURES.items()),
        )
        .where("recency_days IS NOT NULL")
    )
