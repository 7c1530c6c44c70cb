"""Persist fitted model parameters in the ``model_parameters`` table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import functions as F

from starmart.schemas import MODEL_PARAMETERS
from starmart.sources.tables import Tables
from starmart.sources.transaction import Counts, Transaction


@dataclass(frozen=True)
class StoredModel:
    """Base class for models with JSON-serializable fields, keyed in the table by class name."""

    def save(self, tx: Transaction) -> Counts:
        """Save this model, overwriting any stored model of the same class. Runs as a warehouse job."""
        model_name = type(self).__name__
        new_model = tx.spark.range(1, numPartitions=1).select(
            F.lit(model_name).alias("model"),
            F.lit(json.dumps(asdict(self))).alias("parameters"),
        )
        other_models = tx.read(MODEL_PARAMETERS).where(F.col("model") != model_name)
        return {
            "models": tx.replace(MODEL_PARAMETERS, other_models.unionByName(new_model))[
                "rows"
            ]
        }

    @classmethod
    def load(cls, tables: Tables) -> Self:
        row = (
            tables.read(MODEL_PARAMETERS).where(F.col("model") == cls.__name__).first()
        )
        if row is None:
            raise LookupError(f"No {cls.__name__} has been saved")
        return cls(**json.loads(row["parameters"]))
