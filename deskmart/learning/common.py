"""Shared ML utilities: the training cutoff, feature builders and model persistence."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.storage.warehouse import Warehouse

# Models are trained on data before this date and score data from this date onwards.
TRAINING_CUTOFF = date(2025, 4, 1)


def build_indicator_columns(column: str, values: Iterable[str]) -> dict[str, Column]:
    """One-hot encode a column as one named boolean expression per value."""
    return {f"{column}={value}": F.col(column) == value for value in values}


def build_feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble numeric and boolean features into a Spark ML vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(
            *(
                F.coalesce(value.cast("double"), F.lit(0.0))
                for value in features.values()
            )
        )
    )


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> str:
    """Save a new timestamped version of a model, keeping earlier versions, and return its path."""
    path = (
        f"{warehouse.folder}/models/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    warehouse.before_write()
    model.save(path)
    return path
