"""Predict topics from the subject line for tickets that are new or have no usable tag."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.functions.text import folded
from deskmart.functions.topics import OTHER
from deskmart.learning.common import TRAINING_CUTOFF, save_model
from deskmart.models.catalog import ModelCatalog
from deskmart.storage.scratch import materialize

# Feature hashing keeps rare words while bounding the model size regardless of vocabulary size.
_WORD_BUCKETS = 1 << 14


def train_topic_model(tickets: DataFrame) -> PipelineModel:
    """Fit a logistic regression predicting `primary_topic` from `subject`. Duplicates become one weighted row.

    The model adds `predicted_topic` and `probability` to any DataFrame with a `subject` column.
    """
    training = materialize(
        tickets.groupBy(folded("subject").alias("subject"), "primary_topic").count()
    )
    label_indexer = StringIndexer(inputCol="primary_topic", outputCol="label").fit(
        training
    )
    stages = [
        SQLTransformer(
            statement="select *, coalesce(lower(subject), '') as text from __THIS__"
        ),
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=r"[\p{L}\p{Nd}]+",
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        # Without standardisation, regularisation keeps a word's weight small unless it occurs in several subjects.
        LogisticRegression(
            weightCol="count", regParam=0.0003, standardization=False, maxIter=25
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_topic",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def learned_ticket_topic(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on tagged tickets created before `cutoff` and predict the topic of all remaining tickets."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    is_training = F.coalesce(
        (F.col("primary_topic") != OTHER) & (to_calendar_date("created_at") < cutoff),
        F.lit(False),
    )
    training = models.tickets.where(is_training).select("subject", "primary_topic")
    to_score = models.tickets.where(~is_training).select("ticket_id", "subject")
    if training.isEmpty():
        return to_score.selectExpr(
            "ticket_id", "string(null) as predicted_topic", "double(null) as confidence"
        )

    model = train_topic_model(training)
    save_model(models.warehouse, "ticket_topic", model)
    confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    return model.transform(to_score).select(
        "ticket_id", "predicted_topic", confidence.alias("confidence")
    )
