"""Shared model utilities: the holdout split, classifier training and persistence, and error reporting."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.storage.formats import JSON_LINES
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

# Feature hashing keeps the model size fixed regardless of feature cardinality.
_NUM_HASH_FEATURES = 2**13

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a claim is in the 20% holdout set, based on the last digit of its number."""
    return F.substring("numero_perdcomp", -1, 1).isin("0", "1")


def fit_and_score(
    model_name: str,
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    lake: Lake,
) -> DataFrame:
    """Fit and save a logistic regression on `label`, then add the saved model's `estimate` to `scoring_df`.

    Identical examples are first aggregated into weighted rows so the solver iterates over a small
    table. Features should therefore have low cardinality. The L2 penalty corresponds to a standard
    normal prior on the coefficients and weakens as the sample size grows.

    Each fit is saved to a new directory under `models/<model_name>`, named to sort chronologically.
    """
    weighted_examples = materialize(
        train_df.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))
    )
    num_examples = weighted_examples.agg(F.sum("weight")).first()[0]
    if not num_examples:
        _log.warning("%s has nothing to learn from and estimates even odds", model_name)
        return scoring_df.withColumn("estimate", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / num_examples,
        standardization=False,
        tol=1e-4,
    )
    path = lake.path(
        f"models/{model_name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    Pipeline(stages=[hasher, regression]).fit(weighted_examples).save(path)
    scored = PipelineModel.load(path).transform(scoring_df)
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("estimate")
    )


def report_errors(
    model_name: str, holdout_df: DataFrame, metric: str, lake: Lake
) -> None:
    """Save and log the mean 'squared' or 'absolute' error of `estimate` and `baseline` against `label`."""
    power = {"absolute": 1, "squared": 2}[metric]
    errors = holdout_df.agg(
        F.lit(f"mean {metric} error").alias("metric"),
        F.count("*").alias("held_out"),
        F.avg(F.abs(F.col("estimate") - F.col("label")) ** power).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("label")) ** power).alias(
            "baseline_error"
        ),
    )
    _log.info(
        "%s: %s",
        model_name,
        lake.save(f"reports/{model_name}_errors", errors, JSON_LINES).first().asDict(),
    )
