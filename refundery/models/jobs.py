"""Model training and scoring jobs. Models and their error reports are saved under `root`."""

from pyspark.sql import DataFrame, SparkSession

from refundery.models.call_yield import predict_data_probabilities
from refundery.models.decision_time import predicted_days
from refundery.models.denial_risk import predict_denial_probabilities
from refundery.models.forecast import forecast_filings
from refundery.models.outliers import REVIEW_THRESHOLD, score_filers
from refundery.models.segments import segment_taxpayers
from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake


def denial_risk_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Train on decided claims and predict the denial probability of each open claim.

    Features come from the filing and the outcomes of the taxpayer's other claims, never the claim's own status.
    Returns `denial_probability` for open claims and for decided claims held out for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    return predict_denial_probabilities(
        inputs["bronze_claims"], inputs["status_codes"], Lake(spark, root)
    )


def decision_time_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Predict the number of days from filing until a claim is first observed as decided.

    Returns `predicted_days` for undecided claims, and both `predicted_days` and `actual_days` for
    decided claims held out for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    return predicted_days(
        inputs["served_claims"], inputs["status_codes"], Lake(spark, root)
    )


def call_yield_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Predict which ids will return data in a scheduled batch, so their calls can be prioritised.

    Returns the predicted `data_probability` and observed `had_data` per id for each of the last four
    batches. Predictions use earlier batches only.
    """
    inputs = Inputs(spark, data_dir)
    return predict_data_probabilities(
        inputs["crawl_runs"], inputs["responses"], Lake(spark, root)
    )


def taxpayer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    segments: int = 5,
    seed: int = 0
) -> DataFrame:
    """Cluster taxpayers into peer groups by the credit type distribution of their claims.

    Returns each taxpayer with at least five claims, its `segment`, and its `distance` from the
    segment centroid.
    """
    return segment_taxpayers(
        Inputs(spark, data_dir)["served_claims"], Lake(spark, root), segments, seed
    )


def filing_forecast(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Forecast four weeks of daily filings per credit type, to plan crawl and load capacity.

    The forecast is a backtest on the last four weeks of data, using only earlier filings. Returns
    predicted and actual claim counts per credit type and day.
    """
    return forecast_filings(Inputs(spark, data_dir)["served_claims"], Lake(spark, root))


def unusual_filers(
    spark: SparkSession, data_dir: str, *, review_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score taxpayers by how far their volume, amounts, amendments or denials exceed their peers'.

    Returns four z-score signals per taxpayer, with the highest signal's value as `score` and its name
    as `reason`. `needs_review` is true when `score` is at least `review_score`.
    """
    inputs = Inputs(spark, data_dir)
    return score_filers(inputs["bronze_claims"], inputs["status_codes"], review_score)
