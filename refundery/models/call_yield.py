"""Predict which ids will return data in a scheduled batch, so the slow crawl can call those first."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.dates import batch_window
from refundery.functions.outcomes import is_error
from refundery.functions.payload import is_empty_json, is_json
from refundery.models.training import fit_and_score, report_errors
from refundery.plans.calls import SCHEDULED, filter_runs_by_type, with_run_columns
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

HELD_OUT_BATCHES = 4

_MODEL_NAME = "call_yield"


def predict_data_probabilities(
    runs: DataFrame, responses: DataFrame, lake: Lake
) -> DataFrame:
    """Train on earlier batches and predict each id's `data_probability` in the latest, held-out batches.

    Features are the id's history before the batch and the number of working days in the batch window.
    The baseline in the error report is the id's smoothed hit rate over the training batches.
    """
    examples = materialize(_build_labelled_examples(runs, responses))
    holdout_batches = (
        examples.select("batch_date")
        .distinct()
        .orderBy(F.desc("batch_date"))
        .take(HELD_OUT_BATCHES)
    )
    is_training = F.col("batch_date") < F.lit(
        min((row.batch_date for row in holdout_batches), default=date.max)
    )
    overall_rate = examples.filter(is_training).agg(F.avg("label")).first()[0] or 0.0

    # Each id has one example per batch, so window partition size is bounded by the number of batch dates.
    id_window = Window.partitionBy("tax_id")
    history_window = id_window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hits, misses = (
        F.count_if(F.col("label") == label).over(history_window) for label in (1, 0)
    )
    window_days = F.sequence(*batch_window(F.col("batch_date")))
    features = {
        "log_hits": F.log(hits + 0.25),
        "log_misses": F.log(misses + 2.0),
        "log_working_days": F.log(
            F.size(F.filter(window_days, lambda day: F.weekday(day) < 5)) + 0.25
        ),
    }
    training_label = F.when(is_training, F.col("label"))
    training_hits = F.count_if(training_label == 1).over(id_window)
    baseline = (training_hits + overall_rate) / (
        F.count(training_label).over(id_window) + 1
    )
    features_df = materialize(examples.withColumns({**features, "baseline": baseline}))

    scored_df = fit_and_score(
        _MODEL_NAME,
        features_df.filter(is_training),
        features_df.filter(~is_training),
        list(features),
        lake,
    )
    report_errors(_MODEL_NAME, scored_df, "squared", lake)
    had_data = (F.col("label") == 1).alias("had_data")
    return scored_df.select(
        "tax_id", "batch_date", had_data, F.col("estimate").alias("data_probability")
    )


def _build_labelled_examples(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per id and batch with a valid response, labelled 1 if any such response contained data."""
    body = F.col("body")
    label = F.when(is_empty_json(body), 0.0).when(is_json(body), 1.0)
    labelled_df = responses.filter(~is_error()).select(
        "run_id", "tax_id", label.alias("label")
    )
    grouped = with_run_columns(
        labelled_df, filter_runs_by_type(runs, SCHEDULED), "batch_date"
    ).groupBy("tax_id", "batch_date")
    return grouped.agg(F.max("label").alias("label")).dropna(subset="label")
