"""Predict a claim's denial probability from its filing features and the taxpayer's other claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.ids import digits_or_null, tax_id_or_null
from refundery.models.training import fit_and_score, is_held_out, report_errors
from refundery.operators.joins import skew_join
from refundery.plans.claims import DECIDED_PHASES, get_latest_records, with_phase
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

_MODEL_NAME = "denial_risk"
_NUM_FOLDS = 10

# Pseudocount that shrinks the denial rate of taxpayers with few decisions toward the overall rate.
_PRIOR_DECISIONS = 20


def predict_denial_probabilities(
    bronze: DataFrame, status_codes: DataFrame, lake: Lake
) -> DataFrame:
    """Train on decided claims and return `denial_probability` for open and held-out claims.

    The baseline in the error report is the training denial rate of the claim's credit type.
    """
    filing_features = {
        "tipo_credito": F.col("tipo_credito"),
        "tipo_documento": F.col("tipo_documento"),
        "log_cents": F.round(F.log10(F.greatest("credito_valor_centavos", F.lit(1)))),
        "log_debits": F.round(F.log1p(F.greatest(F.size("debitos"), F.lit(0)))),
        "amends": digits_or_null("numero_retificado").isNotNull(),
        "borrows_credit": digits_or_null("credito_detentor_ni").isNotNull(),
    }
    tax_id = tax_id_or_null("contribuinte_ni").alias("tax_id")
    latest = get_latest_records(
        bronze,
        "situacao",
        tax_id,
        *(expr.alias(name) for name, expr in filing_features.items())
    )
    is_decided = F.col("phase").isin(*DECIDED_PHASES)
    label_and_split_cols = {
        "label": F.when(is_decided, (F.col("phase") == "denied").cast("double")),
        "trains": is_decided & ~is_held_out(),
        "fold": F.pmod(F.xxhash64("numero_perdcomp"), F.lit(_NUM_FOLDS)),
    }
    eligible_claims = with_phase(latest, status_codes).filter(
        is_decided | (F.col("phase") == "open")
    )
    claims = materialize(
        eligible_claims.withColumns(label_and_split_cols).drop("situacao")
    )

    overall_rate = claims.filter("trains").agg(F.avg("label")).first()[0] or 0.0
    features_df = _with_track_record(claims, overall_rate)
    feature_cols = [*filing_features, "track_record"]
    scored = fit_and_score(
        _MODEL_NAME,
        features_df.filter("trains"),
        features_df.filter("NOT trains"),
        feature_cols,
        lake,
    )

    baseline_rates = (
        claims.filter("trains")
        .groupBy("tipo_credito")
        .agg(F.avg("label").alias("baseline"))
    )
    eval_df = skew_join(
        scored.filter(is_decided), baseline_rates, ["tipo_credito"], "left"
    )
    report_errors(
        _MODEL_NAME, eval_df.fillna(overall_rate, "baseline"), "squared", lake
    )
    return scored.select(
        "numero_perdcomp", "phase", F.col("estimate").alias("denial_probability")
    )


def _with_track_record(claims: DataFrame, overall_rate: float) -> DataFrame:
    """Add `track_record`: the taxpayer's smoothed denial rate minus the overall rate, scaled by 10.

    This is an out-of-fold target encoding: it uses only training claims from other folds to avoid leakage.
    """
    train_label = F.when(F.col("trains"), F.col("label"))
    fold_counts = (
        claims.dropna(subset="tax_id")
        .groupBy("tax_id", "fold")
        .agg(
            F.count_if(train_label == 1).alias("denied"),
            F.count(train_label).alias("decided"),
        )
    )
    oof_denied, oof_decided = (
        F.sum(name).over(Window.partitionBy("tax_id")) - F.col(name)
        for name in ("denied", "decided")
    )
    excess_rate = (oof_denied - overall_rate * oof_decided) / (
        oof_decided + _PRIOR_DECISIONS
    )
    encodings = materialize(
        fold_counts.select(
            "tax_id", "fold", F.round(10 * excess_rate, 1).alias("track_record")
        )
    )
    return skew_join(claims, encodings, ["tax_id", "fold"], "left").fillna(
        0.0, "track_record"
    )
