"""Test the models against held-out outcomes and simple baselines computed independently of the library."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from refundery.models import jobs
from refundery.models.call_yield import predict_data_probabilities
from refundery.models.decision_time import predicted_days
from refundery.models.denial_risk import predict_denial_probabilities
from refundery.models.forecast import forecast_filings
from refundery.sources.tables import Inputs
from refundery.sql import with_shared_definitions
from refundery.storage.formats import JSON_LINES
from tests.compare import connect_duckdb
from tests.tables import STATUS_CODES, write_tables


@pytest.fixture(params=["sample_dir", "large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(with_shared_definitions(sql))
        .to_arrow_table()
        .to_pandas()
    )


def indexed(df, *keys: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def assert_reported_errors(
    lake, model_name: str, model_error: float, baseline_error: float
) -> None:
    report = lake.table(f"reports/{model_name}_errors", JSON_LINES).read().first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_denial_risk_is_no_worse_than_credit_type_rate_baseline(spark, data_dir, lake):
    claims = run_reference_sql(
        data_dir,
        "SELECT number, tipo_credito, phase, (phase = 'denied')::INT AS denied FROM latest_silver",
    )
    claims = claims.set_index("number")
    decided = claims[claims.phase.isin(["granted", "denied"])]
    is_held_out = decided.index.str[-1].isin(["0", "1"])
    training = decided[~is_held_out]
    held_out = decided[is_held_out]

    predictions = indexed(
        jobs.denial_risk_model(spark, data_dir, root=lake.root), "numero_perdcomp"
    )
    assert (
        predictions.phase.to_dict()
        == pd.concat([held_out, claims[claims.phase == "open"]]).phase.to_dict()
    )
    assert predictions.denial_probability.between(0, 1).all()

    baseline = held_out.tipo_credito.map(
        training.groupby("tipo_credito").denied.mean()
    ).fillna(training.denied.mean())
    errors = [
        ((estimate - held_out.denied) ** 2).mean()
        for estimate in (predictions.denial_probability, baseline)
    ]
    assert_reported_errors(lake, "denial_risk", *errors)
    assert len(held_out) < 200 or errors[0] <= 1.05 * errors[1]


def test_decision_time_is_no_worse_than_credit_type_median_baseline(
    spark, data_dir, lake
):
    claims = run_reference_sql(
        data_dir,
        """SELECT numero_perdcomp, max(tipo_credito) AS tipo_credito,
            min(data_processamento) FILTER (phase IN ('granted', 'denied')) - min(data_transmissao) AS days
        FROM phased_rows GROUP BY 1
        HAVING min(data_transmissao) >= (SELECT min(data_processamento) FROM served_claims)""",
    ).set_index("numero_perdcomp")
    decided = claims[claims.days >= 0]
    is_held_out = decided.index.str[-1].isin(["0", "1"])
    training = decided[~is_held_out]
    held_out = decided[is_held_out]

    predictions = indexed(
        jobs.decision_time_model(spark, data_dir, root=lake.root), "numero_perdcomp"
    )
    assert set(predictions.index) == set(claims.index) - set(training.index)
    assert predictions.actual_days.dropna().to_dict() == held_out.days.to_dict()
    assert predictions.predicted_days.between(0, training.days.max()).all()

    baseline = held_out.tipo_credito.map(
        training.groupby("tipo_credito").days.median()
    ).fillna(training.days.median())
    errors = [
        (estimate - held_out.days).abs().mean()
        for estimate in (predictions.predicted_days, baseline)
    ]
    assert_reported_errors(lake, "decision_time", *errors)
    assert len(held_out) < 100 or errors[0] <= 1.05 * errors[1]


def test_call_yield_is_no_worse_than_smoothed_per_id_rate_baseline(
    spark, data_dir, lake
):
    examples = run_reference_sql(
        data_dir,
        """SELECT tax_id, batch_date, tax_id AS id, bool_or(detail = 'with_data')::INT AS had_data
        FROM call_log JOIN crawl_runs USING (run_id) WHERE run_type = 'scheduled' AND NOT failed GROUP BY ALL""",
    )
    is_held_out = examples.batch_date.isin(sorted(set(examples.batch_date))[-4:])
    training = examples[~is_held_out]
    held_out = examples[is_held_out].set_index(["tax_id", "batch_date"])

    predictions = indexed(
        jobs.call_yield_model(spark, data_dir, root=lake.root), "tax_id", "batch_date"
    )
    assert predictions.had_data.to_dict() == held_out.had_data.to_dict()
    assert predictions.data_probability.between(0, 1).all()

    base_rate = training.had_data.mean()
    labels_by_id = training.groupby("tax_id").had_data
    baseline = held_out.id.map(
        (labels_by_id.sum() + base_rate) / (labels_by_id.count() + 1)
    ).fillna(base_rate)
    errors = [
        ((estimate - held_out.had_data) ** 2).mean()
        for estimate in (predictions.data_probability, baseline)
    ]
    assert_reported_errors(lake, "call_yield", *errors)
    assert len(held_out) < 500 or errors[0] <= 1.05 * errors[1]


def test_segments_are_compact_and_assign_taxpayers_to_nearest_centroid(
    spark, data_dir, lake
):
    claims = run_reference_sql(
        data_dir,
        "SELECT cnpj, tipo_credito FROM current_claims WHERE cnpj NOTNULL AND tipo_credito <> ''",
    )
    counts = pd.crosstab(claims.cnpj, claims.tipo_credito)
    counts = counts[counts.sum(axis=1) >= 5]
    shares = counts.div(counts.sum(axis=1), axis=0)

    assignments = indexed(
        jobs.taxpayer_segments(spark, data_dir, root=lake.root), "cnpj"
    )
    centroids = shares.groupby(assignments.segment).mean()
    assert assignments.claims.to_dict() == counts.sum(axis=1).to_dict()
    distances = np.linalg.norm(
        shares.values - centroids.loc[assignments.segment].values, axis=1
    )
    assert list(assignments.distance) == pytest.approx(distances, abs=1e-7)

    stored = indexed(
        lake.table("models/taxpayer_segments").read(), "segment", "tipo_credito"
    )
    assert stored.mean_share.to_dict() == pytest.approx(
        {key: share for key, share in centroids.stack().items() if share}
    )
    assert (
        stored.groupby("segment").taxpayers.max().to_dict()
        == assignments.segment.value_counts().to_dict()
    )

    min_distances = np.linalg.norm(
        shares.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert (assignments.distance <= min_distances + 1e-7).mean() >= 0.98
    if len(shares.drop_duplicates()) >= 50:
        assert set(assignments.segment) == set(range(5))
        assert (assignments.distance**2).sum() <= 0.6 * (
            (shares - shares.mean()) ** 2
        ).sum().sum()


def test_segments_distinguish_rare_credit_types(spark, tmp_path):
    common_types = [f"common {number}" for number in range(260)]
    claims = [
        (cnpj, credit_type)
        for cnpj in range(60)
        for credit_type in [*common_types, *[f"rare {cnpj % 5}"] * (100 + cnpj)]
    ]
    served = [
        {
            "numero_perdcomp": str(number),
            "cnpj": cnpj,
            "tipo_credito": credit_type,
            "data_processamento": date(2024, 1, 1),
        }
        for number, (cnpj, credit_type) in enumerate(claims)
    ]
    assignments = jobs.taxpayer_segments(
        spark, write_tables(tmp_path, served_claims=served)
    ).collect()
    assert (
        len({row.segment for row in assignments})
        == len({(row.cnpj % 5, row.segment) for row in assignments})
        == 5
    )


def test_forecast_outperforms_recent_daily_mean_baseline(spark, data_dir, lake):
    claims = run_reference_sql(
        data_dir,
        """SELECT tipo_credito, data_transmissao, (SELECT max(data_processamento) FROM served_claims) - 27 AS first_day
        FROM current_claims WHERE tipo_credito <> '' AND data_transmissao IS NOT NULL""",
    )
    first_day = claims.first_day[0]
    training = claims[claims.data_transmissao < first_day]
    daily_counts = claims.groupby(["tipo_credito", "data_transmissao"]).size()
    keys = [
        (credit_type, first_day + timedelta(days))
        for credit_type in set(training.tipo_credito)
        for days in range(28)
    ]

    forecast = indexed(
        jobs.filing_forecast(spark, data_dir, root=lake.root),
        "tipo_credito",
        "filing_day",
    )
    assert forecast.actual_claims.to_dict() == {
        key: daily_counts.get(key, 0) for key in keys
    }
    assert forecast.predicted_claims.between(0, len(claims)).all()

    recent_counts = training[
        training.data_transmissao >= first_day - timedelta(56)
    ].tipo_credito.value_counts()
    baseline = np.array(
        [recent_counts.get(credit_type, 0) / 56 for credit_type, _ in forecast.index]
    )
    errors = [
        (forecast.actual_claims - estimate).abs().mean()
        for estimate in (forecast.predicted_claims, baseline)
    ]
    assert_reported_errors(lake, "filing_forecast", *errors)
    assert forecast.actual_claims.sum() < 1000 or errors[0] <= 0.8 * errors[1]


def assert_same_estimates(original_df, modified_df, *keys: str) -> None:
    before, after = (
        indexed(df, *keys).iloc[:, -1] for df in (original_df, modified_df)
    )
    assert len(before) and after.to_dict() == pytest.approx(before.to_dict())


def replace_where(df, column: str, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def test_held_out_outcomes_do_not_leak_into_claim_models(spark, sample_dir, lake):
    inputs = Inputs(spark, sample_dir)
    bronze = inputs["bronze_claims"]
    served = inputs["served_claims"]
    status_codes = inputs["status_codes"]
    is_held_out = F.col("numero_perdcomp").rlike("[01][^0-9]*$")
    flipped_labels = replace_where(
        bronze,
        "situacao",
        is_held_out & (F.col("situacao") == "Deferido"),
        "Indeferido",
    )
    assert_same_estimates(
        *(
            predict_denial_probabilities(df, status_codes, lake)
            for df in (bronze, flipped_labels)
        ),
        "numero_perdcomp",
    )
    granted_early = replace_where(served, "situacao", is_held_out, "Deferido")
    assert_same_estimates(
        *(predicted_days(df, status_codes, lake) for df in (served, granted_early)),
        "numero_perdcomp",
    )


def test_future_data_does_not_leak_into_forecasts(spark, sample_dir, lake):
    inputs = Inputs(spark, sample_dir)
    runs = inputs["crawl_runs"]
    responses = inputs["responses"]
    served = inputs["served_claims"]
    recent_run_ids = [
        run.run_id
        for run in runs.where(F.col("batch_date") >= date(2025, 4, 1)).collect()
    ]
    modified_responses = replace_where(
        responses,
        "body",
        F.col("run_id").isin(recent_run_ids) & (F.col("body") == "[]"),
        "[1]",
    )
    predictions = (
        predict_data_probabilities(runs, df, lake)
        for df in (responses, modified_responses)
    )
    assert_same_estimates(*predictions, "tax_id", "batch_date")
    held_out = served.where(F.col("data_transmissao") >= date(2024, 12, 4))
    with_extra_claims = served.unionByName(
        held_out.withColumn("numero_perdcomp", F.reverse("numero_perdcomp"))
    )
    assert_same_estimates(
        *(forecast_filings(df, lake) for df in (served, with_extra_claims)),
        "tipo_credito",
        "filing_day",
    )


def test_only_injected_outliers_are_flagged_for_review(spark, tmp_path):
    rng = np.random.default_rng(8)
    outliers = {1: "volume", 2: "amount", 3: "amendment", 4: "denial"}
    records = []
    for taxpayer in range(1, 120):
        anomaly = outliers.get(taxpayer)
        for _ in range(900 if anomaly == "volume" else rng.integers(15, 30)):
            records.append(
                {
                    "record_id": len(records),
                    "batch_date": date(2025, 1, 1),
                    "numero_perdcomp": str(len(records)),
                    "tipo_credito": [None, "Pagamento a maior"][taxpayer % 2],
                    "contribuinte_ni": str(taxpayer),
                    "credito_valor_centavos": int(
                        rng.lognormal(14 if anomaly == "amount" else 10)
                    ),
                    "numero_retificado": (
                        "1"
                        if rng.random() < (0.9 if anomaly == "amendment" else 0.1)
                        else None
                    ),
                    "situacao": (
                        "Indeferido"
                        if rng.random() < (1 if anomaly == "denial" else 0.2)
                        else "Deferido"
                    ),
                }
            )
    scored = jobs.unusual_filers(
        spark, write_tables(tmp_path, bronze_claims=records, status_codes=STATUS_CODES)
    )
    assert scored.count() == 119
    assert {
        int(row.tax_id): row.reason for row in scored.where("needs_review").collect()
    } == outliers


def test_every_taxpayer_gets_a_finite_score(spark, odd_dir):
    scored = indexed(jobs.unusual_filers(spark, odd_dir), "tax_id")
    assert set(scored.index) == set(
        run_reference_sql(odd_dir, "SELECT tax_id FROM latest_silver").tax_id.dropna()
    )
    assert np.isfinite(scored.score).all()


@pytest.mark.parametrize(
    "job",
    [
        jobs.denial_risk_model,
        jobs.decision_time_model,
        jobs.call_yield_model,
        jobs.taxpayer_segments,
        jobs.filing_forecast,
        jobs.unusual_filers,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
