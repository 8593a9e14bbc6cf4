"""Test sketch estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from refundery.analytics import jobs, sketches
from refundery.analytics.filings import stratified_sample
from refundery.crawl.jobs import approx_call_latency
from refundery.sources.tables import Inputs
from refundery.sql import with_shared_definitions
from tests.compare import connect_duckdb, collect_sorted


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(with_shared_definitions(sql)).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    months = run_reference_sql(
        data_dir,
        "SELECT date_trunc('month', data_processamento)::DATE, list(numero_perdcomp), list(cnpj) "
        "FROM served_claims GROUP BY 1 ORDER BY 1",
    )
    actual = sorted(jobs.approx_distinct_claims(spark, data_dir).collect())
    all_claims, all_taxpayers = set(), set()
    for row, (month, claims, taxpayers) in zip(actual, months, strict=True):
        all_claims.update(claims)
        all_taxpayers.update(taxpayers)
        exact_counts = [
            len(set(values) - {None})
            for values in (claims, taxpayers, all_claims, all_taxpayers)
        ]
        assert row[:2] == (month, len(claims))
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_incremental_sketch_upserts_match_full_recompute(spark, sample_dir, lake):
    served_df = Inputs(spark, sample_dir)["served_claims"]
    sketch_table = lake.table("sketches")
    since_december = F.col("data_processamento") >= date(2024, 12, 1)
    for batch_df in (
        served_df.filter(~since_december),
        served_df.filter(since_december),
        served_df.filter(since_december),
    ):
        sketches.upsert_monthly_sketches(sketch_table, batch_df)
    expected_df = jobs.approx_distinct_claims(spark, sample_dir)
    assert collect_sorted(
        sketches.estimate_distinct_counts(sketch_table.read())
    ) == collect_sorted(expected_df)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = run_reference_sql(
        data_dir,
        "SELECT fetched_at::DATE, "
        "CASE WHEN status IS NULL THEN 'no_answer' WHEN status < 400 THEN 'ok' ELSE 'error' END, "
        "list(elapsed_ms ORDER BY elapsed_ms) FROM call_log WHERE elapsed_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2",
    )
    actual = sorted(approx_call_latency(spark, data_dir).collect())
    for row, (day, status_class, latencies) in zip(actual, groups, strict=True):
        assert row[:4] == (
            day,
            status_class,
            len(latencies),
            sum(latency >= 20_000 for latency in latencies),
        )
        tolerance = 0.005 * len(latencies) + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert estimate in latencies
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert (
                min_rank - tolerance
                <= quantile * len(latencies)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_above_two_percent_and_none_below_one(
    spark, data_dir
):
    exact_counts = run_reference_sql(
        data_dir,
        "SELECT batch_date, tax_id, count(*), sum(count(*)) OVER (PARTITION BY batch_date) "
        "FROM typed_silver WHERE tax_id IS NOT NULL GROUP BY 1, 2",
    )
    actual = {
        (row.batch_date, row.tax_id): row
        for row in jobs.heavy_taxpayers(spark, data_dir).collect()
    }
    for batch_date, tax_id, row_count, total in exact_counts:
        if heavy_hitter := actual.pop((batch_date, tax_id), None):
            assert row_count >= 0.01 * total and heavy_hitter.batch_rows == total
            assert abs(heavy_hitter.estimated_rows - row_count) <= 0.01 * total
        else:
            assert row_count < 0.02 * total
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    tax_id = (
        F.when(row_id % 50 == 0, 1)
        .when(row_id % 150 == 1, 2)
        .when(row_id % 3 == 2, 3)
        .otherwise(row_id + 10)
    )
    bronze_df = spark.range(300_000).select(
        F.lit(date(2025, 1, 1)).alias("batch_date"),
        tax_id.cast("string").alias("contribuinte_ni"),
    )
    actual = {
        int(row.tax_id): row.estimated_rows
        for row in sketches.find_heavy_hitters(bronze_df, 0.015).collect()
    }
    assert actual == pytest.approx({1: 6_000, 3: 98_000}, abs=3_000)


def test_samples_up_to_25_claims_per_stratum(spark, data_dir):
    claims = run_reference_sql(
        data_dir, "SELECT numero_perdcomp, tipo_credito, phase FROM current_claims"
    )
    stratum_sizes = Counter(claim[1:] for claim in claims)
    sample = collect_sorted(jobs.audit_sample(spark, data_dir))
    assert {row[:3] for row in sample} <= set(claims) and len(
        {row[0] for row in sample}
    ) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(size, 25) for stratum, size in stratum_sizes.items()
    }
    assert all(row[3] == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row[4] for row in sample) == pytest.approx(len(claims))


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    served_df = inputs["served_claims"]
    shuffled_df = served_df.unionByName(served_df.sample(0.5, seed=1)).orderBy(
        F.rand(2)
    )
    baseline = collect_sorted(
        stratified_sample(served_df, inputs["status_codes"], 25, seed=7)
    )
    assert (
        collect_sorted(
            stratified_sample(shuffled_df, inputs["status_codes"], 25, seed=7)
        )
        == baseline
    )
    assert (
        collect_sorted(stratified_sample(served_df, inputs["status_codes"], 25, seed=8))
        != baseline
    )
