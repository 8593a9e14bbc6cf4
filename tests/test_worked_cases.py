"""Boundary tests for each job, with hand-computed expected results. All IDs and claims are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from refundery.analytics import jobs as analytics
from refundery.crawl import jobs as crawl
from refundery.quality import jobs as quality
from tests.compare import sort_rows, collect_sorted
from tests.tables import START, STATUS_CODES, make_crawl_run, response, write_tables

NOON = datetime(2025, 3, 1, 12)
FILER, HOLDER = "11222333000181", "04252011000110"


def march_date(day: int) -> date:
    return date(2025, 3, day)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_claim(
    record_id: int,
    claim_number: str,
    filing_date: str = "2025-01-01",
    cents: int | None = 100,
    **columns,
) -> dict:
    defaults = {
        "batch_date": march_date(1),
        "contribuinte_ni": FILER,
        "tipo_credito": "IPI",
        "situacao": "Recebido",
    }
    claim_fields = {
        "numero_perdcomp": claim_number,
        "data_transmissao": filing_date,
        "credito_valor_centavos": cents,
    }
    return {"record_id": record_id, **defaults, **claim_fields, **columns}


def served(claim_number: str, load_date: date, status: str | None, **columns) -> dict:
    return {
        "numero_perdcomp": claim_number,
        "data_processamento": load_date,
        "situacao": status,
        **columns,
    }


def test_coverage_gaps(spark, tmp_path):
    runs = [
        make_crawl_run(run_id, march_date(day))
        for run_id, day in enumerate([3, 6, 10, 15], start=1)
    ]
    runs += [
        make_crawl_run(
            5,
            march_date(12),
            run_type="full",
            data_inicial=march_date(12),
            data_final=None,
        ),
        make_crawl_run(
            6,
            march_date(20),
            run_type="full",
            data_inicial=march_date(15),
            data_final=march_date(13),
        ),
    ]
    calls = [
        ("a", 1, []),
        ("a", 2, []),
        ("a", 3, []),
        ("a", 4, "<html>"),
        ("a", 5, []),
        ("a", 6, []),
    ]
    calls += [("b", 3, None), ("c", 5, []), ("d", 4, []), ("e", 99, None)]
    responses = [
        response(n, body, tax_id=tax_id, run_id=run_id)
        for n, (tax_id, run_id, body) in enumerate(calls)
    ]
    gaps_df = crawl.coverage_gaps(
        spark, write_tables(tmp_path, crawl_runs=runs, responses=responses)
    )
    assert collect_sorted(gaps_df) == sort_rows(
        [
            ("a", march_date(7), march_date(7), 1),
            ("a", march_date(11), march_date(11), 1),
            ("a", march_date(13), march_date(15), 3),
            ("b", march_date(8), march_date(15), 8),
        ]
    )


def test_outage_episodes(spark, tmp_path):
    statuses_by_minute = {
        0: [500, 503, None, 200, 412, 499],
        10: [200] * 4,
        69.99: [500] * 5,
        130: [None] * 5,
        140: [500, 500, 200, 200, 200],
        150: [500] * 5,
    }
    calls = [
        (minute, status)
        for minute, statuses in statuses_by_minute.items()
        for status in statuses
    ]
    responses = [
        response(n, status=status, fetched_at=minutes_after_noon(minute))
        for n, (minute, status) in enumerate(calls)
    ]
    assert collect_sorted(
        crawl.outage_episodes(
            spark, write_tables(tmp_path, responses=responses + responses[6:8])
        )
    ) == [
        (NOON, minutes_after_noon(70), 2, 11, 8),
        (minutes_after_noon(130), minutes_after_noon(140), 1, 5, 5),
        (minutes_after_noon(150), minutes_after_noon(160), 1, 5, 5),
    ]


def test_peak_call_concurrency(spark, tmp_path):
    end_times_and_durations = [
        (10, 15_000),
        (10.25, 15_000),
        (60, 15_000),
        (60.125, 15_000),
        (180, 15_000),
    ]
    end_times_and_durations += [(300, 0), (300, None), (300, -5)]
    responses = [
        response(n, fetched_at=minutes_after_noon(end), elapsed_ms=ms)
        for n, (end, ms) in enumerate(end_times_and_durations)
    ]
    assert collect_sorted(
        crawl.peak_call_concurrency(
            spark, write_tables(tmp_path, responses=responses + responses[:1])
        )
    ) == [
        (NOON, 2, minutes_after_noon(59.875)),
        (minutes_after_noon(60), 1, minutes_after_noon(60)),
        (minutes_after_noon(120), 1, minutes_after_noon(179.75)),
    ]


def test_request_outcomes(spark, tmp_path):
    def make_response(response_id: int, tax_id: int, body: object, **columns) -> dict:
        return response(response_id, body, tax_id=f"{tax_id:014d}", **columns)

    responses = [
        make_response(1, 1, [1], fetched_at=START + timedelta(1)),
        make_response(2, 1, [], status=500),
    ]
    responses += [make_response(3, 2, [1]), make_response(4, 2, " 0.0 ")]
    responses += [
        make_response(5, 3, [1], status=412),
        make_response(6, 4, [1], status=400),
    ]
    responses += [
        make_response(7, 5, "[1", status=399),
        make_response(8, 6, [1], status=None),
        make_response(9, 99, [1]),
    ]
    id_files = [{"file_name": "a.txt", "content": "1\n01\n2\n3\n \n4\n5\n6\n7"}]
    runs = [
        make_crawl_run(1, march_date(1)),
        make_crawl_run(2, march_date(1), file_name="gone.txt"),
    ]
    outcomes_df = crawl.request_outcomes(
        spark,
        write_tables(tmp_path, id_files=id_files, crawl_runs=runs, responses=responses),
    )
    assert collect_sorted(outcomes_df) == [
        (1, "00000000000001", "with_data", "with_data"),
        (1, "00000000000002", "empty", "without_data"),
        (1, "00000000000003", "precondition_failed", "without_data"),
        (1, "00000000000004", "http_error", "without_data"),
        (1, "00000000000005", "not_json", "without_data"),
        (1, "00000000000006", "transport_error", "without_data"),
        (1, "00000000000007", "transport_error", "without_data"),
    ]


def test_duplicate_filings(spark, tmp_path):
    claims = [
        make_claim(1, "1"),
        make_claim(2, "1."),
        make_claim(3, "2"),
        make_claim(4, "3", "2025-01-31"),
        make_claim(5, "4", "2025-03-03"),
    ]
    claims += [
        make_claim(6, "5", cents=101),
        make_claim(7, "6", numero_retificado="1"),
        make_claim(8, "7", tipo_credito="PIS"),
    ]
    claims += [
        make_claim(9, "8", cents=0),
        make_claim(10, "9", cents=0),
        make_claim(11, "10"),
        make_claim(12, "10", "31/01/2025"),
    ]
    assert collect_sorted(
        quality.duplicate_filings(spark, write_tables(tmp_path, bronze_claims=claims))
    ) == [
        ("2", "1", 11222333000181, 100, 0),
        ("3", "2", 11222333000181, 100, 30),
    ]


def test_month_end_backlog(spark, tmp_path):
    rows = [
        served("1", date(2024, 1, 31), "Recebido"),
        served("1", date(2024, 2, 1), "Em análise"),
    ]
    rows += [
        served("1", date(2024, 4, 1), "Deferido"),
        served("1", date(2024, 4, 1), None),
    ]
    rows += [
        served("2", date(2024, 2, 10), "Indeferido"),
        served("2", date(2024, 2, 29), "DEFERIDO"),
    ] * 2
    backlog_df = analytics.month_end_backlog(
        spark, write_tables(tmp_path, served_claims=rows, status_codes=STATUS_CODES)
    )
    assert collect_sorted(backlog_df) == [
        (date(2024, 1, 31), "open", 1, 1),
        (date(2024, 2, 29), "open", 1, 0),
        (date(2024, 2, 29), "unknown", 1, 1),
        (date(2024, 3, 31), "open", 1, 0),
        (date(2024, 3, 31), "unknown", 1, 0),
        (date(2024, 4, 30), "granted", 1, 1),
        (date(2024, 4, 30), "unknown", 1, 0),
    ]


def test_decision_time_curve(spark, tmp_path):
    start_date = date(2024, 1, 1)

    def make_snapshot(
        claim_number: str, day_offset: int, status: str, filing_date: date = start_date
    ) -> dict:
        return served(
            claim_number,
            start_date + timedelta(day_offset),
            status,
            data_transmissao=filing_date,
            tipo_credito="IPI",
        )

    rows = [
        make_snapshot("1", 0, "Recebido"),
        make_snapshot("1", 30, "Deferido"),
        make_snapshot("1", 99, "Indeferido"),
    ]
    rows += [
        make_snapshot("2", 30, "Cancelado"),
        make_snapshot("3", 61, "Indeferido"),
        make_snapshot("4", 200, "Recebido"),
    ]
    rows += [
        make_snapshot("5", 10, "Deferido", date(2023, 12, 31)),
        make_snapshot("6", 10, "Deferido", date(2024, 2, 1)),
    ]
    curve_df = analytics.decision_time_curve(
        spark, write_tables(tmp_path, served_claims=rows, status_codes=STATUS_CODES)
    )
    assert sorted(collect_sorted(curve_df)) == [
        ("IPI", 30, 4, 1, pytest.approx(0.75)),
        ("IPI", 60, 4, 1, pytest.approx(0.75)),
        ("IPI", 90, 4, 2, pytest.approx(0.375)),
        ("IPI", 180, 4, 2, pytest.approx(0.375)),
        ("IPI", 365, 4, 2, pytest.approx(0.375)),
    ]


def test_only_active_documents_use_or_overdraw_credit(spark, tmp_path):
    claims = [
        make_claim(1, "1", cents=900),
        make_claim(2, "2", "2025-01-02", 300, numero_retificado="1"),
        make_claim(3, "3", cents=50),
        make_claim(
            4,
            "4",
            "2025-01-02",
            50,
            numero_retificado="3",
            tipo_documento="Pedido de Cancelamento",
        ),
        make_claim(5, "5", cents=None),
        make_claim(6, "6", cents=20, situacao="Cancelado"),
        make_claim(7, "7", cents=1000, situacao="Indeferido"),
    ]
    third_party_credit = {
        "credito_detentor_ni": HOLDER,
        "debitos": [{"centavos": 600}, {"centavos": None}, {"centavos": 400}],
    }
    data_dir = write_tables(
        tmp_path,
        bronze_claims=[row | third_party_credit for row in claims],
        status_codes=STATUS_CODES,
    )
    assert collect_sorted(analytics.credit_flows(spark, data_dir)) == [
        ("04252011", "11222333", 2, 1, 1300)
    ]
    assert collect_sorted(analytics.overdrawn_credits(spark, data_dir)) == [
        ("2", FILER, "open", 300, 1000, 700)
    ]
