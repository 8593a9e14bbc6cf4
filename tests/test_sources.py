"""Test ID lists, landing files and the service client. The IDs, responses and malformed lines are synthetic."""

import io
import json
from datetime import date
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError

import pytest

from refundery.analytics.jobs import amendment_chains, monthly_filings_rollup
from refundery.crawl import jobs
from refundery.sources import service
from refundery.sources.id_lists import listed_ids
from refundery.sources.landing import serialize_response
from refundery.sources.service import ServiceConfig
from refundery.sources.tables import Inputs
from refundery.sql import with_shared_definitions
from tests.compare import connect_duckdb, sort_rows, collect_sorted
from tests.tables import make_crawl_run, response, write_tables


def test_id_list_scan_of_text_files_matches_table_scan(spark, odd_dir, tmp_path):
    for file in Inputs(spark, odd_dir)["id_files"].collect():
        (tmp_path / file.file_name).write_bytes(file.content.encode())
    from_files = jobs.id_list_scan(spark, odd_dir, id_paths=[str(tmp_path)])
    assert collect_sorted(from_files) == collect_sorted(
        jobs.id_list_scan(spark, odd_dir)
    )


def test_file_and_inline_ids_are_trimmed_and_tagged_with_source(
    spark, empty_dir, tmp_path
):
    name = "São 1+1 %.txt"
    (tmp_path / name).write_bytes(
        "\N{BOM}12 \r\n\r\n4\r5\n\t\n\N{NO-BREAK SPACE}\n".encode()
    )
    lines = jobs.id_list_scan(
        spark, empty_dir, id_paths=[str(tmp_path)], ids=[" 7", "", "7"]
    )
    expected = [
        (name, name.upper(), "\N{BOM}12"),
        (name, name.upper(), "4\r5"),
        *[("caller", "CALLER", "7")] * 2,
    ]
    assert collect_sorted(lines) == sort_rows(expected)


def test_byte_order_mark_is_preserved_regardless_of_file_size(
    spark, empty_dir, tmp_path
):
    padding = (" " * 2**20 + "\n") * 17
    contents = {
        "long.txt": f"\N{BOM}12\n{padding}34\n",
        "long_unmarked.txt": f"12\n{padding}34",
        "short.txt": "\N{BOM}12\n34",
        "mark_and_break.txt": "\N{BOM}\n\N{BOM}5\n",
        "only_mark.txt": "\N{BOM}",
        "three.txt": "123",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    lines = jobs.id_list_scan(spark, empty_dir, id_paths=[str(tmp_path)]).drop(
        "provider"
    )
    expected = [
        (name, line) for name, content in contents.items() for line in content.split()
    ]
    assert collect_sorted(lines) == sort_rows(expected)


def test_invalid_ids_are_quarantined_with_rejection_reason(spark, odd_dir, lake):
    results = collect_sorted(jobs.tax_id_validation(spark, odd_dir, root=lake.root))
    assert collect_sorted(lake.table("quarantine/listed_ids").read()) == [
        row for row in results if row[-1] != "valid"
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, odd_dir, lake, tmp_path):
    responses = Inputs(spark, odd_dir)["responses"]
    valid = [line for (line,) in responses.select(serialize_response()).collect()]
    malformed = [
        valid[0][:-1],
        valid[1] + valid[2],
        valid[3][:20] + valid[4],
        '{"status":"x"}',
        "{}",
        "[]",
        "null",
        "",
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "part.json").write_text(
        "".join(f"{line}\n" for line in malformed + valid), encoding="utf-8"
    )
    assert collect_sorted(
        jobs.landing_scan(spark, str(landing_dir), root=lake.root)
    ) == collect_sorted(responses)
    (folder,) = lake.table("quarantine/torn_lines").folders()
    quarantined = [
        line
        for file in Path(folder).glob("*.txt")
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]
    assert sorted(quarantined) == sorted(malformed)


def make_echo_service(**overrides) -> ServiceConfig:
    """Build a fake service that echoes requests. IDs ending in 2 return HTTP 412, and IDs ending in 7 time out."""

    def transport(url, headers, timeout):
        last_digit = url.partition("?")[0][-1]
        if last_digit == "7":
            raise TimeoutError
        return 412 if last_digit == "2" else 200, json.dumps(
            {"numeroPerdcomp": url, **headers, "timeout": timeout}
        )

    return ServiceConfig(
        "https://claims.invalid/ni/",
        "9.9",
        transport=transport,
        **{"pause_seconds": (0, 0), **overrides},
    )


def test_fetch_requests_each_id_once_and_persists_all_outcomes(spark, odd_dir, lake):
    options = {
        "service": make_echo_service(callers=3),
        "run_id": 5,
        "root": lake.root,
        "batch_date": date(2025, 3, 1),
    }
    fetched = jobs.service_fetch(spark, odd_dir, **options).collect()
    expected_ids = collect_sorted(
        listed_ids(Inputs(spark, odd_dir)["id_files"]).drop("listings")
    )
    files_by_run = dict(
        collect_sorted(
            Inputs(spark, lake.root)["crawl_runs"].select("run_id", "file_name")
        )
    )
    responses_by_tax_id = {row.tax_id: row for row in fetched}
    assert (
        min(files_by_run) == 5
        and sort_rows((files_by_run[row.run_id], row.tax_id) for row in fetched)
        == expected_ids
    )
    assert len({row.response_id for row in fetched}) == len(fetched)
    assert len({(row.tax_id, row.fetched_at) for row in fetched}) == len(
        responses_by_tax_id
    )
    assert json.loads(responses_by_tax_id["00000000000191"].body) == {
        "numeroPerdcomp": "https://claims.invalid/ni/00000000000191?dataInicial=2025-02-27&dataFinal=2025-03-01",
        "versao_app": '"9.9"',
        "timeout": 20,
    }
    assert responses_by_tax_id["11222333000262"].status == 412
    assert (
        responses_by_tax_id["77777777777777"].status,
        responses_by_tax_id["77777777777777"].body,
    ) == (None, None)
    assert sorted(jobs.service_fetch(spark, odd_dir, **options).collect()) == sorted(
        fetched
    )


def test_worker_throttles_requests(spark, empty_dir):
    throttled_service = make_echo_service(pause_seconds=(0.1, 0.2))
    fetched = jobs.service_fetch(
        spark,
        empty_dir,
        service=throttled_service,
        ids=["1", "2", "3", "7"],
        batch_date=date(2025, 3, 1),
    )
    fetch_times = sorted(row.fetched_at for row in fetched.collect())
    assert len(fetch_times) == 4
    assert all(
        (later - earlier).total_seconds() >= 0.1
        for earlier, later in zip(fetch_times, fetch_times[1:])
    )


def test_interrupted_crawl_resumes_without_refetching_completed_batches(
    spark, tmp_path, lake, monkeypatch
):
    ids = [str(number) for number in range(30)]
    options = {
        "service": make_echo_service(callers=2, calls_per_shift=5),
        "ids": ids,
        "root": lake.root,
        "run_id": 1,
    }
    batch_handlers = iter([ServiceConfig.answer])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            ServiceConfig, "answer", lambda *args: next(batch_handlers)(*args)
        )
        jobs.service_fetch(spark, str(tmp_path), batch_date=date(2025, 3, 1), **options)
    first_batch = set(collect_sorted(Inputs(spark, lake.root)["responses"]))

    fetched = jobs.service_fetch(
        spark, str(tmp_path), batch_date=date(2030, 1, 1), **options
    )
    assert first_batch and first_batch < set(collect_sorted(fetched))
    assert sorted(int(row.tax_id) for row in fetched.collect()) == list(range(30))
    assert fetched.select("response_id").distinct().count() == 30
    assert all("dataFinal=2025-03-01" in row.body for row in fetched.dropna().collect())


def test_retries_use_original_date_windows_and_clear_worklist(spark, tmp_path):
    runs = [make_crawl_run(1, date(2025, 3, 1)), make_crawl_run(2, date(2025, 3, 9))]
    root = write_tables(
        tmp_path,
        crawl_runs=runs,
        responses=[response(1, status=503), response(2, "<", run_id=2)],
    )
    assert jobs.retry_worklist(spark, root, root=root).count() == 2
    fetched = jobs.service_fetch(
        spark, root, root=root, service=make_echo_service(), worklist="retries"
    )
    query_strings = sorted(
        json.loads(row.body)["numeroPerdcomp"].partition("?")[2]
        for row in fetched.collect()
    )
    assert query_strings == [
        "dataInicial=2025-02-27&dataFinal=2025-03-01",
        "dataInicial=2025-03-07&dataFinal=2025-03-09",
    ]
    assert (
        collect_sorted(
            Inputs(spark, root)["crawl_runs"].filter("run_id > 2").select("run_type")
        )
        == [("repair",)] * 2
    )
    assert jobs.retry_worklist(spark, root, root=root).isEmpty()


def test_replay_returns_latest_recorded_response_for_exact_request(spark, tmp_path):
    def make_reply(reply_id: int, tax_id: int, last_day: int, body: str) -> dict:
        window = {
            "data_inicial": date(2025, 3, 1),
            "data_final": date(2025, 3, last_day),
        }
        return {
            "reply_id": reply_id,
            "tax_id": f"{tax_id:014d}",
            "status": 200,
            "body": body,
            **window,
        }

    replies = [
        make_reply(2, 1, 3, "latest"),
        make_reply(1, 1, 3, "older"),
        make_reply(3, 1, 2, "shorter"),
        make_reply(4, 2, 5, "longer"),
    ]
    data_dir = write_tables(tmp_path, recorded_replies=replies)
    fetched = jobs.service_fetch(
        spark, data_dir, ids=["1", "2"], batch_date=date(2025, 3, 3)
    )
    assert collect_sorted(fetched.select("tax_id", "status", "body")) == [
        (f"{1:014d}", 200, "latest"),
        (f"{2:014d}", None, None),
    ]


def test_replayed_pipeline_loads_exactly_the_recorded_claims_for_listed_ids(
    spark, sample_dir
):
    replies_sql = """SELECT status, body FROM recorded_replies
        WHERE tax_id IN (SELECT tax_id FROM listed) AND data_inicial = '2025-04-01' AND data_final = '2025-04-03'
        QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY reply_id DESC) = 1"""
    claim_numbers_sql = f"""SELECT regexp_replace(unnest(
            json_extract_string(if(json_type(body) = 'OBJECT', '[' || body || ']', body), '$[*].numeroPerdcomp')
        ), '[^0-9]', '', 'g') FROM ({replies_sql}) WHERE status < 400 AND json_valid(body)"""
    fetched = [
        row
        for row in connect_duckdb(sample_dir)
        .sql(with_shared_definitions(claim_numbers_sql))
        .fetchall()
        if row[0]
    ]
    existing = (
        connect_duckdb(sample_dir)
        .sql("SELECT numero_perdcomp FROM served_claims")
        .fetchall()
    )
    served = jobs.crawl_and_load(spark, sample_dir)
    assert fetched and collect_sorted(served.select("numero_perdcomp")) == sort_rows(
        existing + fetched
    )


def test_catch_up_crawl_backfills_coverage_gaps(spark, tmp_path):
    runs = [make_crawl_run(1, date(2025, 3, 1)), make_crawl_run(2, date(2025, 3, 9))]
    responses = [
        response(1, status=503),
        response(2, run_id=2),
        response(3, run_id=2, tax_id="00000000000005"),
    ]
    root = write_tables(tmp_path, crawl_runs=runs, responses=responses)
    worklist = collect_sorted(jobs.catch_up_worklist(spark, root, root=root))
    assert worklist == [
        ("00000000000191", date(2025, 2, 27), date(2025, 3, 6), 1, 8, 0)
    ]
    fetched = jobs.service_fetch(
        spark, root, root=root, service=make_echo_service(), worklist="catch_up"
    )
    assert collect_sorted(fetched.select("run_id", "tax_id")) == [(3, "00000000000191")]
    assert jobs.catch_up_worklist(spark, root, root=root).isEmpty()


def test_crawl_without_successful_responses_does_not_overwrite_serving_table(
    spark, odd_dir, lake
):
    with pytest.raises(RuntimeError, match="not replaced"):
        jobs.crawl_and_load(
            spark,
            odd_dir,
            root=lake.root,
            service=make_echo_service(),
            ids=["2", "7"],
            mode="replace",
        )
    assert not lake.serving().exists()


def test_first_crawl_requires_batch_date(spark, empty_dir):
    with pytest.raises(ValueError, match="batch_date"):
        jobs.service_fetch(
            spark, empty_dir, service=make_echo_service(), run_id=1, ids=["191"]
        )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        headers = Message()
        headers["Content-Type"] = "text/plain; charset=latin-1"
        raise HTTPError(
            request.full_url,
            412,
            "refused",
            headers,
            io.BytesIO("versão".encode("latin-1")),
        )

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get("https://claims.invalid/1", {}, 1) == (412, "versão")
