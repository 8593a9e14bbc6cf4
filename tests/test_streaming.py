"""Test streaming jobs against plain Python references, with out-of-order rows, duplicates and restarts."""

import json
import os
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest

from refundery.plans.bronze import parse_bronze_records
from refundery.plans.claims import get_latest_gold
from refundery.sources.tables import Inputs
from refundery.storage.files import Location
from refundery.storage.table import LoadId
from refundery.streaming import jobs, micro_batches
from tests.compare import sort_rows, collect_sorted
from tests.tables import START, make_edge_case_tables, response, write_tables

TABLES = make_edge_case_tables(seed=5)
CALLS = sorted(
    {row["response_id"]: row for row in TABLES["responses"]}.values(),
    key=lambda row: row["fetched_at"],
)
FAILED = object()


def parse_response(call: dict) -> object:
    try:
        return FAILED if is_error(call) else json.loads(call["body"])
    except (TypeError, ValueError):
        return FAILED


def is_error(call: dict) -> bool:
    return call["status"] is None or call["status"] >= 400


def is_refused(call: dict) -> bool:
    return call["status"] == 412


def is_late(call: dict) -> bool:
    return call["landed_at"] - call["fetched_at"] > timedelta(hours=1)


def digits(text: str | None) -> str:
    return re.sub("[^0-9]", "", text or "")


def sightings():
    for call in CALLS:
        payload = parse_response(call)
        for record in payload if isinstance(payload, list) else [payload]:
            if isinstance(record, dict) and digits(record.get("numeroPerdcomp")):
                yield digits(record["numeroPerdcomp"]), record, call


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run_disturbed(spark, lake, landing, monkeypatch):
    """Run a job over three shuffled input batches, injecting a failure after each commit in the second.

    After every batch, the stored table must match the job's result.
    """
    create_file = Location.create_file

    def commit_then_fail(folder, name, text):
        create_file(folder, name, text)
        # Known claim numbers are rewritten on every start, so failing here would cause endless restarts.
        if "/known/" not in folder.path:
            raise OSError("the job died")

    def run(job, table_name: str) -> list[tuple]:
        shuffled = {
            name: random.Random(6).sample(rows, len(rows))
            for name, rows in TABLES.items()
        }
        failure_count = 0
        for batch_index in range(3):
            write_tables(
                landing,
                **{name: rows[batch_index::3] for name, rows in shuffled.items()},
            )
            monkeypatch.setattr(
                Location,
                "create_file",
                commit_then_fail if batch_index == 1 else create_file,
            )
            while True:
                try:
                    result_df = job(spark, str(landing), root=lake.root)
                    break
                except Exception as error:
                    failure_count += 1
                    assert "the job died" in str(error) and failure_count < 5
            assert collect_sorted(
                lake.table(table_name).read().drop("record_id")
            ) == collect_sorted(result_df)
        assert failure_count
        return collect_sorted(result_df)

    return run


def test_bronze_ingests_each_response_exactly_once(spark, run_disturbed, landing, lake):
    actual = run_disturbed(jobs.stream_bronze_ingest, "bronze/streamed")
    expected_df = parse_bronze_records(
        Inputs(spark, str(landing))["responses"], keep=["fetched_at"]
    )
    assert actual == collect_sorted(
        expected_df.select(*lake.table("bronze/streamed").read().columns)
    )


def test_gold_upsert_keeps_latest_record_and_total_count(
    spark, run_disturbed, landing, lake
):
    actual = run_disturbed(jobs.stream_gold_upsert, "gold/streamed")
    bronze_df = Inputs(spark, str(landing))["bronze_claims"]
    counts = Counter(
        digits(record["numero_perdcomp"]) for record in TABLES["bronze_claims"]
    )
    assert actual == [
        (*row, counts[row[0]]) for row in collect_sorted(get_latest_gold(bronze_df))
    ]
    assert collect_sorted(lake.table("silver/streamed").read()) == collect_sorted(
        bronze_df
    )


def test_hourly_outcomes_count_each_call_once(run_disturbed, lake):
    counts_by_hour = defaultdict(Counter)
    for call in CALLS:
        payload = parse_response(call)
        outcome = (
            "late"
            if is_late(call)
            else "failed" if payload is FAILED else "data" if payload else "empty"
        )
        counts_by_hour[call["fetched_at"].replace(minute=0, second=0)][outcome] += 1
    expected = [
        (hour, *(counts[name] for name in ("data", "empty", "failed", "late")))
        for hour, counts in counts_by_hour.items()
    ]
    assert run_disturbed(
        jobs.stream_outcome_windows, "reports/hourly_outcomes"
    ) == sort_rows(expected)
    late_rows = sort_rows(tuple(call.values()) for call in CALLS if is_late(call))
    assert collect_sorted(lake.table("quarantine/late_responses").read()) == late_rows


def test_new_claims_trigger_one_alert_each(run_disturbed, lake, tmp_path):
    known_numbers = {
        digits(row["numero_perdcomp"])
        for row in TABLES["served_claims"] + TABLES["bronze_claims"]
    }
    first_seen_at = {}
    for claim_number, _, call in sightings():
        if claim_number not in known_numbers:
            first_seen_at.setdefault((claim_number, call["tax_id"]), call["fetched_at"])
    known_dir = write_tables(tmp_path / "known", **TABLES)
    actual = run_disturbed(
        partial(jobs.stream_new_claim_alerts, known_dir=known_dir), "alerts/new_claims"
    )
    assert actual == sort_rows(
        (*key, timestamp) for key, timestamp in first_seen_at.items()
    )
    assert collect_sorted(
        lake.table("alerts/new_claim_feed").read().select("numero_perdcomp", "tax_id")
    ) == sort_rows(first_seen_at)


def test_late_responses_correct_status_change_log(run_disturbed):
    history_by_claim = defaultdict(dict)
    for claim_number, record, call in sightings():
        if record.get("situacao") is not None:
            history_by_claim[claim_number][call["fetched_at"]] = max(
                record["situacao"],
                history_by_claim[claim_number].get(call["fetched_at"], ""),
            )
    expected = [
        (claim_number, changed_at, from_status, to_status)
        for claim_number, history in history_by_claim.items()
        for (_, from_status), (changed_at, to_status) in pairwise(history.items())
        if from_status != to_status
    ]
    assert expected and run_disturbed(
        jobs.stream_status_changes, "alerts/status_changes"
    ) == sort_rows(expected)


def test_runs_join_responses_regardless_of_arrival_order(run_disturbed):
    expected = []
    for run in TABLES["crawl_runs"]:
        run_calls = (call for call in CALLS if call["run_id"] == run["run_id"])
        on_time_calls = [
            call
            for call in run_calls
            if timedelta()
            <= call["landed_at"] - run["started_at"]
            <= timedelta(minutes=15)
        ]
        first_landed_at = min(
            (call["landed_at"] for call in on_time_calls), default=None
        )
        expected.append(
            (
                run["run_id"],
                run["file_name"],
                len(on_time_calls),
                sum(map(is_error, on_time_calls)),
                first_landed_at,
                not on_time_calls,
            )
        )
    assert run_disturbed(jobs.stream_run_progress, "reports/run_progress") == sort_rows(
        expected
    )


def test_failure_bursts_are_independent_of_arrival_order(run_disturbed):
    bursts_by_run = defaultdict(list)
    for call in filter(is_error, CALLS):
        run_bursts = bursts_by_run[call["run_id"]]
        if not run_bursts or call["fetched_at"] - run_bursts[-1][-1][
            "fetched_at"
        ] > timedelta(seconds=30):
            run_bursts.append([])
        run_bursts[-1].append(call)
    expected = [
        (
            run_id,
            burst[0]["fetched_at"],
            burst[-1]["fetched_at"],
            len(burst),
            sum(map(is_refused, burst)),
        )
        for run_id, run_bursts in bursts_by_run.items()
        for burst in run_bursts
        if len(burst) >= 3
    ]
    assert expected and run_disturbed(
        jobs.stream_failure_bursts, "alerts/failure_bursts"
    ) == sort_rows(expected)


def test_late_error_merges_two_bursts(spark, lake, landing):
    write_tables(
        landing,
        responses=[
            response(offset, seconds=offset, status=500)
            for offset in (0, 1, 2, 62, 63, 64)
        ],
    )
    assert jobs.stream_failure_bursts(spark, str(landing), root=lake.root).count() == 2
    write_tables(landing, responses=[response(32, seconds=32, status=412)])
    merged_df = jobs.stream_failure_bursts(spark, str(landing), root=lake.root)
    assert collect_sorted(merged_df) == [
        (1, START, START + timedelta(seconds=64), 7, 1)
    ]


def test_ingests_late_file_with_old_modification_time(spark, lake, landing):
    write_tables(landing, responses=[response(2, [{"numeroPerdcomp": "2"}])])
    jobs.stream_bronze_ingest(spark, str(landing), root=lake.root)
    ingested_files = set(landing.glob("responses.parquet/*"))
    write_tables(landing, responses=[response(1, [{"numeroPerdcomp": "1"}])])
    (late_file,) = set(landing.glob("responses.parquet/*")) - ingested_files
    os.utime(late_file, (86_400, 86_400))
    assert jobs.stream_bronze_ingest(spark, str(landing), root=lake.root).count() == 2


def test_streams_single_file_table(spark, sample_dir):
    expected_df = get_latest_gold(Inputs(spark, sample_dir)["bronze_claims"])
    assert collect_sorted(
        jobs.stream_gold_upsert(spark, sample_dir).drop("sightings")
    ) == collect_sorted(expected_df)


def test_empty_landing_folder_returns_empty_table(spark, landing):
    (landing / "responses.parquet").mkdir(parents=True)
    changes_df = jobs.stream_status_changes(spark, str(landing))
    assert changes_df.isEmpty() and changes_df.columns == [
        "numero_perdcomp",
        "changed_at",
        "from_status",
        "to_status",
    ]


def test_micro_batch_rewrites_only_affected_partitions(spark, lake, landing):
    write_tables(landing, bronze_claims=TABLES["bronze_claims"])
    jobs.stream_gold_upsert(spark, str(landing), root=lake.root)
    folders_before = set(lake.table("gold/streamed").folders())
    write_tables(
        landing,
        bronze_claims=[
            {"record_id": 10**6, "batch_date": START.date(), "numero_perdcomp": "1"}
        ],
    )
    with pytest.raises(Exception, match="started with 16 parts"):
        jobs.stream_gold_upsert(spark, str(landing), root=lake.root, parts=4)
    jobs.stream_gold_upsert(spark, str(landing), root=lake.root)
    folders_after = set(lake.table("gold/streamed").folders())
    assert len(folders_after - folders_before) == 1 and 8 < len(folders_after) <= 16


def test_append_batch_is_idempotent_and_limits_folder_count(spark, lake, monkeypatch):
    monkeypatch.setattr(micro_batches, "MAX_FOLDERS", 3)
    table = lake.table("events")
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 8, 8, 9):
        batch_df = micro_batches.append_batch(
            table, spark.range(batch_id, batch_id + 1), LoadId("stream", batch_id)
        )
        assert collect_sorted(batch_df) == [(batch_id,)] and len(table.folders()) <= 3
    assert collect_sorted(table.read()) == [(batch_id,) for batch_id in range(10)]
    assert len(table.unused_folders(keep_versions=1)) <= 6
