"""Jobs that plan, execute and report on the crawler's calls.

Jobs that use id lists read the `id_files` table, unless given text files in `id_paths` or
individual ids in `ids`. A call fails if it gets no response, an error status, or invalid JSON.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.crawl import coverage, crawler, runs, service_load, worklists
from refundery.functions.dates import batch_window, history_window
from refundery.functions.ids import PLACEHOLDER_ID, id_verdict
from refundery.functions.outcomes import has_failed
from refundery.operators.similarity import find_similar_pairs
from refundery.plans import loads
from refundery.plans.layers import get_serving_table
from refundery.plans.publish import require_mode
from refundery.sources.id_lists import find_id_files, parse_id_lines, listed_ids
from refundery.sources.landing import read_response_lines
from refundery.sources.service import RecordedService, ServiceConfig
from refundery.sources.tables import Inputs
from refundery.storage.formats import TEXT_LINES
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize
from refundery.storage.table import Table


def id_list_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    id_paths: Sequence[str] = (),
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return the raw lines of the id files, each tagged with its provider.

    Lines are trimmed and blank lines are dropped. No other cleaning is applied.
    """
    return parse_id_lines(find_id_files(Inputs(spark, data_dir), id_paths, ids))


def tax_id_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    id_paths: Sequence[str] = (),
) -> DataFrame:
    """Validate every listed id before crawling, to avoid wasted calls.

    Returns a `verdict` per file and id: 'too_long', 'placeholder', 'bad_check_digits' or 'valid'.
    Invalid ids are written to `quarantine/listed_ids`, to be sent back to their providers.
    """
    file_ids = listed_ids(find_id_files(Inputs(spark, data_dir), id_paths))
    validated = materialize(file_ids.withColumn("verdict", id_verdict(F.col("tax_id"))))
    Lake(spark, root).table("quarantine/listed_ids").overwrite(
        validated.filter(F.col("verdict") != "valid")
    )
    return validated


def id_file_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    id_paths: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Find pairs of providers whose id lists overlap enough to share a crawl.

    Returns every pair of files whose id sets have a Jaccard similarity of at least `threshold`.
    """
    file_ids = listed_ids(find_id_files(Inputs(spark, data_dir), id_paths)).filter(
        F.col("tax_id") != PLACEHOLDER_ID
    )
    pairs = find_similar_pairs(
        file_ids.select("file_name", "tax_id").toDF("id", "token"), threshold
    )
    return pairs.toDF("file_a", "file_b", "shared_ids", "union_ids", "similarity")


def request_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    id_paths: Sequence[str] = (),
    ids: Sequence[str] = (),
    batch_date: date | None = None,
    full_history: bool = False,
) -> DataFrame:
    """Write the requests for a batch, by default the next one due, to `worklists/requests`.

    Returns the normalised ids, deduplicated across lines and files, with the date range to
    request: the batch's two-day lookback or, with `full_history`, everything since 2010.
    """
    inputs = Inputs(spark, data_dir)
    batch_date_col = F.lit(
        batch_date or worklists.get_next_batch_date(inputs["crawl_runs"])
    ).cast("date")
    window = (
        history_window(batch_date_col) if full_history else batch_window(batch_date_col)
    )
    requests = worklists.build_requests(find_id_files(inputs, id_paths, ids), *window)
    return Lake(spark, root).save("worklists/requests", requests)


def service_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    service: ServiceConfig | None = None,
    root: str | None = None,
    id_paths: Sequence[str] = (),
    ids: Sequence[str] = (),
    worklist: str | None = None,
    batch_date: date | None = None,
    since: date | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Call the service once per listed id and date window, and write each response or failure under `root`.

    Requests cover a two-day lookback from `batch_date` (by default the next batch due), or the range
    from `since` to `batch_date`. A stored `worklist`, 'retries' or 'catch_up', supplies its own ids
    and windows instead. Without a `service`, responses are replayed from `recorded_replies`. Pass the first
    `run_id` of an interrupted crawl to resume it. Returns one response per id file and request.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, root)
    service = service or RecordedService(inputs["recorded_replies"])
    spec = crawler.CrawlSpec(id_paths, ids, worklist, batch_date, since)
    return crawler.crawl(
        lake,
        crawler.initialize_crawl(inputs, lake, spec, service.app_version, run_id),
        service,
    )


def crawl_and_load(
    spark: SparkSession,
    data_dir: str,
    *,
    service: ServiceConfig | None = None,
    root: str | None = None,
    id_paths: Sequence[str] = (),
    ids: Sequence[str] = (),
    worklist: str | None = None,
    batch_date: date | None = None,
    since: date | None = None,
    run_id: int | None = None,
    target: Table | None = None,
    mode: str = "append",
    all_fields: bool = False,
) -> DataFrame:
    """Run the pipeline end to end: `service_fetch`, then bronze, silver, gold and publishing.

    `mode` is 'append' for a scheduled batch and usually 'replace' for a full-history crawl.
    Rerunning with the same `run_id` resumes where it stopped. Returns the serving table.
    """
    require_mode(mode)
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, root)
    service = service or RecordedService(inputs["recorded_replies"])
    spec = crawler.CrawlSpec(id_paths, ids, worklist, batch_date, since)
    plan = crawler.initialize_crawl(inputs, lake, spec, service.app_version, run_id)
    responses = crawler.crawl(lake, plan, service)
    if mode == "replace" and responses.filter(~has_failed()).isEmpty():
        raise RuntimeError(
            "no call of the crawl succeeded, so the serving table was not replaced"
        )
    load = replace(loads.plan_crawl_load(plan, mode), all_fields=all_fields)
    return loads.run_load(
        load, responses, lake, target or get_serving_table(inputs, lake)
    )["serving"]


def landing_scan(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Read responses from `data_dir`, a directory of JSON Lines files written by an external crawler.

    Malformed lines produce no rows, not even partial ones. They are written unchanged to `quarantine/torn_lines`.
    """
    lines = read_response_lines(spark, data_dir)
    Lake(spark, root).table("quarantine/torn_lines", TEXT_LINES).overwrite(lines.torn)
    return lines.responses


def request_outcomes(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the outcome of every listed id in every run to `reports/request_outcomes`.

    The run's latest call for the id determines `detail`: 'transport_error' (also used for ids never
    requested), 'precondition_failed', 'http_error', 'not_json', 'empty' or 'with_data'.
    """
    inputs = Inputs(spark, data_dir)
    outcomes = runs.get_outcomes_by_id(
        inputs["id_files"], inputs["crawl_runs"], inputs["responses"]
    )
    return Lake(spark, root).save("reports/request_outcomes", outcomes)


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise `request_outcomes` by batch.

    Returns the request count, distinct id count and share of requests per run type, batch and `detail`.
    """
    inputs = Inputs(spark, data_dir)
    outcomes = runs.get_outcomes_by_id(
        inputs["id_files"], inputs["crawl_runs"], inputs["responses"]
    )
    return runs.summarize_outcomes_by_batch(outcomes, inputs["crawl_runs"])


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every logged run, to detect high failure rates and incomplete runs.

    Returns each run's call count, failure count, duration, and number of listed ids never requested.
    """
    inputs = Inputs(spark, data_dir)
    return runs.summarize_run_health(
        inputs["id_files"], inputs["crawl_runs"], inputs["responses"]
    )


def redundant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost per batch of requesting an id and window that had already been fetched successfully.

    Returns the `redundant` call count and `wasted_ms`, including pauses, per run type and batch.
    """
    inputs = Inputs(spark, data_dir)
    return runs.summarize_redundant_calls(inputs["crawl_runs"], inputs["responses"])


def app_version_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which app versions the service rejects with HTTP 412, to detect outdated versions.

    Returns counts of rejected calls, and of runs with most calls rejected, per day and version.
    """
    inputs = Inputs(spark, data_dir)
    return runs.count_rejections_by_version(inputs["crawl_runs"], inputs["responses"])


def retry_worklist(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the requests to retry to `worklists/retries`.

    Returns each id and window for which every call so far has failed, with the latest call's status.
    """
    inputs = Inputs(spark, data_dir)
    failed_requests = worklists.find_failed_requests(
        inputs["crawl_runs"], inputs["responses"]
    )
    return Lake(spark, root).save("worklists/retries", failed_requests)


def missed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches that were due for a provider but never ran, with the window to backfill.

    A batch is due on every odd day of the month, starting from the provider's first batch.
    """
    return worklists.find_missed_batches(Inputs(spark, data_dir)["crawl_runs"])


def stale_open_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the taxpayers whose open claims need refreshing to `worklists/stale_claims`.

    The rolling window only covers a claim just after it is filed, so later decisions are missed.
    Returns each taxpayer's count of open claims not loaded for over 30 days, and a window covering them.
    """
    inputs = Inputs(spark, data_dir)
    stale_taxpayers = worklists.find_stale_taxpayers(
        inputs["served_claims"], inputs["status_codes"], as_of
    )
    return Lake(spark, root).save("worklists/stale_claims", stale_taxpayers)


def catch_up_worklist(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the minimal set of requests to backfill all `coverage_gaps` and refresh all `stale_open_claims`.

    Calls are slow but widening the window is cheap, so each taxpayer gets one request. Returns
    `worklists/catch_up`: these requests, with the number of gaps and claims each one covers.
    """
    inputs = Inputs(spark, data_dir)
    gaps = coverage.find_coverage_gaps(inputs["crawl_runs"], inputs["responses"])
    stale_taxpayers = worklists.find_stale_taxpayers(
        inputs["served_claims"], inputs["status_codes"]
    )
    return Lake(spark, root).save(
        "worklists/catch_up", worklists.build_catch_up_requests(gaps, stale_taxpayers)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the filing dates for which a taxpayer's claims may be missing.

    Returns each maximal date range, between the taxpayer's first scheduled window and the latest
    batch, that is not covered by a successful call.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_coverage_gaps(inputs["crawl_runs"], inputs["responses"])


def claims_missed_by_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that only full crawls returned, a sign that the rolling window is too short.

    Returns each such claim and taxpayer with the successful scheduled calls that covered its
    filing date but did not return it.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_claims_only_in_full_crawls(
        inputs["crawl_runs"], inputs["responses"]
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service outages, to distinguish service failures from crawler failures.

    Returns one row per sequence of ten-minute slots in which at least half of all calls got a server
    error or no response.
    """
    return service_load.detect_outages(Inputs(spark, data_dir)["responses"])


def peak_call_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrency across all crawlers, to avoid overloading the service.

    Returns the maximum number of in-flight calls per clock hour, and when it was first reached.
    """
    return service_load.compute_hourly_peak_concurrency(
        Inputs(spark, data_dir)["responses"]
    )


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate service latency, to tune timeouts and pauses.

    Returns exact call and timeout counts per day and status class, plus p50, p95 and p99
    latency in milliseconds, each within 0.05% of its true rank.
    """
    return service_load.compute_daily_latency(Inputs(spark, data_dir)["responses"])
