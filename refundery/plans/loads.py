"""End-to-end loads: select responses, build each layer, and publish the result."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import batch_window
from refundery.operators.groups import max_row_per_key
from refundery.operators.joins import skew_join
from refundery.plans.bronze import build_declared_bronze, may_contain_records
from refundery.plans.calls import (
    FULL,
    SCHEDULED,
    filter_runs_by_type,
    with_closed_windows,
)
from refundery.plans.gold import transform_to_gold
from refundery.plans.inferred import build_complete_bronze
from refundery.plans.publish import publish
from refundery.plans.reports import build_outcome_report, report_columns
from refundery.sources.id_lists import listed_ids
from refundery.storage.formats import JSON_LINES
from refundery.storage.lake import LAYERS, Lake
from refundery.storage.scratch import materialize
from refundery.storage.table import LoadId, Table
from refundery.storage.versioned import VersionedTable

STAGES = ("bronze", "silver", "gold", "serving")

REPORT_PAGE_SIZE = 100_000

# At roughly ten bytes per id, this caps the broadcast at a few dozen megabytes.
_MAX_BROADCAST_RUN_IDS = 2_000_000

_Result = TypeVar("_Result")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """The responses to load and the write mode for the serving table.

    `wanted` selects responses by `run_id`, and also by `tax_id` if it has that column. Its `batch_date`
    becomes the records' processing date. A load resumes from earlier loads with the same `name`; an
    unnamed load starts from scratch. With `all_fields`, bronze and silver also keep undeclared fields.
    """

    wanted: DataFrame
    mode: str
    name: str | None = None
    all_fields: bool = False
    report_page_size: int = REPORT_PAGE_SIZE


def plan_full_load(id_files: DataFrame, runs: DataFrame) -> LoadSpec:
    """Plan a full refresh from each id file's latest full crawl, limited to the ids listed in that file."""
    full_runs = filter_runs_by_type(runs, FULL).select(
        "file_name", "started_at", "run_id", "batch_date"
    )
    latest_runs = max_row_per_key(full_runs, ["file_name"], ["started_at", "run_id"])
    load_keys = skew_join(listed_ids(id_files), latest_runs, ["file_name"]).select(
        "run_id", "tax_id", "batch_date"
    )
    return LoadSpec(materialize(load_keys), "replace")


def plan_window_load(runs: DataFrame, batch_date: date | None) -> LoadSpec:
    """Plan an append load for the scheduled runs whose requested date range exactly matches the batch window."""
    first_day, last_day = batch_window(F.lit(batch_date).cast("date"))
    scheduled_runs = with_closed_windows(filter_runs_by_type(runs, SCHEDULED))
    matches_window = (F.col("data_inicial") == first_day) & (
        F.col("data_final") == last_day
    )
    return _plan_scheduled_load(scheduled_runs.filter(matches_window), batch_date)


def plan_batch_load(runs: DataFrame, batch_date: date | None) -> LoadSpec:
    """Plan an append load for a batch's scheduled runs, regardless of their requested date range."""
    return _plan_scheduled_load(
        filter_runs_by_type(runs, SCHEDULED).filter(
            F.col("batch_date") == F.lit(batch_date)
        ),
        batch_date,
    )


def plan_crawl_load(requests: DataFrame, mode: str) -> LoadSpec:
    """Plan a load of the responses to a crawl's `requests`, deduplicating requests shared by several id files."""
    start_timestamp = F.date_format(F.min("started_at"), "yyyyMMddHHmmssSSSSSS")
    first_run_id, started_at = requests.agg(F.min("run_id"), start_timestamp).first()
    load_keys = requests.groupBy(
        "tax_id", "data_inicial", "data_final", "batch_date"
    ).agg(F.min("run_id").alias("run_id"))
    # The start time disambiguates crawls with the same run id when several run logs feed one serving table.
    return LoadSpec(
        materialize(load_keys.select("run_id", "tax_id", "batch_date")),
        mode,
        f"crawl-{first_run_id}-{started_at}",
    )


def get_last_scheduled_batch_date(runs: DataFrame) -> date | None:
    """Return the latest `batch_date` of any scheduled run, or `None` if there are none."""
    return filter_runs_by_type(runs, SCHEDULED).agg(F.max("batch_date")).first()[0]


def run_load(
    load: LoadSpec,
    responses: DataFrame,
    lake: Lake,
    target: Table,
    until: str = "serving",
) -> dict[str, DataFrame]:
    """Export a load's outcome report and run its responses through the `STAGES` up to and including `until`.

    Each stage reads the previous stage's committed output. A failed stage is retried once before its
    error aborts the load. Each commit records the load's name and step with the data, so reruns are
    idempotent: completed stages are skipped and no row is published twice.

    If new responses have arrived by the time of a rerun, the load advances to a new step: the layers
    are rebuilt from all its responses, and rows from the unpublished ones are appended to the target.

    Returns the committed rows of each stage reached.
    """
    if until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}, got {until!r}")
    load_name = load.name or f"once-{uuid.uuid4().hex}"
    tracking_table = lake.table(f"loads/{load_name}")
    published_step = target.last_step(load_name)
    if (
        published_step is not None
        and tracking_table.version_of(LoadId(load_name, published_step)) is None
    ):
        raise ValueError(
            f"the target already holds {load_name}, but from another root than {lake.root}"
        )
    load_responses = _with_one_retry(
        "answers", lambda: materialize(select_load_responses(responses, load.wanted))
    )
    step = (
        _stage_new_responses(tracking_table, load_responses, load_name)
        if load.name
        else LoadId(load_name)
    )
    report = build_outcome_report(load_responses, load.report_page_size)
    _with_one_retry(
        "report", partial(lake.export, "reports", "load_outcomes", report, JSON_LINES)
    )

    df = load_responses.filter(may_contain_records())
    stage_outputs = {}
    for stage in LAYERS:
        layer = lake.layer(stage)
        if layer.version_of(step) is None:
            _with_one_retry(
                stage, partial(_build_layer, stage, df, layer, step, load.all_fields)
            )
        else:
            _log.info("stage %s of %s was finished earlier", stage, load_name)
        df = stage_outputs[stage] = layer.read(layer.version_of(step))
        if stage == until:
            return stage_outputs

    if published_step != step.step:
        if published_step is not None and load.mode == "append":
            unpublished = tracking_table.read().filter(F.col("step") > published_step)
            records = stage_outputs["silver"].join(
                unpublished, "response_id", "left_semi"
            )
            df = materialize(transform_to_gold(records, F.col("batch_date")))
        _with_one_retry("serving", partial(publish, df, target, load.mode, step))
    return {**stage_outputs, "serving": target.read()}


def select_load_responses(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return deduplicated responses matching `wanted`, with `batch_date`, `has_data` and any body that may have records.

    Bodies are shuffled only once: the selection is computed on ids alone, and joining it back reuses
    the partitioning from deduplication.
    """
    key_count, min_run_id, max_run_id = wanted.agg(
        F.count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    run_responses = responses.filter(
        F.col("run_id").between(F.lit(min_run_id), F.lit(max_run_id))
    )
    if (
        key_count
        and min(key_count, max_run_id - min_run_id + 1) <= _MAX_BROADCAST_RUN_IDS
    ):
        run_responses = run_responses.join(
            F.broadcast(wanted.select("run_id").distinct()), "run_id", "left_semi"
        )
    join_keys = [name for name in wanted.columns if name in responses.columns]
    selected_ids = (
        skew_join(run_responses, wanted, join_keys)
        .groupBy("response_id")
        .agg(F.min("batch_date").alias("batch_date"))
    )
    body = F.when(may_contain_records(), F.col("body")).alias("body")
    projected = run_responses.select("response_id", *report_columns(), "status", body)
    return projected.dropDuplicates(["response_id"]).join(selected_ids, "response_id")


def _stage_new_responses(
    tracking_table: VersionedTable, responses: DataFrame, load_name: str
) -> LoadId:
    """Record any responses not tracked by an earlier step as the load's next step, and return its latest step."""
    last_step = tracking_table.last_step(load_name)
    new_ids = responses.select("response_id")
    if last_step is not None:
        new_ids = new_ids.join(tracking_table.read(), "response_id", "left_anti")
        if new_ids.isEmpty():
            return LoadId(load_name, last_step)
    step = LoadId(load_name, 0 if last_step is None else last_step + 1)
    was_interrupted = bool(tracking_table.unused_folders())
    tracking_table.append(new_ids.withColumn("step", F.lit(step.step)), step)
    # Files from an interrupted attempt are committed as is, so repeat to pick up responses that arrived since.
    return (
        _stage_new_responses(tracking_table, responses, load_name)
        if was_interrupted
        else step
    )


def _build_layer(
    stage: str, earlier: DataFrame, layer: Table, step: LoadId, all_fields: bool
) -> None:
    """Overwrite a layer from `earlier`: the upstream layer's committed rows or, for bronze, the responses."""
    if stage == "gold":
        layer.overwrite(transform_to_gold(earlier, F.col("batch_date")), step)
    elif stage == "silver":
        layer.overwrite(earlier, step)
    elif all_fields:
        build_complete_bronze(earlier, layer, step)
    else:
        layer.overwrite(build_declared_bronze(earlier), step)


def _plan_scheduled_load(runs: DataFrame, batch_date: date | None) -> LoadSpec:
    # Materialize, or Spark would estimate one batch's runs at the size of the entire run log.
    load_keys = materialize(
        runs.select("run_id", F.lit(batch_date).cast("date").alias("batch_date"))
    )
    return LoadSpec(load_keys, "append", f"scheduled-{batch_date}")


def _with_one_retry(stage: str, action: Callable[[], _Result]) -> _Result:
    try:
        return action()
    except Exception:
        _log.warning("stage %s failed; trying once more", stage, exc_info=True)
        return action()
