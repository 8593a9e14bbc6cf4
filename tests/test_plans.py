"""Test physical plans for column pruning, predicate pushdown, shuffles and skew handling."""

import re
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.catalog import JOBS
from refundery.operators.groups import max_row_per_key, top_n_per_key, with_previous_row
from refundery.operators.joins import fan_out_join, skew_join
from refundery.plans import inferred
from refundery.plans.bronze import parse_bronze_records
from refundery.plans.calls import filter_responses
from refundery.plans.gold import SILVER_COLUMNS, transform_to_gold
from refundery.plans.loads import select_load_responses, plan_full_load
from refundery.schemas import GOLD_COLUMNS
from refundery.session import temporary_settings
from refundery.sources.tables import Inputs
from refundery.storage.scratch import materialize
from tests.compare import get_executed_plan, collect_sorted
from tests.tables import response, write_tables

NUM_ROWS = 90_000


@pytest.fixture
def inputs(spark, sample_dir) -> Inputs:
    return Inputs(spark, sample_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast and partition coalescing, and lower the AQE skew threshold."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(NUM_ROWS, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.fixture
def several_shapes(tmp_path) -> str:
    """Write records whose schemas repeat within and across responses. One response is duplicated and one has no ID."""
    duplicate = response(2, [{"a": 3}, {"b": {"c": "x"}}, {"b": {"c": "y"}}])
    responses = [
        response(1, [{"a": 1}, {"a": 2}, {"a": "1"}]),
        duplicate,
        duplicate,
        response(None, {"d": True}),
    ]
    return write_tables(tmp_path, responses=responses)


@pytest.fixture
def parsing_plans(monkeypatch) -> list[list[str]]:
    """Capture the plans that infer fields from response bodies, each split into [after parsing, before parsing]."""
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        if "body" in get_scanned_columns(plan := get_executed_plan(df)):
            plans.append(plan.split("Generate explode", 1))
        return materialize(df)

    monkeypatch.setattr(inferred, "materialize", materialize_spy)
    return plans


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for columns in scans for name in re.findall(r"(\w+)#", columns)}


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_gold_reads_eight_columns_without_shuffle(inputs):
    plan = get_executed_plan(
        transform_to_gold(inputs["bronze_claims"], F.lit("2025-01-01"))
    )
    assert get_scanned_columns(plan) == set(SILVER_COLUMNS)
    assert "Exchange" not in plan and "Python" not in plan


def test_bronze_pushes_down_status_filter_and_shuffles_once(spark, inputs):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(parse_bronze_records(inputs["responses"]))
    assert get_scanned_columns(plan) == {"response_id", "status", "body"}
    assert (
        "LessThan(status,400)" in plan
        and plan.count("Exchange") == 1
        and "Python" not in plan
    )


def test_load_pushes_down_run_id_range_filter(spark, inputs):
    selected_runs = spark.range(40, 43).toDF("run_id")
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(filter_responses(inputs["responses"], selected_runs))
    assert "GreaterThanOrEqual(run_id,40), LessThanOrEqual(run_id,42)" in plan


def test_load_shuffles_bodies_once_for_selected_runs_only(inputs, as_if_large):
    selected_runs = plan_full_load(inputs["id_files"], inputs["crawl_runs"]).wanted
    responses = select_load_responses(inputs["responses"], selected_runs)
    plan = responses._sc._jvm.PythonSQLUtils.explainString(
        responses._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput \[(\d+)\]: \[(.*)\]", plan)
    assert (
        len(
            [
                columns
                for num_columns, columns in exchanges
                if int(num_columns) > 4 or "body" in columns
            ]
        )
        == 1
    )
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize("job", ["schema_drift"])
def test_only_example_records_are_sorted(spark, several_shapes, parsing_plans, job):
    JOBS[job](spark, several_shapes)
    [all_records_plan] = [
        after_parse
        for after_parse, before_parse in parsing_plans
        if "LeftSemi" not in before_parse
    ]
    assert not re.search("Sort|ObjectHashAggregate", all_records_plan)


def test_schema_drift_sorts_bodies_only_after_repartitioning(
    spark, several_shapes, parsing_plans
):
    JOBS["schema_drift"](spark, several_shapes)
    after_shuffle, before_shuffle = parsing_plans[0][1].split("Exchange")
    assert "Sort" not in before_shuffle and "coalesced" not in after_shuffle


def test_schema_drift_counts_each_record_once_without_broadcast(
    spark, several_shapes, as_if_large
):
    drift = JOBS["schema_drift"](spark, several_shapes).select(
        "source_path", "json_type", "records"
    )
    assert collect_sorted(drift) == [
        ("a", "number", 3),
        ("a", "string", 1),
        ("b.c", "string", 2),
        ("d", "boolean", 1),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("silver_distinct_numbers", {"numero_perdcomp"}),
        ("outage_episodes", {"response_id", "status", "fetched_at"}),
        ("status_transitions", {"numero_perdcomp", "situacao", "data_processamento"}),
        ("audit_sample", {*GOLD_COLUMNS[:4], "data_processamento", "phase"}),
        ("layer_inspect", set()),
    ],
)
def test_jobs_read_only_required_columns(spark, sample_dir, job, expected):
    assert (
        get_scanned_columns(get_executed_plan(JOBS[job](spark, sample_dir))) == expected
    )


@pytest.mark.parametrize(
    "job", ["run_health", "coverage_gaps", "month_end_backlog", "provider_portfolio"]
)
def test_joins_do_not_require_broadcast(spark, sample_dir, as_if_large, job):
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(JOBS[job](spark, sample_dir))
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(skewed, as_if_large):
    totals = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(totals, "key")) > 0.33
    assert max_partition_fraction(skew_join(skewed, totals, ["key"])) < 0.05


def test_fan_out_join_distributes_many_to_many_key_across_partitions(
    spark, skewed, as_if_large
):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (0, "c"), (1, "d"), (None, "e")], "key bigint, name string"
    )
    for sides in ((skewed, lookup), (lookup, skewed)):
        joined = fan_out_join(*sides, "key")
        assert collect_sorted(joined) == collect_sorted(sides[1].join(sides[0], "key"))
        assert max_partition_fraction(joined) < 0.1


def test_fan_out_join_distributes_small_file_with_many_runs_across_partitions(
    spark, as_if_large
):
    file_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 300).alias("file")
    )
    runs = spark.range(900).select("id", file_key)
    ids = spark.range(3600).select(F.col("id") % 300, F.hash("id"))
    requests = fan_out_join(ids.toDF("file", "tax_id"), runs, "file")
    assert requests.count() == 900 * 12 and max_partition_fraction(requests) < 0.1


def test_with_previous_row_splits_hot_key_across_partitions(skewed, as_if_large):
    assert (
        max_partition_fraction(with_previous_row(skewed, ["key"], ["id"], ["id"])) < 0.2
    )


def test_hot_key_is_reduced_before_shuffle(skewed, as_if_large):
    assert "partial_max" in get_executed_plan(max_row_per_key(skewed, ["key"], ["id"]))
    top_rows = top_n_per_key(skewed, ["key"], ["id"], 3, F.count("*"))
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_rows))
