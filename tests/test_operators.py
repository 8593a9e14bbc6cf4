import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from refundery.operators.flatten import NameCollisionError, prune_schema, flatten
from refundery.operators.graph import connected_components, trace_ancestors
from refundery.operators.groups import (
    max_row_per_key,
    top_n_per_key,
    with_previous_row,
    with_exclusive_running_sum,
)
from refundery.operators.similarity import find_similar_pairs
from refundery.schemas import SERVICE_RECORD
from refundery.session import temporary_settings
from tests.compare import sort_rows, collect_sorted


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "topLevel int, outer struct<Name: string, `a.b`: struct<deepKey: array<struct<innerKey: int>>>>"
    flattened = flatten(
        spark.createDataFrame([(1, ("x", ([(2,)],))), (3, None)], schema)
    )
    assert flattened.columns == ["top_level", "outer__name", "outer_a_b_deep_key"]
    assert collect_sorted(flattened) == [(1, "x", [{"innerKey": 2}]), (3, None, None)]


def test_flatten_reports_colliding_paths(spark):
    with pytest.raises(NameCollisionError, match=r"'a\.b', 'a_b'"):
        flatten(spark.createDataFrame([], "a struct<b: int>, a_b int"))


def test_prune_schema_keeps_only_requested_columns():
    pruned = prune_schema(SERVICE_RECORD, ["situacao", "credito_detentor_ni"])
    assert (
        pruned.simpleString()
        == "struct<situacao:string,credito:struct<detentor:struct<ni:string>>>"
    )


def test_max_row_per_key_returns_entire_row(spark):
    rows = [("z", "k", 1, 9), (None, "k", 2, 7), ("a", "k", 2, None), ("a", None, 0, 0)]
    df = spark.createDataFrame(rows, "text string, key string, day int, amount int")
    actual = max_row_per_key(df, ["key"], ["day"], F.count("*").alias("copies"))
    assert collect_sorted(actual) == [("a", "k", 2, None, 3), ("a", None, 0, 0, 1)]


def test_top_n_per_key_aggregates_all_rows_including_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), (None, 3), ("k", 5)], "key string, amount int"
    )
    actual = top_n_per_key(
        df, ["key"], [F.desc("amount")], 2, F.sum("amount").alias("total")
    )
    assert collect_sorted(actual) == [("k", 5, 1, 5), (None, 2, 2, 6), (None, 3, 1, 6)]


@pytest.mark.parametrize("blocks", [1, 12, 150, 600])
def test_with_previous_row_is_independent_of_partition_count(spark, blocks):
    df = spark.range(600).select(
        "id", F.nullif(F.pmod(F.hash("id"), F.lit(3)), F.lit(0)).alias("key")
    )
    expected = collect_sorted(
        df.withColumn(
            "previous", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
        )
    )
    settings = {
        "spark.sql.shuffle.partitions": str(blocks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        actual = with_previous_row(df, ["key"], ["id"], ["id"])
        assert (
            collect_sorted(actual.withColumn("previous", F.col("previous.id")))
            == expected
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_exclusive_running_sum_accumulates_across_partitions(spark, keys):
    df = spark.range(600).select(
        "id", F.nullif(F.pmod(F.hash("id"), F.lit(3)), F.lit(0)).alias("key")
    )
    expected = df.withColumn(
        "before",
        F.sum("id").over(Window.partitionBy(*keys).orderBy("id")) - F.col("id"),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted(
            with_exclusive_running_sum(df, keys, ["id"], F.col("id"), "before")
        ) == collect_sorted(expected)


def reference_trace(node: int, parents: dict[int, int | None]) -> tuple:
    depths = {node: 0}
    current = node
    while parents[current] in parents and parents[current] not in depths:
        current = parents[current]
        depths[current] = len(depths)
    if parents[current] in depths:
        return node, "loop", None, None, min(list(depths)[depths[parents[current]] :])
    if parents[current] is None:
        return node, "complete", current, depths[current], current
    return node, "broken", current, depths[current], parents[current]


def test_trace_ancestors_handles_long_chains_and_cycles(spark):
    rng = random.Random(2)
    node_ids = iter(rng.sample(range(10_000), 10_000))
    parents = {}
    for length, cycle_length in [
        (1100, 0),
        (1, 1),
        (2, 2),
        (40, 1),
        (64, 64),
        (300, 7),
        (257, 256),
    ]:
        chain = [next(node_ids) for _ in range(length)]
        parents |= dict(
            zip(chain, [*chain[1:], chain[-cycle_length] if cycle_length else None])
        )
    extra_nodes = [next(node_ids) for _ in range(500)]
    parents |= {
        node: rng.choice(
            [None, -1, -2, rng.choice(list(parents)), *rng.choices(extra_nodes, k=20)]
        )
        for node in extra_nodes
    }
    actual = trace_ancestors(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert collect_sorted(actual) == sort_rows(
        reference_trace(node, parents) for node in parents
    )


def test_connected_components_handles_paths_stars_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (7, 7),
        (2000, 2000),
        (5, None),
    ]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    components = {}
    for edge in edges:
        merged = set().union(
            *(components.get(node, {node}) for node in edge if node is not None)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sort_rows(expected)


def assert_finds_all_similar_pairs(
    spark, sets: list[set], threshold: float, signature_tokens: int
) -> None:
    rows = [
        (f"{index:04d}", str(token))
        for index, tokens in enumerate(sets)
        for token in tokens
    ]
    actual = find_similar_pairs(
        spark.createDataFrame(rows, "id string, token string"),
        threshold,
        signature_tokens,
    )
    expected = [
        (f"{i:04d}", f"{j:04d}", len(a & b), len(a | b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a & b and len(a & b) / len(a | b) >= threshold
    ]
    assert expected
    assert collect_sorted(actual) == expected


@pytest.mark.parametrize(
    ("threshold", "signature_tokens"), [(0.5, 1), (0.5, 2), (0.8, 3), (1.0, 3)]
)
def test_similar_pairs_are_exact_across_set_sizes(spark, threshold, signature_tokens):
    rng = random.Random(4)
    sets = []
    for size in [1, 2, 3, 4, 5, 9, 20, 40, 90, 96, 104, 130, 200, 260] * 2:
        base_tokens = rng.sample(range(400), size)
        for _ in range(8):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 5))
            sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(range(400), rng.randint(0, 1 + size // 8)),
                }
            )
    assert_finds_all_similar_pairs(spark, sets, threshold, signature_tokens)


def test_finds_all_pairs_among_many_identical_sets(spark):
    sets = (
        [{"everyone", "crowd"}] * 300
        + [{"everyone", f"own {index}"} for index in range(300)]
        + [{"everyone"}]
    )
    assert_finds_all_similar_pairs(spark, sets, 0.5, 1)


def test_finds_all_pairs_among_many_near_duplicate_sets(spark):
    assert_finds_all_similar_pairs(
        spark, [{"a", "b", "c", "d", f"own {index}"} for index in range(300)], 0.5, 1
    )
