"""Tests for source mixing: targets against worked examples, rates against bisection, and copies against targets."""

import random
from collections import defaultdict

import numpy as np
import pytest

from refundery.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    repeat_documents,
    assign_cyclic_weights,
)
from tests.compare import get_executed_plan, sort_rows, collect_sorted
from tests.llm.corpus import make_df, with_conflicting_columns

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def collect_by_source(mix_df) -> dict:
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def solve_rates_by_bisection(sizes: np.ndarray, target: float) -> np.ndarray:
    low, high = -30.0, 30.0
    for _ in range(100):
        mid = (low + high) / 2
        rates = np.exp(np.minimum(mid * sizes, np.log(3)))
        low, high = (mid, high) if rates @ sizes < target else (low, mid)
    return rates


def test_rates_solve_the_dual_and_copies_meet_targets_deterministically(spark):
    rng = random.Random(0)
    counts = {"hot": 1500, "full": 20, "nearly full": 150, None: 400, "rare": 600}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, 1 + int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    weights_df = make_df(
        spark,
        [("hot", 3), ("full", 5), ("nearly full", 1.4), (None, 4), ("rare", 0.2)],
        WEIGHTS_SCHEMA,
    )
    mix_df = mix_sources(make_df(spark, rows, SIZES_SCHEMA), weights_df)

    rows_by_source = collect_by_source(mix_df)
    assert sum(group[0].target for group in rows_by_source.values()) == pytest.approx(
        sum(size for *_, size in rows)
    )
    assert {row.copies for row in rows_by_source["full"]} == {3}
    for group in rows_by_source.values():
        sizes, rates, copies = (
            np.array([row[column] for row in group])
            for column in ("size", "rate", "copies")
        )
        assert rates == pytest.approx(
            solve_rates_by_bisection(sizes, group[0].target), abs=2e-3
        )
        assert (np.abs(copies - rates) < 1).all() and copies.max() <= 3
        assert copies @ sizes == pytest.approx(group[0].target, rel=0.005)
        assert copies.sum() == pytest.approx(rates.sum(), rel=0.12)
    assert collect_sorted(
        mix_sources(make_df(spark, rows[::-1], SIZES_SCHEMA).repartition(5), weights_df)
    ) == collect_sorted(mix_df)
    assert "Python" not in get_executed_plan(mix_df)


def test_redistributes_excess_of_capped_sources_and_handles_edge_cases(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 50),
        (2, "b", 50),
        (None, "c", 400),
        (5, "d", 390),
        (6, "unweighted", 100),
    ]
    rows += [(7, "c", None), (8, "c", 0), (9, "silent", 0)]
    weights = [
        ("a", 5),
        ("b", 1),
        ("b", 1),
        ("c", 2),
        ("d", 1),
        ("silent", 9),
        ("absent", 9),
        ("unweighted", None),
    ]
    sizes_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, source string, words long")
    ).drop("Size")
    rows_by_source = collect_by_source(
        mix_sources(
            sizes_df.withColumnRenamed("words", "size"),
            make_df(spark, weights, WEIGHTS_SCHEMA),
        )
    )
    expected_targets = {
        "a": 30,
        "b": 300,
        "c": 670 * 2 / 3,
        "d": 670 / 3,
        "unweighted": 0,
        "silent": 0,
    }
    assert {
        source: group[0].target for source, group in rows_by_source.items()
    } == pytest.approx(expected_targets)
    copies = {
        source: sorted(row.copies for row in group)
        for source, group in rows_by_source.items()
    }
    assert copies == {
        "a": [3],
        "b": [3, 3],
        "c": [0, 0, 1],
        "d": [1],
        "unweighted": [0],
        "silent": [0],
    }


def test_assigns_weights_cyclically_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, "b", None),
        (2, None, " a\tb\n"),
        (3, "B", ""),
        (4, "é", "a\xa0b"),
        (5, "a", "w " * 90_000),
    ]
    sizes_df = compute_document_sizes(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id long, source string, text string")
        )
    )
    assert collect_sorted(sizes_df.select("doc_id", "size")) == [
        (1, 0),
        (2, 2),
        (3, 0),
        (4, 1),
        (5, 90_000),
    ]
    expected_weights = [("B", 5.0), ("a", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)]
    assert collect_sorted(assign_cyclic_weights(sizes_df, [5, 2, 1])) == sort_rows(
        expected_weights
    )


def test_repeats_documents_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")])
    )
    mix_df = make_df(
        spark, [(1, 3), (2, 0), (3, 2), (3, 1), (None, 1)], "doc_id long, copies int"
    )
    repeated_df = repeat_documents(docs_df, mix_df)
    assert repeated_df.columns == docs_df.columns
    assert "".join(sorted(row.text for row in repeated_df.collect())) == "aaaccccd"


def test_empty_input_returns_no_rows(spark):
    sizes_df = make_df(spark, [], SIZES_SCHEMA)
    assert mix_sources(sizes_df, assign_cyclic_weights(sizes_df, [1])).isEmpty()
