"""Tests for sequence packing: pieces against the tokenizer, least-squares optimality, and plans against lower bounds."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refundery.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from refundery.llm.patterns import enumerate_patterns, fit_repeats, plan_layouts
from refundery.llm.tokens import Vocabulary
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def validate_and_count_sequences(
    histogram: dict[int, int], capacity: int, max_pieces: int = 3
) -> int:
    """Assert that the plan packs every piece without exceeding `capacity`, and return its sequence count."""
    layouts = plan_layouts(histogram, capacity, max_pieces)
    slot_counts = Counter()
    for layout in layouts:
        used = sum(length * count for length, count in layout.slots)
        assert layout.repeats > 0 and 0 <= layout.free == capacity - used
        for length, count in layout.slots:
            slot_counts[length] += count * layout.repeats
    assert slot_counts == Counter(histogram)
    return sum(layout.repeats for layout in layouts)


def assert_gapless(packed_rows: list, capacity: int) -> None:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )


def test_patterns_are_integer_partitions_of_bounded_length():
    assert enumerate_patterns(5, 3).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


@pytest.mark.parametrize("seed", range(3))
def test_fit_repeats_finds_sparse_least_squares_optimum(seed):
    patterns = enumerate_patterns(40, 3)
    demand = np.append(0, np.random.default_rng(seed).integers(0, 1000, 40)).astype(
        float
    )
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    ).T
    repeats = fit_repeats(patterns, demand)
    gradient = packing_matrix.T @ (packing_matrix @ repeats - demand[1:])
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 40
    assert gradient.min() > -1e-3 and np.abs(gradient[repeats > 0]).max() < 1e-3


def test_patterns_find_the_perfect_packing_that_best_fit_misses():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert [
        validate_and_count_sequences(histogram, 100, max_pieces)
        for max_pieces in (1, 4)
    ] == [1100, 900]


@pytest.mark.parametrize("pieces", [500, 10**10])
def test_sequence_count_is_near_lower_bound_at_any_scale(pieces):
    lengths = np.arange(1, 2049)
    density = np.exp(-((np.log(lengths) - 6.4) ** 2) / 1.5) / lengths
    counts = np.random.default_rng(0).multinomial(pieces, density / density.sum())
    histogram = {
        length: count
        for length, count in zip(lengths.tolist(), counts.tolist())
        if count
    }
    assert (
        validate_and_count_sequences(histogram, 2048)
        <= 1.004 * (lengths @ counts) / 2048 + 2
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    capacity=st.integers(1, 60),
    counts=st.dictionaries(st.integers(0, 59), st.integers(1, 10**6)),
)
def test_plan_is_valid_for_any_histogram(capacity, counts):
    validate_and_count_sequences(
        {1 + length % capacity: count for length, count in counts.items()}, capacity
    )


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    rng, capacity = random.Random(0), 200
    rows = make_edge_case_rows(5000) + [
        (100 + n, prose(rng, rng.randint(1, 9))) for n in range(60)
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = enumerate(range(0, len(ids), capacity))
        expected += [
            (
                doc_id,
                n,
                start,
                len(ids[start : start + capacity]),
                ids[start : start + capacity].tobytes(),
            )
            for n, start in starts
        ]

    pieces_df = split_into_pieces(
        with_conflicting_columns(make_df(spark, rows)),
        Vocabulary.load("word_bpe_49k.json", 0),
        capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity)
    packed_rows = packed_df.collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in packed_rows) == sort_rows(
        expected
    )
    assert_gapless(packed_rows, capacity)
    sequences = {
        sequence_id: ids
        for sequence_id, _, ids in collect_sorted(assemble_sequences(packed_df))
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_packs_skewed_lengths_and_leaves_invalid_lengths_unassigned(spark):
    rows = (
        [(7, 0, 30)] * 900
        + [(n, 0, 1 + n % 100) for n in range(1800)]
        + [(1, 1, None), (1, 2, 0), (1, 3, 101)]
    )
    extra_columns = dict.fromkeys(["offset", "row", "number", "copy"], F.lit("extra"))
    packed_rows = pack_pieces(
        make_df(spark, rows, PIECES_SCHEMA).withColumns(extra_columns), 100
    ).collect()
    assert len(packed_rows) == len(rows) and {row.number for row in packed_rows} == {
        "extra"
    }
    assert sorted(row.piece for row in packed_rows if row.sequence_id is None) == [
        1,
        2,
        3,
    ]
    assert_gapless([row for row in packed_rows if row.sequence_id is not None], 100)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(make_df(spark, [], PIECES_SCHEMA), 2048).isEmpty()
