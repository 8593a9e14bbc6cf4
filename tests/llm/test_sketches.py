"""Test bottom-k sketch estimates against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from refundery.llm.sketches import BottomK, to_hex
from tests.compare import get_executed_plan, collect_sorted
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)

SKETCHER = BottomK()


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().encode().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    pairs_df = make_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, a string, b string",
    )
    sketches_df = pairs_df.select(
        "pair", *(SKETCHER.sketch(column).alias(column) for column in "ab")
    )
    estimates = [
        SKETCHER.resemblance("a", "b"),
        SKETCHER.containment("a", "b"),
        SKETCHER.distinct_count("a"),
    ]
    return [
        row[1:]
        for row in sorted(
            collect_sorted(sketches_df.select("pair", *estimates).toDF(*"pxyz"))
        )
    ]


def make_overlapping_texts(length: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(length)
    samples = ((words(rng, 2 * length), rng.randrange(length)) for _ in range(count))
    return [
        (" ".join(tokens[:length]), " ".join(tokens[offset : offset + length]))
        for tokens, offset in samples
    ]


def truth(pair: tuple[str, str]) -> tuple[float, float, int]:
    a, b = map(shingles, pair)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    pairs = make_overlapping_texts(100, 20)
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(truth(pair)) for pair in pairs
    ]


def test_long_text_estimates_are_accurate_and_unbiased(spark):
    pairs = make_overlapping_texts(5000, 40)
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            estimate_similarities(spark, pairs), map(truth, pairs)
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.15, 0.3)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(sum(metric_errors) / len(metric_errors)) < tolerance / 5
        )


def test_estimates_handle_empty_short_and_unequal_length_texts(spark):
    long_text = " ".join(f"w{number}" for number in range(60_000))
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", " \n"),
        ("A  b", "a\tB"),
        ("a b", "a b c"),
        ("w1 w2 w3 w4 w5", long_text),
    ]
    assert estimate_similarities(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_sketch_is_independent_of_chunk_size(spark):
    sketches = [
        BottomK(part_shingles=size).sketch("text").alias(f"of_{size}")
        for size in (7, 4096, 10**6)
    ]
    assert all(
        a == b == c
        for a, b, c in collect_sorted(
            make_df(spark, make_edge_case_rows(9000)).select(*sketches)
        )
    )


def test_merged_sketches_of_overlapping_pages_match_full_text_sketch(spark):
    books = {
        "long": words(random.Random(2), 3000),
        None: words(random.Random(3), 60),
        "empty": [],
    }
    pages = [
        (name, " ".join(tokens[i : i + 24]))
        for name, tokens in books.items()
        for i in range(0, len(tokens) or 1, 20)
    ]
    schema = "book string, text string"
    pages_df = SKETCHER.fingerprint(make_df(spark, pages * 2, schema))
    books_df = SKETCHER.fingerprint(
        make_df(
            spark, [(name, " ".join(tokens)) for name, tokens in books.items()], schema
        )
    )
    assert collect_sorted(SKETCHER.merge_by(pages_df, ["book"])) == collect_sorted(
        books_df.select("book", "sketch")
    )

    half_sketches = (
        SKETCHER.sketch(F.lit(" ".join(half)))
        for half in (books["long"][:1504], books["long"][1500:])
    )
    assert (
        books_df.filter(
            F.col("sketch") == SKETCHER.merge(*half_sketches, F.lit(None))
        ).count()
        == 1
    )


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    rows = make_edge_case_rows()
    sketches_df = SKETCHER.fingerprint(with_conflicting_columns(make_df(spark, rows)))
    actual = collect_sorted(sketches_df.select("text", to_hex("sketch").alias("hex")))
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {text for _, text in rows}
    )
    assert all(
        len(hex_sketch) == 16 * min(len(shingles(text)), 128)
        for text, hex_sketch in actual
    )
    plan = get_executed_plan(sketches_df)
    assert "Python" not in plan and plan.count("Exchange") == 1
    assert SKETCHER.fingerprint(make_df(spark, [])).isEmpty()
