"""Test SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from refundery.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from refundery.session import temporary_settings
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_rows,
    reference_simhash,
    to_signed_int64,
    with_conflicting_columns,
    words,
)


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge-case rows plus a series of one-word edits whose first and last texts match only transitively."""
    rng = random.Random(1)
    tokens, edited_rows = words(rng, 1500), []
    for doc_id in rng.sample(range(100, 200), 40):
        tokens[rng.randrange(len(tokens))] = f"changed{doc_id}"
        edited_rows.append((doc_id, " ".join(tokens)))
    return make_edge_case_rows() + edited_rows


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    groups = reference_components(values, find_pairs_within_distance(values, 2))
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in groups[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_all_pairs_reference(spark, rows):
    expected = expected_groups(rows)
    assert any(
        (a[1] ^ b[1]).bit_count() > 2 and a[2] == b[2]
        for a, b in combinations(expected, 2)
    )
    assert collect_sorted(
        group_near_duplicates(with_conflicting_columns(make_df(spark, rows)))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, rows):
    deduped_df = drop_near_duplicates(with_conflicting_columns(make_df(spark, rows)))
    group_ids = {group_id for _, _, group_id in expected_groups(rows)} - {None}
    min_text_by_id = {
        doc_id: text
        for doc_id, text in sorted(rows, key=lambda row: row[1] or "", reverse=True)
    }
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted(deduped_df.select("doc_id", "text")) == sort_rows(
        (doc_id, min_text_by_id[doc_id]) for doc_id in group_ids
    )


@pytest.mark.parametrize(
    ("distance", "list_size"), [(2, 256), (2, 3), (3, 8), (0, 256)]
)
def test_splitting_posting_lists_preserves_connected_components(
    spark, distance, list_size
):
    rng = random.Random(distance)
    values = {to_signed_int64(rng.getrandbits(64)) for _ in range(500)}
    for centre in list(values)[:12]:
        mutable_bits = rng.sample(range(64), rng.choice([8, 20, 64]))
        values |= {
            to_signed_int64(
                centre
                ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 4)))
            )
            for _ in range(60)
        }
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        edges = collect_sorted(link_fingerprints(fingerprints_df, distance, list_size))
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_edge_count_is_linear_in_dense_group_size(spark):
    dense_group_df = spark.range(4096).select(F.col("id").alias("fingerprint"))
    edge_count = link_fingerprints(dense_group_df, 2).distinct().count()
    assert 4095 <= edge_count < 4 * 4096


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_df(spark, [])).isEmpty()


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(make_df(spark, [], "fingerprint long"), 8)
