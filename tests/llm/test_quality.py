"""Test random field marginals against brute force, and accuracy on held-out documents. Junk text is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from refundery.llm.quality import (
    fit_quality,
    label_lines,
    compute_line_marginals,
    score_quality,
)
from tests.compare import collect_sorted
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def junk(draw: random.Random, lines: int) -> str:
    styles = [
        " | ".join,
        lambda line: "!! ".join(line).upper(),
        lambda line: " ".join(line[:1] * len(line)),
    ]
    style = draw.choice(styles)
    return "\n".join(style(words(draw, draw.randint(8, 20))) for _ in range(lines))


def examples(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    return [
        (n, (prose if n % 3 else junk)(rng, rng.randint(1, 8)), min(n % 3, 1))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = examples(0, 150)
    edge_case_labels = [(None, 1), (1, None), (1, 1), (999, 0), (1000, 1)]
    documents_df = with_conflicting_columns(
        make_df(spark, [row[:2] for row in rows] + [(1000, None)])
    )
    return fit_quality(
        documents_df,
        make_df(
            spark,
            [(n, label) for n, _, label in rows] + edge_case_labels,
            LABELS_SCHEMA,
        ),
    )


@pytest.mark.parametrize("agreement", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(agreement):
    line_counts = np.array([1, 2, 7, 4, 9])
    unary_scores = np.random.default_rng(0).normal(0, 3, line_counts.sum())
    expected = []
    for chain in np.split(unary_scores, np.cumsum(line_counts)[:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            [
                labels @ chain + agreement * sum(a == b for a, b in pairwise(labels))
                for labels in label_sequences
            ]
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert compute_line_marginals(
        unary_scores, agreement, line_counts
    ) == pytest.approx(expected)


def test_classifies_held_out_documents_accurately(spark, model):
    holdout_df = make_df(spark, examples(1, 200), "doc_id long, text string, label int")
    predictions = collect_sorted(
        score_quality(holdout_df, model).select("label", "score")
    )
    assert np.mean([(score >= 0.5) == label for label, score in predictions]) >= 0.98


def test_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    rng = random.Random(2)
    mixed_df = make_df(
        spark, [(1, "\n".join([prose(rng, 4), junk(rng, 4), prose(rng, 4)]))]
    )
    lines = sorted(label_lines(mixed_df, model).collect(), key=lambda row: row.line_no)
    assert [row.good for row in lines] == [True] * 4 + [False] * 4 + [True] * 4
    weighted_mean = np.average(
        [row.probability for row in lines], weights=[len(row.line) for row in lines]
    )
    assert score_quality(mixed_df, model).first().score == pytest.approx(weighted_mean)


def test_scores_edge_case_rows_without_truncation(spark, model):
    rng = random.Random(3)
    rows = [*make_edge_case_rows(), (9, prose(rng, 5000) + "\n" + junk(rng, 45_000))]
    scores = collect_sorted(
        score_quality(with_conflicting_columns(make_df(spark, rows)), model).select(
            "doc_id", "score"
        )
    )
    by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        by_id[-5] == by_id[1] == by_id[2] == 0
        and by_id[6] == by_id[7] > 0.9
        and 0.03 < by_id[9] < 0.2
    )
    assert score_quality(make_df(spark, []), model).isEmpty()


def test_model_fit_without_labels_returns_neutral_score(spark):
    empty_model = fit_quality(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(
        make_df(spark, [(1, "A text.\nOf two lines.")]), empty_model
    ).first().score == pytest.approx(0.5)
