"""Tests for the language identification model's gradients and its accuracy on unseen text."""

import random

import numpy as np
import pytest

from refundery.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.compare import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, label string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    rows = [
        (n, prose(rng, 3, language), language)
        for n, language in enumerate(["south"] * 80 + list(SYLLABLES) * 10)
    ]
    rows += [
        rows[0],
        (200, None, "silent"),
        (201, "12 34", "digits"),
        (202, "unnamed", None),
        (None, "lost", "lost"),
    ]
    rows += [(203, f"{prose(rng)} λ", "south")]
    labelled_df = make_df(spark, rows, SCHEMA)
    return fit_languages(labelled_df, labelled_df, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    network = LanguageModel(
        ["a", "b", "c"], 8, filters, rng.normal(size=(4, 3)), np.zeros(3)
    )
    windows = rng.integers(6, size=(8, 5))
    classes = rng.integers(3, size=5)

    def compute_loss() -> float:
        total = 0.0
        for window, label in zip(windows.T, classes):
            pooled = [
                max(
                    sum(bank[tap, window[pos + tap], unit] for tap in range(len(bank)))
                    for pos in range(9 - len(bank))
                )
                for bank in filters
                for unit in range(2)
            ]
            logits = pooled @ network.output + network.bias
            total += np.logaddexp.reduce(logits) - logits[label]
        return total / len(classes)

    for params, gradient in zip(
        [*filters, network.output, network.bias], network.gradients(windows, classes)
    ):
        base_loss = compute_loss()
        direction = rng.normal(size=params.shape)
        params += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-5
        )


def test_identifies_language_of_unseen_three_word_texts(spark, model):
    rng = random.Random(1)
    rows = [
        (n, " ".join(words(rng, 3, language)), language)
        for n, language in enumerate(list(SYLLABLES) * 70)
    ]
    actual = collect_sorted(
        identify_languages(make_df(spark, rows, SCHEMA), model).select(
            "label", "lang_pred"
        )
    )
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([label == predicted for label, predicted in actual]) >= 0.98


def test_edge_case_rows_are_classified_on_full_text_or_undetermined(spark, model):
    rng = random.Random(2)
    rows = [
        *make_edge_case_rows(),
        (9, prose(rng, 300, "north") + prose(rng, 900, "east")),
    ]
    actual = collect_sorted(
        identify_languages(
            with_conflicting_columns(make_df(spark, rows)), model
        ).select("doc_id", "lang_pred", "score")
    )
    by_id = {doc_id: (language, score) for doc_id, language, score in actual}
    assert len(actual) == len(rows) and all(0 <= score <= 1 for *_, score in actual)
    assert [by_id[doc_id] for doc_id in (-5, 1, 2, 5)] == [("und", 0)] * 4
    assert by_id[6] == by_id[7] and by_id[2**62][0] == "south"
    assert by_id[9] == ("east", pytest.approx(0.8, abs=0.08))


def test_unseen_scripts_lower_the_score_proportionally(spark, model):
    known_text = prose(random.Random(3), 20)
    num_letters = sum(map(str.isalpha, known_text))
    texts = [
        "καλι μερα λογο " * 9,
        "語のテ" * 40,
        "किता मेरो",
        f"{known_text} “ρο” \N{GRINNING FACE}",
        known_text + " λο" * num_letters,
    ]
    docs_df = make_df(spark, enumerate(texts))
    actual = sorted(identify_languages(docs_df, model).collect())
    assert all(row.lang_pred in model.languages for row in actual)
    assert (
        [row.score for row in actual[:3]] == [0, 0, 0]
        and actual[3].score > 0.9
        and 0 < actual[4].score <= 1 / 3
    )
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [3]


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, [row for row in make_edge_case_rows(10) if row[0] not in (3, 4)])
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row.doc_id for row in filtered_df.collect()} == {6, 7, 8, None, 2**62}
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["east"]).collect()
    ] == [8]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = make_df(spark, [], SCHEMA)
    untrained_model = fit_languages(empty_df, empty_df)
    assert collect_sorted(
        identify_languages(make_df(spark, [(1, "word")]), untrained_model)
    ) == [(1, "word", "und", 0)]
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert filter_by_language(make_df(spark, [(1, "word")]), untrained_model).isEmpty()
