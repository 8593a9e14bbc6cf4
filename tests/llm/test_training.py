"""Test holdout folds and training data sampling."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from refundery.llm.training import (
    HoldoutFold,
    collect_examples,
    sample_balanced_examples,
)
from tests.compare import collect_sorted
from tests.llm.corpus import make_df


def test_training_labels_exclude_only_holdout_fold(spark):
    labels_df = make_df(
        spark, [(doc_id, 1) for doc_id in range(-20, 80)], "doc_id long, toxic int"
    )
    training_ids = {
        row.doc_id
        for row in HoldoutFold(fold=2, folds=4)
        .training_labels(labels_df, "toxic")
        .collect()
    }
    assert training_ids == {
        doc_id for doc_id in range(-20, 80) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }


def test_samples_are_bounded_balanced_and_deterministic(spark):
    rows = [
        (n, "x" * (50_000 if n % 7 == 0 else 100), int(n % 20 == 0))
        for n in range(4000)
    ]
    labelled_df = make_df(
        spark, rows + rows[:1] * 2000, "doc_id long, text string, label int"
    )
    sample_df = sample_balanced_examples(
        labelled_df, labelled_df, 200, "doc_id", "text"
    )
    examples = sample_df.collect()
    assert (
        len(examples) == 200
        and min(Counter(row.label for row in examples).values()) > 70
    )
    assert [
        round(sum(row.weight for row in examples if row.label == label))
        for label in (0, 1)
    ] == [3800, 200]
    resampled_df = sample_balanced_examples(
        labelled_df.repartition(5), labelled_df.coalesce(1), 200, "doc_id", "text"
    )
    assert collect_sorted(resampled_df) == collect_sorted(sample_df)
    assert [
        len(text)
        for text in collect_examples(sample_df, F.length("text"), 3050)[
            "text"
        ].to_pylist()
    ] == [100] * 30
