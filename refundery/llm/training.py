"""Shared training utilities: holdout folds, bounded deterministic sampling, and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.llm.batches import text_or_empty
from refundery.operators.joins import skew_join
from refundery.storage.scratch import materialize


@dataclass(frozen=True)
class HoldoutFold:
    """One of `folds` document splits, assigned by the CRC-32 of the id string so other tools can reproduce it."""

    fold: int
    folds: int
    key: str = "doc_id"

    def holds(self) -> Column:
        return (
            F.crc32(F.col(self.key).cast("string").cast("binary")) % self.folds
            == self.fold
        )

    def training_labels(self, df: DataFrame, label: str) -> DataFrame:
        """Return ids and labels for rows outside this fold, aliasing `label` to the name the fit functions expect."""
        return df.filter(~self.holds()).select(self.key, F.col(label).alias("label"))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def sample_balanced_examples(
    documents: DataFrame, labels: DataFrame, max_documents: int, key: str, text: str
) -> DataFrame:
    """Return a materialized sample of at most `max_documents` full texts, roughly balanced across labels.

    `labels` has the columns `key` and `label`. Rows with a null in either, or with no matching document,
    are dropped. Duplicate rows count once, a key with two labels yields an example for each, and a
    key with several texts uses the lexicographically smallest. Output columns:

    - `turn`: the example's 1-based rank in a deterministic pseudorandom order
    - `label`, `text`: null text becomes an empty string
    - `weight`: the number of labelled rows the example represents
    """
    labels_df = labels.select(F.col(key).alias("id"), "label").dropna().distinct()
    labels_with_counts = skew_join(
        labels_df, labels_df.groupBy("label").count(), ["label"]
    )
    sort_keys = [(hash_to_uniform("id") * F.col("count")), "id", "label"]
    sample_df = (
        labels_with_counts.orderBy(*sort_keys)
        .limit(max_documents)
        .select(
            "id",
            "label",
            F.row_number().over(Window.orderBy(*sort_keys)).alias("turn"),
            (F.col("count") / F.count("*").over(Window.partitionBy("label"))).alias(
                "weight"
            ),
        )
    )
    texts_df = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(sample_df), "id"
    )
    return materialize(
        texts_df.groupBy("turn", "label", "weight").agg(
            F.min(text_or_empty("text")).alias("text")
        )
    )


def collect_examples(examples: DataFrame, size: Column, max_size: int) -> pa.Table:
    """Collect examples in `turn` order up to a cumulative `size` of `max_size`, skipping any that exceed it alone."""
    sizes = examples.select("turn", size.alias("size")).filter(
        F.col("size") <= max_size
    )
    within_limit = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("turn"))
    ).filter(F.col("total") <= max_size)
    return (
        examples.join(F.broadcast(within_limit), "turn", "semi")
        .toArrow()
        .sort_by("turn")
    )


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimise `parameters` in place with Adam, decaying the learning rate linearly from `rate` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, clipping the input so the result is never exactly 0 or 1."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
