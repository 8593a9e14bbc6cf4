"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score comes from its own features and those of the
adjacent lines, and a transition weight rewards neighbours with the same label. Forward-backward gives
each line's marginal probability of being good, and the document score is their length-weighted mean.

Training needs only document-level labels. The CRF is fitted so that the document score predicts them,
which still allows good lines in a bad document and bad lines in a good one.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.llm.batches import (
    ASCII_SPACE,
    build_byte_mask,
    iter_chunks,
    enumerate_groups,
    to_flat_bytes,
    map_texts,
    sizes_to_offsets,
    is_run_start,
)
from refundery.llm.training import (
    collect_examples,
    sample_balanced_examples,
    minimise,
    sigmoid,
)

# Byte classes. All other ASCII bytes fall into a final, implicit class for symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    ASCII_SPACE,
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_LOOKUP = np.select(
    [build_byte_mask(members) for members in _BYTE_CLASSES],
    range(len(_BYTE_CLASSES)),
    len(_BYTE_CLASSES),
).astype(np.uint8)

# Memory overhead per line during training, excluding its text.
_LINE_BYTES = 400
_REGULARIZATION = 1e-4
_FINITE_DIFFERENCE_STEP = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: the line feature weights and the transition weight for adjacent lines with the same label."""

    weights: np.ndarray
    agreement: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's `score` and, in `lines`, each line's probability of being good."""
        return map_texts(
            text, "score double, lines array<double>", lambda: self._assess
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = _Lines.of(texts)
        marginals = compute_line_marginals(
            (lines.features * self.weights).sum(axis=1), self.agreement, lines.counts
        )
        scores = np.bincount(
            lines.documents, lines.shares * marginals, len(texts)
        ).clip(0, 1)
        line_probabilities = pa.ListArray.from_arrays(
            sizes_to_offsets(lines.counts), marginals
        )
        return pa.StructArray.from_arrays(
            [scores, line_probabilities], ["score", "lines"]
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 3000,
    max_bytes: int = 20 << 20,
    steps: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the CRF on `labels`, which has the `key` column and a `label` of 1 for good or 0 for bad.

    Trains on a deterministic sample of full texts, limited by `max_documents` and `max_bytes`. See
    `sample_balanced_examples` for null and duplicate labels. Without any labels, every line scores 0.5.
    """
    estimated_bytes = F.octet_length("text") + _LINE_BYTES * (
        1 + F.regexp_count("text", F.lit("\n"))
    )
    sample = collect_examples(
        sample_balanced_examples(documents, labels, max_documents, key, text),
        estimated_bytes,
        max_bytes,
    )
    lines = _Lines.of(sample["text"].combine_chunks())
    is_good = sample["label"].to_numpy() == 1
    sample_weights = sample["weight"].to_numpy()
    weights = np.zeros(lines.features.shape[1])
    agreement = np.ones(1)

    def compute_gradients() -> list[np.ndarray]:
        emissions = lines.features @ weights
        marginals = compute_line_marginals(emissions, agreement[0], lines.counts)
        scores = np.bincount(lines.documents, lines.shares * marginals, len(sample))
        grad_scores = (
            np.where(is_good, -1 / (scores + 1e-3), 1 / (1 - scores + 1e-3))
            * sample_weights
            / sample_weights.sum()
        )
        grad_marginals = grad_scores[lines.documents] * lines.shares
        # The marginals' Jacobian is symmetric, so one finite-difference pass backpropagates the loss (Domke, 2013).
        grad_emissions = (
            compute_line_marginals(
                emissions + _FINITE_DIFFERENCE_STEP * grad_marginals,
                agreement[0],
                lines.counts,
            )
            - marginals
        ) / _FINITE_DIFFERENCE_STEP
        grad_agreement = (
            (
                compute_line_marginals(
                    emissions, agreement[0] + _FINITE_DIFFERENCE_STEP, lines.counts
                )
                - marginals
            )
            / _FINITE_DIFFERENCE_STEP
            @ grad_marginals
        )
        return [
            grad_emissions @ lines.features + _REGULARIZATION * weights,
            grad_agreement + _REGULARIZATION * agreement,
        ]

    minimise(
        [weights, agreement], compute_gradients, steps if len(sample) else 0, rate=0.3
    )
    return QualityModel(weights, float(agreement[0]))


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite a `score` column with the quality of each row's full text, from 0 to 1.

    Duplicate rows are preserved. A null, empty or blank text scores 0.
    """
    return documents.withColumn("score", model.assess(text)["score"])


def label_lines(
    documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `(doc_id, line_no, line, probability, good)` per line, numbered from 0. A null text is one empty line."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n").alias("line")
    scored = documents.select(
        F.col(key).alias("doc_id"),
        lines,
        model.assess(text)["lines"].alias("probability"),
    )
    exploded = scored.select(
        "doc_id",
        F.posexplode(F.arrays_zip("line", "probability")).alias("line_no", "judged"),
    )
    return exploded.select("doc_id", "line_no", "judged.*").withColumn(
        "good", F.col("probability") >= 0.5
    )


def compute_line_marginals(
    emissions: np.ndarray, agreement: float, line_counts: np.ndarray
) -> np.ndarray:
    """Compute each line's marginal probability of being good with the forward-backward algorithm.

    Chains are concatenated, with their lengths in `line_counts`. A labelling's unnormalized log probability
    is the sum of its good lines' `emissions` plus `agreement` for each adjacent pair with the same label.
    """
    emissions = emissions.clip(-30, 30)
    forward = _compute_forward_log_odds(emissions, agreement, line_counts)
    backward = _compute_forward_log_odds(emissions[::-1], agreement, line_counts[::-1])[
        ::-1
    ]
    return sigmoid(forward + backward - emissions)


def _compute_forward_log_odds(
    emissions: np.ndarray, agreement: float, line_counts: np.ndarray
) -> np.ndarray:
    """Compute each line's log odds given its chain up to and including that line.

    Transfer matrices are multiplied with a parallel prefix scan, so a million-line chain takes twenty steps.
    """
    positions = enumerate_groups(line_counts)[1]
    p_bad = sigmoid(-emissions)
    p_good = sigmoid(emissions)
    switch_weight = np.where(positions > 0, np.exp(-agreement), 1.0)
    transfer = np.array(
        [[p_bad, switch_weight * p_good], [switch_weight * p_bad, p_good]]
    )
    stride = 1
    line_indices = np.flatnonzero(positions)
    while len(line_indices):
        previous = transfer.take(line_indices - stride, axis=2)
        current = transfer.take(line_indices, axis=2)
        product = previous[:, :1] * current[0] + previous[:, 1:] * current[1]
        transfer[:, :, line_indices] = product / product.sum(axis=(0, 1))
        stride *= 2
        line_indices = line_indices[positions[line_indices] >= stride]
    return np.log(transfer[0, 1] / transfer[0, 0])


@dataclass(frozen=True)
class _Lines:
    """Line counts per document, plus each line's document index, fraction of the document length and features."""

    counts: np.ndarray
    documents: np.ndarray
    shares: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        chunk_results = [
            _extract_line_features(chunk)
            for chunk in [*iter_chunks([texts])] or [texts]
        ]
        line_counts, lengths, line_features = map(np.concatenate, zip(*chunk_results))
        doc_indices, positions = enumerate_groups(line_counts)
        has_previous = positions > 0
        has_next = positions < line_counts[doc_indices] - 1
        # Downweight neighbouring lines so that the model prefers a line's own features where possible.
        previous_features, next_features = (
            np.roll(line_features, shift, axis=0) / 4 for shift in (1, -1)
        )
        features = np.hstack(
            [
                line_features,
                previous_features * has_previous[:, None],
                next_features * has_next[:, None],
            ]
        )
        return cls(
            line_counts,
            doc_indices,
            lengths / np.bincount(doc_indices, lengths)[doc_indices].clip(1),
            features,
        )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's line count, and each line's trimmed length and features (excluding its neighbours')."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_by_text.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    word_counts, repeated_words, consecutive_repeats = _count_words_and_repeats(lines)
    line_keys = (
        pc.list_parent_indices(lines_by_text).to_numpy() << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines))
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = 0
    features = [
        np.ones(len(lines)),
        *4 * np.sqrt(_compute_byte_class_shares(lines)[:, 1:].T),
        np.log1p(lengths) / 2 - 2,
        np.log1p(lengths / word_counts.clip(1)) - 2,
        4 * repeated_words / word_counts.clip(1),
        4 * consecutive_repeats / word_counts.clip(1),
        is_duplicate * (lengths > 0),
        pc.match_substring_regex(lines, r"^\p{Lu}").to_numpy(zero_copy_only=False),
        pc.match_substring_regex(lines, r"[\p{L}\p{N}][.!?。]['\")]?$").to_numpy(
            zero_copy_only=False
        ),
    ]
    return (
        lines_by_text.value_lengths().to_numpy(),
        lengths,
        np.column_stack(features).astype(np.float32),
    )


def _compute_byte_class_shares(lines: pa.Array) -> np.ndarray:
    data, offsets = to_flat_bytes(lines)
    byte_lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, byte_lengths)
    bin_indices += _BYTE_CLASS_LOOKUP[data]
    return (
        np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
            -1, num_classes
        )
        / byte_lengths.clip(1)[:, None]
    )


def _count_words_and_repeats(lines: pa.Array) -> list[np.ndarray]:
    """Count the words, repeated words and consecutively repeated words in each line."""
    words_by_line = pc.ascii_split_whitespace(lines)
    line_indices = pc.list_parent_indices(words_by_line).to_numpy()
    word_keys = (
        line_indices << 32
        | words_by_line.flatten().dictionary_encode().indices.to_numpy()
    )
    indices_by_metric = [
        line_indices,
        line_indices[~is_run_start(np.sort(word_keys))],
        line_indices[~is_run_start(word_keys)],
    ]
    return [np.bincount(indices, minlength=len(lines)) for indices in indices_by_metric]
