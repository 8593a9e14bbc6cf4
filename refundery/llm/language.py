"""Language identification with a byte-level convolutional neural network.

The network applies filters of several widths to a fixed-length window of UTF-8 bytes, followed by
max pooling and a softmax over languages. Each text is split into overlapping windows, and the
prediction is the language with the highest length-weighted mean probability.

A softmax assigns even an unseen script to some language, often with high confidence. The score is
therefore scaled by the fraction of the text's letters whose scripts appear in the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.llm.batches import (
    enumerate_groups,
    to_flat_bytes,
    map_texts,
    sizes_to_offsets,
)
from refundery.llm.training import collect_examples, sample_balanced_examples, minimise

UNDETERMINED = "und"

# Widely used Unicode scripts, in code-point order.
SCRIPTS = """
Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada
Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han
""".split()

# A script is supported if at least this fraction of any language's examples use it, which excludes occasional quotes.
_MIN_SCRIPT_SHARE = 0.1

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 64
_TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Each array in `filters` has shape (width, 256 byte values, number of filters)."""

    languages: Sequence[str]
    window: int
    filters: Sequence[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    unlearned_scripts: Sequence[str] = ()

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted `language` and its probability, `score`."""
        return map_texts(text, "language string, score double", lambda: self._identify)

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(_contains_pattern(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            probabilities = self._text_probabilities(texts.take(valid_indices))
            languages[valid_indices] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_indices] = probabilities.max(axis=1).clip(
                0, 1
            ) * self._learned_shares(texts.take(valid_indices))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )

    def _learned_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's letters that are not in an unsupported script."""
        shares = np.ones(len(texts))
        if self.unlearned_scripts:
            unsupported_pattern = _build_script_pattern(self.unlearned_scripts)
            affected_indices = np.flatnonzero(
                _contains_pattern(texts, unsupported_pattern)
            )
            letters = pc.replace_substring_regex(
                texts.take(affected_indices), f"[^{_LETTER_PATTERN}]+", ""
            )
            supported_letters = pc.replace_substring_regex(
                letters, unsupported_pattern, ""
            )
            shares[affected_indices] = (
                pc.utf8_length(supported_letters).to_numpy()
                / pc.utf8_length(letters).to_numpy()
            )
        return shares

    def _text_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = _to_input_bytes(texts)
        stride = self.window - max(map(len, self.filters)) + 1
        window_counts = -(-np.diff(offsets) // stride)
        text_indices, window_indices = enumerate_groups(window_counts)
        starts = offsets[text_indices] + window_indices * stride
        ends = offsets[text_indices + 1]
        pooled = np.empty((len(starts), len(self.output)), np.float32)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(data, starts[batch], ends[batch], self.window)
            pooled[batch] = np.hstack(
                [
                    _convolve(windows, filter_bank).max(axis=0)
                    for filter_bank in self.filters
                ]
            )
        weighted_probs = (
            self._softmax(pooled) * np.minimum(ends - starts, stride)[:, None]
        )
        return (
            np.add.reduceat(weighted_probs, sizes_to_offsets(window_counts)[:-1])
            / np.diff(offsets)[:, None]
        )

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fl->wl", pooled, self.output) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss with respect to the filters, output weights and bias."""
        feature_maps = [_convolve(windows, filter_bank) for filter_bank in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        rows = np.arange(len(classes))
        logit_grad = self._softmax(pooled)
        logit_grad[rows, classes] -= 1
        logit_grad /= len(classes)
        filter_grads = [np.zeros_like(filter_bank) for filter_bank in self.filters]
        pooled_grads = np.split(logit_grad @ self.output.T, len(self.filters), axis=1)
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_indices = feature_map.argmax(axis=0)
            for tap, tap_grad in enumerate(filter_grad):
                np.add.at(
                    tap_grad,
                    (
                        windows[max_indices + tap, rows[:, None]],
                        np.arange(tap_grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*filter_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]


def fit_languages(
    documents: DataFrame,
    labels: DataFrame,
    *,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 24,
    window: int = 96,
    steps: int = 700,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Train a language classifier on `labels`, which has a `key` column and a language `label` column.

    `filters` is the number of filters for each width in `widths`. Training uses a deterministic sample
    of whole texts, limited by `max_documents` and `max_bytes`. See `sample_balanced_examples` for how
    null and duplicate labels are handled. Texts without letters are skipped, and a model trained on no
    examples predicts `und` for every text. Increase `filters` and `steps` when there are many languages.
    """
    if window < max(widths):
        raise ValueError(
            f"a window of {window} bytes is narrower than the widest filter"
        )
    examples = sample_balanced_examples(documents, labels, max_documents, key, text)
    sample = collect_examples(
        examples.filter(F.col("text").rlike(_LETTER_PATTERN)),
        F.octet_length("text"),
        max_bytes,
    )
    languages, classes = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    texts = sample["text"].combine_chunks()
    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages.tolist(),
        window,
        [
            rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (filters * len(widths), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
        _find_unsupported_scripts(texts, classes),
    )
    data, offsets = _to_input_bytes(texts)
    # Sample languages by square-root frequency, so rare ones are learned while common ones keep a higher prior.
    frequencies = np.bincount(classes, sample["weight"].to_numpy())
    sampling_probs = (
        np.sqrt(frequencies) / np.sqrt(frequencies).sum() / np.bincount(classes)
    )[classes]

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = rng.choice(len(classes), _TRAINING_BATCH_SIZE, p=sampling_probs)
        # Truncate about half of the windows to simulate short texts.
        lengths = rng.integers(1 + window // 16, 2 * window, _TRAINING_BATCH_SIZE).clip(
            max=window
        )
        starts = rng.integers(
            offsets[batch], np.maximum(offsets[batch], offsets[batch + 1] - lengths) + 1
        )
        ends = np.minimum(starts + lengths, offsets[batch + 1])
        return model.gradients(
            _extract_windows(data, starts, ends, window), classes[batch]
        )

    minimise(
        [*model.filters, model.output, model.bias],
        compute_batch_gradients,
        steps if len(sample) else 0,
        rate=0.03,
    )
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` (0 to 1) columns, keeping all rows including duplicates.

    Texts are never truncated. Null texts and texts without letters get `und` with score 0.
    Texts written entirely in unsupported scripts get the closest trained language, also with score 0.
    Ties go to the first language in code-point order.
    """
    prediction = model.identify(text)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] = (),
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Filter to rows classified as one of `languages` (default: any trained language) with at least `min_score`."""
    prediction = model.identify(text)
    return documents.filter(
        prediction["language"].isin(list(languages or model.languages))
        & (prediction["score"] >= min_score)
    )


def _find_unsupported_scripts(texts: pa.Array, classes: np.ndarray) -> list[str]:
    min_counts = _MIN_SCRIPT_SHARE * np.bincount(classes)
    return [
        script
        for script in SCRIPTS
        if (
            np.bincount(
                classes, _contains_pattern(texts, _build_script_pattern([script]))
            )
            < min_counts
        ).all()
    ]


def _build_script_pattern(scripts: Sequence[str]) -> str:
    return "[" + "".join(rf"\p{{{script}}}" for script in scripts) + "]+"


def _contains_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _to_input_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as bytes and offsets, prepending a space to each to mark the first word boundary."""
    return to_flat_bytes(pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " "))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of `length` bytes per start offset, padded with spaces from its end offset onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), ord(" ")
    ).astype(np.intp)


def _convolve(windows: np.ndarray, filter_bank: np.ndarray) -> np.ndarray:
    """Return a (position, window, filter) feature map. Convolving one-hot bytes reduces to summing table lookups."""
    num_positions = len(windows) - len(filter_bank) + 1
    feature_map = filter_bank[0].take(windows[:num_positions], axis=0)
    for tap in range(1, len(filter_bank)):
        feature_map += filter_bank[tap].take(windows[tap : tap + num_positions], axis=0)
    return feature_map
