"""Toxicity scoring for texts normalized by `deobfuscation`.

There is no built-in word list. Cues are deobfuscated words and prefixes that occur in labelled toxic
texts far more often than expected by chance. The score is a logistic regression on their counts.
Cue weights are non-negative, so an insult counts equally in long and short texts.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.llm.batches import TextFunction, map_texts
from refundery.llm.deobfuscation import CharacterModel, count_ngrams, count_word_ngrams
from refundery.llm.training import sample_balanced_examples, minimise, sigmoid
from refundery.operators.joins import repartition_fixed
from refundery.storage.scratch import materialize

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_PRECISION = 0.5
_SATURATING_COUNT = 4

# Evidence is a cue's log-likelihood ratio in nats. The L2 penalty grows as it falls below _SURE_EVIDENCE.
_MIN_EVIDENCE, _SURE_EVIDENCE = 4.0, 8.0
_L2_PENALTY = 0.04

# Toxic words are obfuscated far more often than others, so they get this share of the character model's counts.
_CUE_SHARE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, per-cue weights, and a bias (the log odds of a text with no cues).

    Every cue has a leading space. Whole-word cues also have a trailing space.
    """

    characters: CharacterModel
    cues: Mapping[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic."""
        return map_texts(text, "double", self._scorer)

    def _scorer(self) -> TextFunction:
        deobfuscate = self.characters.restorer()
        match_cues = _build_cue_matcher(list(self.cues))
        weights = np.array(list(self.cues.values()))

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, cue_ids, values = _entries(match_cues(deobfuscate(texts)))
            return pa.array(
                sigmoid(
                    self.bias + np.bincount(rows, weights[cue_ids] * values, len(texts))
                )
            )

        return score_batch


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on `labels`, which has columns `key` and `label` (1 for toxic, 0 for clean).

    The character model is fitted on all documents. All cues with enough evidence are learned from a
    deterministic sample of at most `max_documents` full texts, which stay on the executors. See
    `sample_balanced_examples` for null and duplicate labels. If there are no labels, no text scores as toxic.
    """
    counts = count_ngrams(documents, text)
    sample_df = sample_balanced_examples(documents, labels, max_documents, key, text)
    # Deduplicate texts, otherwise every rare word in a repeated text would look like a cue.
    first_occurrences = (
        sample_df.groupBy(F.xxhash64("text"), "label")
        .agg(F.min("turn").alias("turn"))
        .select("turn")
    )
    deduplicated_df = repartition_fixed(
        sample_df.join(F.broadcast(first_occurrences), "turn", "semi"), "turn"
    )
    deobfuscated = CharacterModel.from_counts(counts).restore("text")
    examples = materialize(
        deduplicated_df.withColumns(
            {"text": deobfuscated, "toxic": F.col("label").cast("int") == 1}
        )
    )
    evidence = _select_candidate_cues(examples)
    matches = map_texts(
        "text",
        "array<struct<cue: int, count: int>>",
        lambda: _build_cue_matcher(list(evidence)),
    )
    sample = (
        examples.select("turn", "toxic", "weight", matches.alias("found"))
        .toArrow()
        .sort_by("turn")
    )
    weights, bias = _fit_logistic_regression(sample, np.array(list(evidence.values())))
    cues = {
        cue: weight for cue, weight in zip(evidence, weights.tolist()) if weight > 0
    }
    whole_word_evidence = np.array(
        [evidence[cue] if cue.endswith(" ") else 0 for cue in cues]
    )
    cue_counts = count_word_ngrams(
        pa.array(list(cues), pa.string()), whole_word_evidence
    )
    boosted_counts = counts + cue_counts * _CUE_SHARE * counts.sum() / max(
        cue_counts.sum(), 1
    )
    return ToxicityModel(CharacterModel.from_counts(boosted_counts), cues, bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the full text's toxicity, from 0 to 1. Duplicate rows are preserved.

    A null or empty text gets the minimum score, the same as any text with no cues.
    """
    return documents.withColumn("score", model.score(text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.filter(model.score(text) < threshold)


def _select_candidate_cues(examples: DataFrame) -> dict[str, float]:
    """Return cues overrepresented in toxic texts, each with its log-likelihood ratio against chance."""
    words_df = examples.select(
        "toxic", "weight", F.array_distinct(F.split("text", " ")).alias("words")
    )
    toxic = F.col("toxic").cast("int")
    n_words = F.size("words")
    # Long texts are more likely to contain any word, so compute the base rate over words rather than texts.
    base_rate = words_df.agg(
        F.try_divide(F.sum(toxic * n_words), F.sum(n_words))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return {}

    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("in_toxic", "in_clean", "toxic_weight", "weight")
    ]
    flagged_df = words_df.withColumns(
        {
            "in_toxic": toxic,
            "in_clean": 1 - toxic,
            "toxic_weight": toxic * F.col("weight"),
        }
    )
    word_stats = (
        flagged_df.withColumn("word", F.explode("words"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    stems = (
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in _STEM_LENGTHS
    )
    candidates = F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems))
    cue_stats = (
        word_stats.withColumn("cue", F.explode(candidates))
        .groupBy("cue")
        .agg(*sum_exprs)
    )

    def compute_llr_term(observed_col: str, expected_rate: float) -> Column:
        expected = expected_rate * (F.col("in_toxic") + F.col("in_clean"))
        return F.col(observed_col) * F.ln(F.greatest(observed_col, F.lit(1)) / expected)

    evidence = compute_llr_term("in_toxic", base_rate) + compute_llr_term(
        "in_clean", 1 - base_rate
    )
    is_enriched = F.col("in_toxic") * (1 - base_rate) > F.col("in_clean") * base_rate
    is_precise = F.col("toxic_weight") >= _MIN_PRECISION * F.col("weight")
    selected_cues = cue_stats.filter(
        is_enriched & is_precise & (evidence >= _MIN_EVIDENCE)
    )
    return {
        " " + cue: llr
        for cue, llr in sorted(
            selected_cues.select("cue", evidence.alias("evidence")).collect()
        )
    }


def _build_cue_matcher(cues: list[str]) -> TextFunction:
    """Build a function that returns the matching cue ids and their counts for each deobfuscated text."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for cue_id, cue in enumerate(cues):
        automaton.add_word(cue, cue_id)
    automaton.make_automaton()

    def count_matches(text: str) -> list[tuple[int, int]]:
        return (
            list(Counter(cue_id for _, cue_id in automaton.iter(f" {text} ")).items())
            if cues
            else []
        )

    match_type = pa.struct({"cue": pa.int32(), "count": pa.int32()})
    return lambda texts: pa.array(
        map(count_matches, texts.to_pylist()), pa.list_(match_type)
    )


def _entries(matches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert cue matches to a sparse COO matrix: row indices, cue ids, and capped, log-scaled counts."""
    cue_ids, counts = (column.to_numpy() for column in matches.flatten().flatten())
    return (
        matches.value_parent_indices().to_numpy(),
        cue_ids,
        np.log2(1 + counts.clip(max=_SATURATING_COUNT)),
    )


def _fit_logistic_regression(
    sample: pa.Table, evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression, returning a non-negative weight per cue in `evidence` and the bias."""
    if not len(sample):
        return np.zeros(len(evidence)), -np.inf
    rows, cue_ids, values = _entries(sample["found"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    weights = np.ones(len(evidence))
    bias = np.zeros(1)
    penalties = _L2_PENALTY * (1 + np.exp(_SURE_EVIDENCE - evidence))

    def compute_gradients() -> list[np.ndarray]:
        weights.clip(min=0, out=weights)
        predictions = sigmoid(
            bias + np.bincount(rows, weights[cue_ids] * values, len(sample))
        )
        errors = (predictions - is_toxic) * sample_weights / sample_weights.mean()
        weight_gradients = np.bincount(cue_ids, errors[rows] * values, len(weights))
        return [weight_gradients + penalties * weights, errors.sum(keepdims=True)]

    minimise([weights, bias], compute_gradients, steps=400, rate=0.2)
    return weights, float(bias[0])
