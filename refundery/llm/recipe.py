"""Corpus preparation settings shared by the standalone jobs and the pipeline.

Each classifier holds out a fixed fold of the documents from training, so that every run can
evaluate its model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.llm.language import LanguageModel, fit_languages
from refundery.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    assign_cyclic_weights,
)
from refundery.llm.packing import split_into_pieces
from refundery.llm.quality import QualityModel, fit_quality
from refundery.llm.tokens import Vocabulary
from refundery.llm.toxicity import ToxicityModel, fit_toxicity
from refundery.llm.training import HoldoutFold

QUALITY_FOLD = HoldoutFold(fold=0, folds=5)
LANGUAGE_FOLD = HoldoutFold(fold=1, folds=3)
TOXICITY_FOLD = HoldoutFold(fold=2, folds=4)
THRESHOLD = 0.3

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

SEQUENCE_TOKENS = 2048


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on `labels.quality`, excluding its holdout fold."""
    return fit_quality(documents, QUALITY_FOLD.training_labels(labels, "quality"))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language classifier on `documents.lang`, excluding its holdout fold."""
    return fit_languages(documents, LANGUAGE_FOLD.training_labels(documents, "lang"))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on `labels.toxic`, excluding its holdout fold."""
    return fit_toxicity(documents, TOXICITY_FOLD.training_labels(labels, "toxic"))


def build_weighted_mix(documents: DataFrame) -> DataFrame:
    """Compute copies per document for a mix with the input's word count, assigning source weights round-robin."""
    sizes = compute_document_sizes(documents)
    return mix_sources(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        share=1.0,
        max_copies=MAX_COPIES,
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence, each with a checksum."""
    pieces = split_into_pieces(
        documents,
        Vocabulary.load("word_bpe_49k.json", 0, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
