"""Jobs that run the corpus operators on a directory with `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.llm import recipe
from refundery.llm.language import identify_languages
from refundery.llm.licences import scan_licences
from refundery.llm.neighbours import build_index
from refundery.llm.packing import pack_pieces
from refundery.llm.quality import score_quality
from refundery.llm.simhash import group_near_duplicates
from refundery.llm.sketches import BottomK
from refundery.llm.token_files import read_token_files, write_token_files
from refundery.llm.tokens import Vocabulary
from refundery.llm.toxicity import score_toxicity
from refundery.llm.training import HoldoutFold
from refundery.sources.tables import Inputs
from refundery.storage.scratch import scratch_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    documents = _read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        documents,
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest other embeddings by inner product for each id divisible by `query_every`."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and estimated number of distinct shingles."""
    return (
        BottomK()
        .fingerprint(_read_table(spark, data_dir, "documents"))
        .select("doc_id", "sketch", "distinct_shingles")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and score every document."""
    documents = _read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(
        documents, _read_table(spark, data_dir, "labels")
    )
    return _select_predictions(score_quality(documents, model), recipe.QUALITY_FOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, including repeats, to meet each source's target."""
    mix = recipe.build_weighted_mix(_read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token id checksum."""
    pieces = recipe.build_training_pieces(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def file_licences(
    spark: SparkSession, data_dir: str, *, table: str = "files"
) -> DataFrame:
    """Detect each file's declared or inherited licence from a table of `doc_id`, `path` and `text`."""
    return scan_licences(_read_table(spark, data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and predict every document's language."""
    documents = _read_table(spark, data_dir, "documents")
    predictions = identify_languages(documents, recipe.train_language_model(documents))
    return predictions.select(
        "doc_id", recipe.LANGUAGE_FOLD.holds().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and score every document after deobfuscation."""
    documents = _read_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(
        documents, _read_table(spark, data_dir, "labels")
    )
    return _select_predictions(score_toxicity(documents, model), recipe.TOXICITY_FOLD)


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back, and return each document's position, length and checksum.

    If `path` is omitted, the files are written to a scratch directory that is deleted on application exit.
    """
    scratch = None if path else scratch_folder(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 2, tokenizer_dir)
    write_token_files(
        _read_table(spark, data_dir, "documents"), vocabulary, path or scratch.path
    )
    if scratch:
        scratch.remove_at_exit()
    return (
        read_token_files(spark, path or scratch.path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs(spark, data_dir).as_stored(name)


def _select_predictions(
    scored_documents: DataFrame, holdout_fold: HoldoutFold
) -> DataFrame:
    predicted = (F.col("score") >= recipe.THRESHOLD).cast("int").alias("predicted")
    return scored_documents.select(
        "doc_id", holdout_fold.holds().alias("held_out"), "score", predicted
    )
