"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--root ROOT]

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return rows of `documents` unchanged, preserving the input schema. Empty
input produces empty output. Configuration is in `refundery.llm.recipe`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from refundery.llm import recipe
from refundery.llm.language import filter_by_language
from refundery.llm.mixing import repeat_documents
from refundery.llm.packing import assemble_sequences, pack_pieces
from refundery.llm.simhash import drop_near_duplicates
from refundery.llm.toxicity import drop_toxic
from refundery.session import start_session
from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake
from refundery.storage.scratch import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Keep null and empty texts."""
    inputs = Inputs(spark, sf_dir)
    model = recipe.train_toxicity_model(
        inputs.as_stored("documents"), inputs.as_stored("labels")
    )
    return drop_toxic(docs, model, threshold=recipe.THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, mostly use a script unseen in training, or have no clear language."""
    return filter_by_language(docs, recipe.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Drop rows with a null id."""
    return drop_near_duplicates(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Copies keep the original id."""
    return repeat_documents(docs, recipe.build_weighted_mix(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ids and pack them into training sequences, treating copies separately."""
    return pack_pieces(recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output atomically as Parquet and reading it back.

    If `root` is set, outputs are stored under it as `corpus/<stage>`, and a rerun with the same root skips
    completed stages. Otherwise, they go to shared scratch space and are deleted when the application exits.
    """
    scratch = None if root else scratch_folder(spark)
    lake = Lake(spark, root or scratch.path)
    docs = Inputs(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        stage_table = lake.table(f"corpus/{name}")
        if not stage_table.exists():
            stage_table.create(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    if scratch:
        scratch.remove_at_exit()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="new Parquet folder for the training sequences"
    )
    parser.add_argument(
        "--root",
        help="folder for the results of the stages, from which a stopped run resumes",
    )
    arguments = parser.parse_args()
    placed = run(start_session("corpus-pipeline"), arguments.data_dir, arguments.root)
    assemble_sequences(placed).write.parquet(arguments.output_dir)
