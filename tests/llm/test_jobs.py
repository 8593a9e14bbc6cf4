"""Tests for the jobs on the sample tables, and for the pipeline on a synthetic corpus with known bad records."""

import random
import zlib
from collections import Counter
from importlib.resources import files
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from refundery import cli
from refundery.catalog import discover_jobs
from refundery.llm import jobs
from refundery.llm.packing import assemble_sequences
from refundery.llm.tokens import Vocabulary
from refundery.storage.scratch import materialize
from tests.compare import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    reference_token_ids,
    reference_simhash,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def held_out_accuracy(
    spark,
    sample_dir: str,
    predictions_df,
    table: str,
    label_col: str,
    prediction_col: str,
) -> float:
    labels_df = spark.read.parquet(f"{sample_dir}/{table}.parquet").select(
        "doc_id", label_col
    )
    rows = predictions_df.join(labels_df, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    is_correct = [
        row[label_col] == row[prediction_col]
        for row in rows
        if row.held_out and row[label_col] is not None
    ]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize(
    ("job", "table", "label", "predicted", "least"),
    [
        (jobs.quality_scores, "labels", "quality", "predicted", 0.97),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.94),
        (jobs.document_languages, "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_classifiers_meet_minimum_held_out_accuracy(
    spark, sample_dir, job, table, label, predicted, least
):
    assert (
        held_out_accuracy(
            spark, sample_dir, job(spark, sample_dir), table, label, predicted
        )
        >= least
    )


def test_nearest_neighbours_match_brute_force_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], map(np.array, table["embedding"])))
    neighbours = jobs.nearest_neighbours(spark, sample_dir).collect()
    assert Counter(row.query_id for row in neighbours) == {
        vec_id: 20 for vec_id in vectors if vec_id % 20 == 0
    }
    hits = 0
    for row in neighbours:
        scores = {
            vec_id: vector @ vectors[row.query_id]
            for vec_id, vector in vectors.items()
            if vec_id != row.query_id
        }
        assert row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
        hits += scores[row.vec_id] >= sorted(scores.values())[-20]
    assert hits >= 0.98 * len(neighbours)


def test_source_mix_targets_match_sql_and_are_met_within_tolerance(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    sql = (files("refundery.llm") / "sql" / "source_targets.sql").read_text(
        encoding="utf-8"
    )
    sources_df = (
        jobs.source_mix(spark, sample_dir)
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
    )
    actual = sorted(collect_sorted(sources_df))
    assert [row[:3] for row in actual] == [
        pytest.approx(row) for row in sorted(connection.sql(sql).fetchall())
    ]
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for *_, target, sampled_size in actual
    )


@pytest.mark.parametrize("job", discover_jobs(jobs))
def test_every_job_has_cli_command_and_readme_entry(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"], discover_jobs(jobs))
    assert job in capsys.readouterr().out
    assert f"`{job}`" in (Path(jobs.__file__).parent / "README.md").read_text(
        encoding="utf-8"
    )


def write_corpus(
    spark, data_dir: Path, documents: list[tuple], labels: list[tuple]
) -> str:
    with_conflicting_columns(make_df(spark, documents, DOCUMENTS_SCHEMA)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_digests_of_edge_case_documents_match_python_reference(spark, tmp_path):
    texts = {
        doc_id: text for doc_id, text in make_edge_case_rows(3000) if doc_id is not None
    }
    data_dir = write_corpus(
        spark, tmp_path, [(*row, None, None) for row in texts.items()], []
    )
    fingerprints = dict(
        collect_sorted(
            jobs.simhash_groups(spark, data_dir).select("doc_id", "fingerprint")
        )
    )
    assert fingerprints == {
        doc_id: f"{reference_simhash(text) % 2**64:016x}"
        for doc_id, text in texts.items()
    }

    def tokenize_texts(file_name: str, eos_id: int) -> dict[int, bytes]:
        tokenizer = Tokenizer.from_str(Vocabulary.load(file_name, eos_id).definition)
        return {
            doc_id: reference_token_ids(tokenizer, texts[doc_id], eos_id)
            for doc_id in sorted(texts)
        }

    ids_by_doc = tokenize_texts("byte_bpe_50k.json", 2)
    starts = accumulate((len(ids) // 4 for ids in ids_by_doc.values()), initial=0)
    expected_export = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert sorted(collect_sorted(jobs.token_export(spark, data_dir))) == expected_export
    expected_pieces = [
        (
            doc_id,
            byte_offset // 4,
            zlib.crc32(ids[byte_offset : byte_offset + 4 * 2048]),
        )
        for doc_id, ids in tokenize_texts("word_bpe_49k.json", 0).items()
        for byte_offset in range(0, len(ids), 4 * 2048)
    ]
    assert (
        sorted(
            collect_sorted(
                jobs.packed_pieces(spark, data_dir).select(
                    "doc_id", "start", "ids_crc32"
                )
            )
        )
        == expected_pieces
    )


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 60
    clean = [
        (n, prose(rng, 6, lang), lang, ["hot", "hot", "b", None][n % 4])
        for n, lang in enumerate(languages)
    ]
    clean += [(190, prose(rng, 400), None, "hot")]
    toxic = [(200 + n, f"{prose(rng)} nitwit", "south", "b") for n in range(40)]
    obfuscated = [(300, f"{prose(rng)} n 1 t w 1 t", "south", "b")]
    unknown_language = [
        (400, None, "south", "b"),
        (401, "", None, None),
        (402, "1234 ++", "east", "b"),
    ]
    unknown_language += [(403, "καλι μερα λογο " * 20, None, "b")]
    duplicates = [
        clean[0],
        (500, clean[1][1], "south", "b"),
        (501, clean[1][1].replace(" ", "  "), "south", "b"),
    ]
    duplicates += [(None, prose(rng), "south", "b")]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + obfuscated + unknown_language + duplicates,
        labels,
    )

    docs_df, results = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()

    def count_doc_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_doc_ids(results["toxicity"]) == count_doc_ids(
        clean + unknown_language + duplicates
    )
    assert count_doc_ids(results["language_id"]) == count_doc_ids(clean + duplicates)
    assert count_doc_ids(results["near_dedup"]) == count_doc_ids(clean)
    total = sum(len(row[1].split()) for row in clean)
    sampled_words = Counter()
    for row in results["mixing"]:
        sampled_words[row.source] += len(row.text.split())
    cap = 3 * sum(len(row[1].split()) for row in clean if row[3] == "b")
    assert sampled_words == pytest.approx(
        {"b": cap, "hot": (total - cap) * 2 / 3, None: (total - cap) / 3}, rel=0.03
    )
    assert count_doc_ids(
        row for row in results["packing"] if row.piece == 0
    ) == count_doc_ids(results["mixing"])

    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json", 0).definition)
    ids_by_doc = {
        row.doc_id: reference_token_ids(tokenizer, row.text, 0)
        for row in results["near_dedup"]
    }
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(docs_df).collect()
    }
    assert sum(map(len, sequences.values())) == sum(
        len(ids_by_doc[row.doc_id]) for row in results["mixing"]
    )
    for row in results["packing"]:
        expected = ids_by_doc[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == expected
        )


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(
    spark, tmp_path, lake, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, [], [])
    packed_df = corpus_pipeline.run(spark, data_dir, lake.root)
    assert packed_df.isEmpty() and packed_df.columns[-2:] == ["sequence_id", "offset"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, lake.root).columns == packed_df.columns
