"""Test word-by-word encoding against the reference tokenizers, and token file round trips."""

import hashlib
import json
import random
from functools import partial
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from refundery.llm import token_files
from refundery.llm.batches import SegmentRewriter, to_flat_bytes
from refundery.llm.token_files import read_token_files, write_token_files
from refundery.llm.tokens import Vocabulary
from refundery.session import temporary_settings
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    with_conflicting_columns,
    words,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé7'.!_<| \n\r\t\x1c\x85\xa0\u0301\u0338\u2003\u3000Σİ語",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = Vocabulary.load(request.param, 9)
    return vocabulary.encoder(), Tokenizer.from_str(vocabulary.definition)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(encoders, texts):
    encode, tokenizer = encoders
    assert encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text, 9) for text in texts
    ]


def test_trailing_whitespace_encoding_is_independent_of_next_text(encoders):
    encode, tokenizer = encoders
    texts = ["", "\n\n", "a", "end.\n\n", "", "b\n\n", ".", "c\n\n", ""]
    expected = [reference_token_ids(tokenizer, text, 9) for text in texts]
    for start in range(len(texts)):
        assert encode(pa.array(texts)[start:]).to_pylist() == expected[start:]


def test_encodes_full_text_when_tokenizer_does_not_split_punctuation():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "end": 1, "end.": 2, ".": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    (ids,) = (
        Vocabulary(tokenizer.to_str(), 7)
        .encoder()(pa.array(["end. end ."]))
        .to_pylist()
    )
    assert np.frombuffer(ids, "<u4").tolist() == [2, 1, 3, 7]


@pytest.mark.parametrize("memory_bytes", [0, 3000, 10**7])
def test_segment_cache_avoids_recomputation_without_changing_output(memory_bytes):
    rng, converted_segments = random.Random(0), []

    def to_uppercase(segments: pa.Array) -> pa.Array:
        converted_segments.extend(segments.to_pylist())
        return pc.utf8_upper(segments.cast(pa.string())).cast(pa.binary())

    rewrite = SegmentRewriter(to_uppercase, memory_bytes)
    for _ in range(6):
        texts = pa.array(
            ["skipped", "", *(" ".join(words(rng, 80)) for _ in range(3))]
        )[1:]
        rewritten = rewrite(texts, np.flatnonzero(to_flat_bytes(texts)[0] == ord(" ")))
        assert rewritten.cast(pa.string()).to_pylist() == [
            text.upper() for text in texts.to_pylist()
        ]
    assert (len(converted_segments) == len(set(converted_segments))) == (
        memory_bytes == 10**7
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", 2)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return make_edge_case_rows() + [
        (doc_id, prose(rng, 2)) for doc_id in rng.sample(range(100, 10_000), 400)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, vocabulary, rows) -> Path:
    path = tmp_path_factory.mktemp("tokens") / "a store"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(make_df(spark, rows)),
            vocabulary,
            str(path),
            dictionary_bytes=8192,
        )
    return path


def test_token_ids_round_trip_in_document_order(spark, store, vocabulary, rows):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    actual = sorted(
        collect_sorted(read_token_files(spark, str(store))), key=lambda row: row[1]
    )
    assert sort_rows((row[0], row[3]) for row in actual) == sort_rows(
        (doc_id, reference_token_ids(tokenizer, text, 2)) for doc_id, text in rows
    )
    assert [row[0] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[1] for row in actual] == [
        0,
        *accumulate(len(row[3]) // 4 for row in actual[:-1]),
    ]
    assert all(n_tokens == len(ids) // 4 for _, _, n_tokens, ids in actual)
    assert (
        len(list(store.glob("shards/*"))) == len(list(store.glob("shards/*.bin"))) > 1
    )


def test_document_decompresses_from_only_its_frame_and_dictionary(spark, store, rows):
    predicate = F.col("doc_id").isin(rows[-1][0], rows[-9][0], 3)
    documents = {
        row[0]: row[3]
        for row in collect_sorted(read_token_files(spark, str(store), predicate))
    }
    entry = (
        spark.read.parquet(str(store / "index"))
        .filter(F.col("doc_id") == rows[-1][0])
        .first()
    )
    shard = (store / f"shards/{entry.shard:06d}.bin").read_bytes()
    dictionary = (store / "dictionary.zstd").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    token_bytes = decompressor.decompress(
        shard[entry.offset : entry.offset + entry.n_bytes]
    )
    assert (
        len(documents) == 3
        and np.frombuffer(token_bytes, "<u2").astype("<u4").tobytes()
        == documents[entry.doc_id]
    )
    assert entry.n_bytes < 0.8 * len(
        zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
    )
    manifest = json.loads((store / "manifest.json").read_text())
    assert (
        shard[:32].hex()
        == hashlib.sha256(dictionary).hexdigest()
        == manifest["dictionary_sha256"]
    )


def test_shard_write_is_atomic_and_idempotent(tmp_path, vocabulary, monkeypatch):
    monkeypatch.setattr(
        token_files.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    store_format = token_files._StoreFormat(tmp_path.as_uri(), b"any dictionary", "<u2")
    token_files._create_store(store_format)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": ["some text"]})
        for doc_id in range(3)
    ]
    write_shard = partial(token_files._write_shard, store_format, vocabulary, 3)

    next(write_shard(iter(batches)))
    assert not list(tmp_path.glob("shards/*.bin"))
    first, second = (
        (
            list(write_shard(iter(batches))),
            (tmp_path / "shards/000007.bin").read_bytes(),
        )
        for _ in range(2)
    )
    assert first == second


def test_write_fails_if_store_exists(spark, store, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, []), vocabulary, str(store))


def test_32_bit_ids_round_trip_and_mismatched_files_are_rejected(
    spark, store, tmp_path, vocabulary
):
    path = tmp_path / "wide"
    write_token_files(
        make_df(spark, [(1, None)]),
        Vocabulary(vocabulary.definition, 70_000),
        str(path),
    )
    assert collect_sorted(read_token_files(spark, str(path))) == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ]
    next(path.glob("shards/*.bin")).write_bytes(
        next(store.glob("shards/*.bin")).read_bytes()
    )
    with pytest.raises(Exception, match="another dictionary"):
        read_token_files(spark, str(path)).collect()
    (path / "dictionary.zstd").write_bytes((store / "dictionary.zstd").read_bytes())
    with pytest.raises(ValueError, match="manifest"):
        read_token_files(spark, str(path))


def test_empty_input_creates_empty_store(spark, tmp_path, vocabulary):
    write_token_files(make_df(spark, []), vocabulary, str(tmp_path / "empty"))
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()
