"""Binary storage for token ids, with random access by document.

Each document is a separate zstandard frame. Short frames have too little context to compress well, so
all frames share one dictionary trained on serialized ids. A store is a directory containing:

- `dictionary.zstd`: the compression dictionary
- `shards/NNNNNN.bin`: the dictionary's SHA-256, then concatenated frames, by ascending document id across shards
- `index/`: Parquet, one row per document with its shard, byte offset and size
- `manifest.json`: the id dtype, the end-of-document id, and the dictionary and tokenizer hashes; written last
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundery.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    prepare_text_tasks,
    runs,
    iter_slices,
    text_or_empty,
)
from refundery.llm.tokens import ID_TYPE, Vocabulary
from refundery.llm.training import collect_examples, hash_to_uniform
from refundery.storage.files import Location
from refundery.storage.scratch import materialize

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard int, offset long, n_bytes long"
)
_READ_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class _StoreFormat:
    """Store metadata that tasks need to read or write shards."""

    uri: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def shard(self, shard_id: int) -> tuple[FileSystem, str]:
        return _resolve_file(self.uri, f"shards/{shard_id:06d}.bin")


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    *,
    dictionary_bytes: int = 112 << 10,
    sample_documents: int = 2000,
    level: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each row's full text into a new store at `path`, which must be accessible to all executors.

    A null or empty text produces only the end-of-document id. Null keys sort first, duplicate keys are
    ordered by text hash, other columns are ignored, and empty input produces an empty store.
    The dictionary affects only file size and is trained on at most `sample_documents` documents.
    """
    spark = documents.sparkSession
    store_dir = Location(documents.sparkSession, path)
    if store_dir.exists():
        raise FileExistsError(path)
    prepare_text_tasks(spark)
    texts_df = documents.select(
        F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    id_type = "<u2" if vocabulary.greatest_id() < 2**16 else "<u4"
    samples = _sample_ids(
        texts_df, vocabulary, id_type, sample_documents, 100 * dictionary_bytes
    )
    store = _StoreFormat(
        store_dir.uri(), _train_dictionary(samples, dictionary_bytes, level), id_type
    )
    _create_store(store)

    # Sort before tokenizing, because range partitioning evaluates its input twice.
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    shard_index = materialize(
        sorted_df.mapInArrow(
            partial(_write_shard, store, vocabulary, level), _INDEX_SCHEMA
        )
    )
    # The global window sees only one total per shuffle partition, regardless of the document count.
    totals = shard_index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_starts = totals.withColumn(
        "before", F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    )
    index = shard_index.join(F.broadcast(shard_starts), "shard").withColumn(
        "start", F.col("before") + F.col("start")
    )
    index.select(*shard_index.columns).write.parquet(f"{path}/index")
    manifest = {
        "id_type": id_type,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": store.header.hex(),
        "tokenizer_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
    }
    store_dir.create_file("manifest.json", json.dumps(manifest, indent=2))


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read a store as `(doc_id, start, n_tokens, ids)`, where `start` is the document's global token offset.

    `where` filters the index, so only matching frames are read. Raises an error if the dictionary or
    a shard does not belong to the store, or if a frame is corrupt.
    """
    prepare_text_tasks(spark)
    store_dir = Location(spark, path)
    manifest = json.loads((store_dir / "manifest.json").read_text())
    fs, dictionary_path = _resolve_file(store_dir.uri(), "dictionary.zstd")
    with fs.open_input_file(dictionary_path) as file:
        store = _StoreFormat(store_dir.uri(), file.read(), manifest["id_type"])
    if store.header.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {path} is not the one that its manifest names"
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    filtered_index = index if where is None else index.filter(where)
    # Set the partition count explicitly: Spark would size it by the index, which is far smaller than the frames.
    partitioned_index = filtered_index.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return partitioned_index.sortWithinPartitions("start").mapInArrow(
        partial(_read_frames, store),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_file(uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{uri}/{name}", safe=":/@"))


def _cast_ids(
    ids: pa.Array, source_type: np.dtype | str, target_type: np.dtype | str
) -> pa.Array:
    data, offsets = to_flat_bytes(ids)
    values = data.view(source_type).astype(target_type)
    return from_flat_bytes(
        values, offsets // np.dtype(source_type).itemsize * values.itemsize
    )


def _sample_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_type: str,
    max_documents: int,
    max_bytes: int,
) -> list[bytes]:
    sort_keys = [hash_to_uniform("doc_id"), "doc_id"]
    sampled_keys = (
        documents.select("doc_id").distinct().orderBy(*sort_keys).limit(max_documents)
    )
    ranked_keys = sampled_keys.withColumn(
        "turn", F.row_number().over(Window.orderBy(*sort_keys))
    )
    sample_df = (
        documents.join(F.broadcast(ranked_keys), "doc_id")
        .groupBy("turn")
        .agg(F.min("text").alias("text"))
    )
    encoded_df = materialize(
        sample_df.select("turn", vocabulary.encode("text").alias("ids"))
    )
    ids = collect_examples(encoded_df, F.length("ids"), max_bytes)[
        "ids"
    ].combine_chunks()
    return _cast_ids(ids, ID_TYPE, id_type).to_pylist()


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return b"".join(samples)[-size:].rjust(8, b"\0")


def _create_store(store: _StoreFormat) -> None:
    fs, shards_dir = _resolve_file(store.uri, "shards")
    fs.create_dir(shards_dir)
    with fs.open_output_stream(
        _resolve_file(store.uri, "dictionary.zstd")[1], compression=None
    ) as file:
        file.write(store.dictionary)


def _write_shard(
    store: _StoreFormat,
    vocabulary: Vocabulary,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its index rows, with `start` relative to the shard.

    The temporary file is renamed only once complete, and every attempt writes the same bytes, so the
    write is idempotent if a task fails or is retried.
    """
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_slices(pc.binary_length(batch["text"]).to_numpy())
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encode = vocabulary.encoder()
    start = 0
    dictionary = zstandard.ZstdCompressionDict(store.dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True, write_dict_id=False
    )
    fs, final_path = store.shard(shard_id)
    temp_path = f"{final_path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(store.header)
        for chunk in chain([first_chunk], chunks):
            ids = encode(chunk["text"])
            frames = [
                compressor.compress(document)
                for document in _cast_ids(ids, ID_TYPE, store.id_type).to_pylist()
            ]
            token_offsets, byte_offsets = to_flat_bytes(ids)[
                1
            ] // ID_TYPE.itemsize, sizes_to_offsets([len(frame) for frame in frames])
            index = {
                "doc_id": chunk["doc_id"],
                "start": start + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "shard": np.full(len(chunk), shard_id, np.int32),
                "offset": file.tell() + byte_offsets[:-1],
                "n_bytes": np.diff(byte_offsets),
            }
            file.write(b"".join(frames))
            start += token_offsets[-1]
            yield pa.record_batch(index)
    fs.move(temp_path, final_path)


def _read_frames(
    store: _StoreFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    for entries in (
        batch[rows] for batch in batches for rows in runs(batch["shard"].to_numpy())
    ):
        fs, path = store.shard(entries["shard"][0].as_py())
        with fs.open_input_file(path) as file:
            if file.read(len(store.header)) != store.header:
                raise ValueError(f"{path} was written with another dictionary")
            for chunk in _group_adjacent_frames(entries):
                byte_offsets = sizes_to_offsets(chunk["n_bytes"].to_numpy())
                frames = from_flat_bytes(
                    file.read_at(byte_offsets[-1], chunk["offset"][0].as_py()),
                    byte_offsets,
                ).to_pylist()
                ids = _cast_ids(
                    pa.array(map(decompressor.decompress, frames), pa.binary()),
                    store.id_type,
                    ID_TYPE,
                )
                n_tokens = pa.array(np.diff(to_flat_bytes(ids)[1]) // ID_TYPE.itemsize)
                yield chunk.select(["doc_id", "start"]).append_column(
                    "n_tokens", n_tokens
                ).append_column("ids", ids)


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group one shard's index rows into contiguous byte ranges small enough for a single read."""
    skipped_bytes = (
        entries["offset"].to_numpy()
        - sizes_to_offsets(entries["n_bytes"].to_numpy())[:-1]
    )
    for group in (entries[rows] for rows in runs(skipped_bytes)):
        yield from (
            group[rows]
            for rows in iter_slices(group["n_bytes"].to_numpy(), _READ_BATCH_BYTES)
        )
