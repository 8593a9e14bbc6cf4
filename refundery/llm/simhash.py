"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` differ in at most `d` of their 8 bytes, so they match in at
least `8 - d` byte positions. The index keys posting lists by position and byte value. Within a list,
matching bytes are counted for each pair, and only pairs that reach this minimum are compared bitwise.

A posting list for a single byte would hold 1/256 of the corpus, so lists are keyed by two byte
positions, and oversized lists are split by two more. No pair is missed, because the `k`-th matching
byte of a near-duplicate pair is always among the first `k + d` positions. A list keyed by `8 - d`
bytes cannot exceed `256 ** d` fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from refundery.llm.batches import map_texts
from refundery.operators.graph import connected_components
from refundery.operators.joins import skew_join
from refundery.session import make_importable
from refundery.storage.scratch import materialize

_FINGERPRINT_BYTES = 8
_BYTES_PER_SPLIT = 2
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words forms one shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(raw, shingle_words)
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, "long", lambda: compute_fingerprints)


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum id
    in the connected component. Null and empty texts form a group like any other. A row with a null id
    joins its group but cannot supply the group's id, so a group of only such rows has a null `component_id`.
    Other columns are ignored, and empty input yields empty output.
    """
    hashed = materialize(
        documents.select(
            F.col(key).alias("doc_id"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    unique_fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(
        link_fingerprints(unique_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = materialize(
        unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = skew_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("least_id").alias("component_id")),
        ["root"],
    )
    return skew_join(hashed, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with a null id are dropped. Rows with the same id are deduplicated by keeping the text that sorts first.
    """
    groups = group_near_duplicates(
        documents,
        shingle_words=shingle_words,
        max_distance=max_distance,
        key=key,
        text=text,
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    excluded_ids = materialize(id_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    unique_documents = documents.filter(F.col(key).isNotNull()).join(
        excluded_ids, documents[key] == excluded_ids["doc_id"], "anti"
    )
    duplicate_canonical_ids = excluded_ids.filter("leads").select("doc_id")
    if duplicate_canonical_ids.isEmpty():
        return unique_documents
    keyed_rows = documents.select(
        F.col(key).alias("doc_id"),
        F.struct(text).alias("order"),
        F.struct("*").alias("row"),
    )
    deduplicated = (
        skew_join(keyed_rows, duplicate_canonical_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.min_by("row", "order").alias("row"))
    )
    return unique_documents.union(deduplicated.select("row.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, split_threshold: int = 256
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint` values that preserve the near-duplicate components.

    Each task reduces its near-duplicate pairs to a spanning forest, so the edge count of a dense group is
    linear in its size. Posting lists longer than `split_threshold` are split; this affects only performance.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must leave a shared byte, so lie between 0 and 7, got {max_distance}"
        )
    make_importable(fingerprints.sparkSession)
    postings = (
        _build_byte_index(fingerprints, max_distance, split_threshold)
        .repartition("list")
        .sortWithinPartitions("list")
    )
    return postings.mapInArrow(
        partial(_find_edges_in_posting_lists, max_distance=max_distance),
        "a long, b long",
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _build_byte_index(
    fingerprints: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Build `(list, fingerprint)` postings such that every near-duplicate pair shares at least one posting list."""
    max_depth = _FINGERPRINT_BYTES - max_distance
    postings = fingerprints.select(
        "fingerprint", F.lit(-1).alias("position"), F.lit(0).cast("long").alias("mask")
    )
    short_lists = []
    for depth in range(1, max_depth + 1):
        postings = _with_next_byte(postings, last_position=depth - 1 + max_distance)
        if depth == max_depth or depth % _BYTES_PER_SPLIT:
            continue
        long_lists = materialize(
            postings.groupBy("list")
            .count()
            .filter(F.col("count") > split_threshold)
            .select("list")
        )
        if long_lists.isEmpty():
            break
        short_lists.append(skew_join(postings, long_lists, ["list"], "anti"))
        postings = materialize(skew_join(postings, long_lists, ["list"], "semi"))
    return reduce(DataFrame.unionByName, short_lists, postings).select(
        "list", "fingerprint"
    )


def _with_next_byte(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each posting's key by one byte, emitting a row per position that could hold the next matching byte."""
    byte_mask = F.call_function(
        "shiftleft", F.lit(255).cast("long"), 8 * F.col("position")
    )
    return (
        postings.withColumn(
            "position",
            F.explode(F.sequence(F.col("position") + 1, F.lit(last_position))),
        )
        .withColumn("mask", F.col("mask").bitwiseOR(byte_mask))
        .withColumn(
            "list", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
    )


def _find_edges_in_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for list_ids, fingerprints in _iter_complete_posting_lists(batches):
        yield pa.record_batch(
            _build_spanning_forest(
                _find_close_pairs(list_ids, fingerprints, max_distance)
            ),
            names=["a", "b"],
        )


def _iter_complete_posting_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted postings into two-row arrays so that no posting list spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_list_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_list_start]
        pending = pending[:, last_list_start:]
    yield pending


def _find_close_pairs(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find near-duplicate pairs by filtering on matching byte count, then verifying the Hamming distance.

    Vectorized across all posting lists by comparing postings at offsets 1, 2, and so on.
    """
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(list_ids))
    for offset in range(1, len(list_ids)):
        left = left[left + offset < len(list_ids)]
        left = left[list_ids[left] == list_ids[left + offset]]
        if not len(left):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append([fingerprints[verified], fingerprints[verified + offset]])
    return np.hstack(pairs)


def _build_spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Return the non-root nodes of `pairs` and their roots, where a root is its component's minimum node."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
