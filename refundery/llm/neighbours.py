"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
Each block of queries runs against every shard, and the per-shard top results are merged. A task
holds one shard and one query block, both of bounded size.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundery.llm.batches import enumerate_groups, sizes_to_offsets
from refundery.llm.small_world import BATCH_SIZE, NO_NODE, Graph
from refundery.session import make_importable
from refundery.storage.files import Location
from refundery.storage.scratch import materialize

_NODE_SCHEMA = "shard int, dimensions int, node int, vec_ids array<long>, vector {vector_type}, neighbours array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Takes a shard's nodes, its vectors and the queries; yields candidate nodes for one batch of queries at a time.
_CandidateFinder = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index, stored as a table with one row per node.

    Identical vectors within a shard share one node, which holds all their ids. A node's neighbours across
    all layers are stored in one flat array. Queries are validated like indexed vectors; see `build_index`.
    """

    nodes: DataFrame
    shards: int
    degree: int

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = json.dumps({"shards": self.shards, "degree": self.degree})
        Location(self.nodes.sparkSession, path).create_file("index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by `save`."""
        metadata = json.loads(Location(spark, f"{path}/index.json").read_text())
        return cls(spark.read.parquet(f"{path}/nodes"), **metadata)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int | None = None,
        block_rows: int = 50_000,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for up to `k` approximate nearest neighbours per query.

        The vector with the query's own id is excluded. Scores are double-precision inner products of the
        original vectors, with ties broken by the smaller id. A wider `beam` improves recall at a higher
        cost; by default it grows with the square root of the shard size to keep recall stable.
        """
        finder = partial(_search_graph, wanted=2 * k + 1, degree=self.degree, beam=beam)
        return self._nearest(
            _select_valid_vectors(queries, key, vector), k, block_rows, finder
        )

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> float:
        """Return recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""
        ground_truth = self._nearest(
            _select_valid_vectors(queries, key, vector),
            k,
            50_000,
            partial(_scan_shard, wanted=2 * k + 1),
        )
        hits = results.select("query_id", "vec_id", F.lit(True).alias("hit"))
        total, matched = (
            ground_truth.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.count("*"), F.count("hit"))
            .first()
        )
        return matched / total if total else 1.0

    def _nearest(
        self, queries: DataFrame, k: int, block_rows: int, finder: _CandidateFinder
    ) -> DataFrame:
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        make_importable(queries.sparkSession)
        queries = materialize(queries)
        num_blocks = max(1, math.ceil(queries.count() / block_rows))

        def group_by_task(df: DataFrame, shard: Column, block: Column):
            assigned = df.withColumn("shard", shard).withColumn("block", block)
            tasks = assigned.withColumn(
                "task", (F.col("shard") * num_blocks + F.col("block")).cast("int")
            )
            return tasks.repartitionById(self.shards * num_blocks, "task").groupBy(
                "task", "dimensions"
            )

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return _find_shard_top_k(nodes, query_block, k, finder)

        node_groups = group_by_task(
            self.nodes, F.col("shard"), _explode_range(num_blocks)
        )
        query_groups = group_by_task(
            queries,
            _explode_range(self.shards),
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        matches = node_groups.cogroup(query_groups).applyInArrow(
            search_shard, _MATCH_SCHEMA
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    *,
    degree: int = 16,
    beam: int = 64,
    max_shard_rows: int = 50_000,
    key: str = "vec_id",
    vector: str = "embedding",
) -> VectorIndex:
    """Build an index over the valid rows of `vectors`. The `key` column must hold integers.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Duplicate ids are deduplicated by keeping the maximum vector. Only vectors of the
    same dimension are compared. Other columns are ignored, and an empty index returns no matches.
    Shard count and size both grow with the input until each shard holds about `max_shard_rows` rows.
    """
    if degree < 2:
        raise ValueError(f"degree must be at least 2, got {degree}")
    make_importable(vectors.sparkSession)
    num_rows = vectors.count()
    num_shards = max(
        1, math.ceil(num_rows / max_shard_rows), math.ceil(math.sqrt(num_rows / 1000))
    )
    sharded = _select_valid_vectors(vectors, key, vector).withColumn(
        "shard", F.pmod(F.hash("vec_id"), F.lit(num_shards))
    )

    def build_graph(table: pa.Table) -> pa.Table:
        return _build_shard(table, degree, beam)

    schema = _NODE_SCHEMA.format(vector_type=dict(sharded.dtypes)["vector"])
    nodes = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_graph, schema)
    )
    return VectorIndex(materialize(nodes), num_shards, degree)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return valid vectors, deduplicated by id. Single precision is preserved to halve shuffle and storage size."""
    typed = df.select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    if dict(typed.dtypes)["vector"] != "array<float>":
        typed = typed.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _rescale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to single precision, rescaling them so that inner products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    unique_vectors, node_ids = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    vec_ids = table["vec_id"].to_numpy()
    graph = Graph.build(_rescale_to_float32(vectors), degree, beam)
    return pa.table(
        {
            "shard": table["shard"][: len(vectors)],
            "dimensions": table["dimensions"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(node_ids)),
                vec_ids[np.lexsort([vec_ids, node_ids])],
            ),
            "vector": pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()
            ),
            "neighbours": pa.ListArray.from_arrays(graph.offsets, graph.neighbours),
        }
    )


def _search_graph(
    nodes: pa.Table,
    vectors: np.ndarray,
    queries: np.ndarray,
    wanted: int,
    degree: int,
    beam: int | None,
) -> Iterator[np.ndarray]:
    neighbours = nodes["neighbours"].combine_chunks()
    graph = Graph(
        _rescale_to_float32(vectors),
        sizes_to_offsets(neighbours.value_lengths().to_numpy()),
        neighbours.flatten().to_numpy(),
        degree,
    )
    beam = max(wanted, beam or 64 + math.isqrt(2 * len(vectors)))
    for start in range(0, len(queries), BATCH_SIZE):
        yield graph.search(
            _rescale_to_float32(queries[start : start + BATCH_SIZE], axis=1), beam
        )[:, :wanted]


def _scan_shard(
    nodes: pa.Table, vectors: np.ndarray, queries: np.ndarray, wanted: int
) -> Iterator[np.ndarray]:
    id_order = np.argsort(pc.list_element(nodes["vec_ids"], 0).to_numpy())
    for start in range(0, len(queries), 32):
        scores = (queries[start : start + 32] @ vectors.T)[:, id_order]
        yield id_order[np.argsort(-scores, axis=1, kind="stable")[:, :wanted]]


def _find_shard_top_k(
    nodes: pa.Table, query_block: pa.Table, k: int, finder: _CandidateFinder
) -> pa.Table:
    """Rerank the finder's candidates by exact score and return the top `k` ids per query."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(nodes) or not len(query_block):
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    query_block = query_block.sort_by("vec_id")
    vectors = _to_matrix(nodes).astype(np.float64)
    queries = _to_matrix(query_block).astype(np.float64)
    ids_by_node = nodes["vec_ids"].combine_chunks()
    query_ids = query_block["vec_id"].to_numpy()
    flat_ids = ids_by_node.flatten().to_numpy()
    id_counts = ids_by_node.value_lengths().to_numpy()
    id_offsets = sizes_to_offsets(id_counts)
    matches = []
    batch_start = 0
    for candidates in finder(nodes, vectors, queries):
        query_rows = np.nonzero(candidates != NO_NODE)[0]
        node_ids = candidates[candidates != NO_NODE]
        # Sum left to right so that identical vectors get identical scores in every shard, preserving ties.
        scores = np.cumsum(
            queries[batch_start + query_rows] * vectors[node_ids], axis=1
        )[:, -1]
        pair_indices, positions = enumerate_groups(
            np.minimum(id_counts[node_ids], k + 1)
        )
        query_rows = query_rows[pair_indices]
        vec_ids = flat_ids[id_offsets[node_ids[pair_indices]] + positions]
        scores = scores[pair_indices]
        order = np.lexsort([vec_ids, -scores, query_rows])
        order = order[vec_ids[order] != query_ids[batch_start + query_rows[order]]]
        top_k = order[enumerate_groups(np.bincount(query_rows[order]))[1] < k]
        matches.append(
            pa.record_batch(
                [
                    query_ids[batch_start + query_rows[top_k]],
                    vec_ids[top_k],
                    scores[top_k],
                ],
                schema=schema,
            )
        )
        batch_start += len(candidates)
    return pa.Table.from_batches(matches)
