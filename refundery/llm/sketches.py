"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the sorted array of a text's `k` smallest distinct shingle hashes, which is a uniform sample
of its shingles. A sketch with fewer than `k` hashes covers every shingle, so its estimates are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.arrays import let

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds, merges and compares bottom-k sketches. Only sketches with the same settings are compatible.

    Estimates have a relative error of about `1 / sqrt(k)`. A null sketch is treated as empty.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.part_shingles < 1:
            raise ValueError(
                f"k must be at least 2 and the other sizes at least 1, got {self}"
            )

    def fingerprint(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the `sketch` and `distinct_shingles` columns. Duplicate rows are preserved."""
        sketched_df = documents.withColumn("sketch", self.sketch(text))
        return sketched_df.withColumn(
            "distinct_shingles", self.distinct_count("sketch")
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, lowercased and split into words on ASCII whitespace.

        A null or blank text has an empty sketch, and a text shorter than a shingle counts as one
        shingle. The text is sketched in chunks of `part_shingles` that are then merged, which keeps
        sets and sorts small for long texts without affecting the result.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        return self._least(
            let(words, lambda bound_words: F.flatten(self._part_sketches(bound_words)))
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Merge `sketches` into a sketch of the union of their shingle sets."""
        return self._least(F.concat(*map(_or_empty, sketches)))

    def merge_by(
        self, df: DataFrame, keys: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Merge sketches grouped by `keys`, including null keys, e.g. page sketches into one per book.

        Each task emits only its `k` smallest distinct hashes per key, so hot keys add no extra cost.
        """
        hashes = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= self.k)
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("key.*", F.col("hashes").alias(sketch))

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash space the sketch spans."""
        size = F.size(_or_empty(sketch))
        fraction = (self._horizon(sketch).cast("double") + 2.0**63 + 1) / 2.0**64
        return F.when(size < self.k, size.cast("double")).otherwise(
            F.greatest(size, (self.k - 1) / fraction)
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        intersection_size = _intersection_size(left, right)
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`.

        Returns 1 for an empty query, and null if the reference is so much larger that none of the
        query's hashes fall within the range its sketch covers.
        """
        fraction = F.try_divide(
            _intersection_size(query, reference), self._comparable(query, reference)
        )
        return F.when(F.size(_or_empty(query)) == 0, 1.0).otherwise(fraction)

    def _least(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _part_sketches(self, words: Column) -> Column:
        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + offset) for offset in range(self.shingle_words))
            )

        def sketch_chunk(chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (self.part_shingles - 1), last_start)
            )
            return self._least(F.transform(starts, hash_shingle))

        chunk_sketches = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(self.part_shingles)), sketch_chunk
        )
        return F.when(F.size(words) > 0, chunk_sketches).otherwise(F.array())

    def _horizon(self, sketch: Column | str) -> Column:
        """Return the threshold up to which the sketch contains every shingle hash of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, sketch: Column | str, other: Column | str) -> Column:
        """Count the hashes in `sketch` at or below the threshold of `other`, where membership is known."""
        hashes = _or_empty(sketch)
        return let(
            self._horizon(other),
            lambda threshold: F.size(
                F.filter(hashes, lambda value: value <= threshold)
            ),
        )


def to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _or_empty(sketch: Column | str) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return F.size(F.array_intersect(_or_empty(left), _or_empty(right)))
