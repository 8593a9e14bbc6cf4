"""Exact Jaccard similarity self-join using prefix filtering.

With tokens sorted by ascending frequency, two similar sets must share tokens in their prefixes
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only those sets are
compared, so a token present in nearly every set generates no candidate pairs. Identical sets are
deduplicated before comparison, so duplicates only add the cost of emitting their pairs.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.operators.groups import with_exclusive_running_sum
from refundery.operators.joins import fan_out_join, skew_join, repartition_fixed
from refundery.storage.scratch import materialize

# A set is small if it can match a set of at most this many tokens. The small- and large-set paths are both exact.
_MAX_SMALL_SET_TOKENS = 96


def find_similar_pairs(
    members: DataFrame, threshold: float, signature_tokens: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least `threshold`.

    `members` has one row per set `id` and string `token`. The result has `id_a` < `id_b`, the
    intersection size `shared`, the union size `combined`, and their ratio `similarity`.

    `signature_tokens` is the number of rare tokens two sets must share to become a candidate pair.
    It never affects the result. Increase it for small vocabularies, where no single token is rare.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    ratio = Fraction(threshold).limit_denominator(10_000)
    members = materialize(members.select("id", "token"))
    # Identify duplicate sets by size and two independent XOR checksums, without collecting their tokens.
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "token")) for seed in (1, 2))
    ).alias("digest")
    sets = members.groupBy("id").agg(digest, F.count("*").alias("size"))
    distinct_sets = materialize(
        sets.groupBy("digest", "size").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    members_with_size = skew_join(members, distinct_sets.select("id", "size"), ["id"])
    token_stats = skew_join(
        members_with_size, members.groupBy("token").count(), ["token"]
    )
    is_small = _ceil_fraction(F.col("size"), ratio) <= _MAX_SMALL_SET_TOKENS
    all_small, has_duplicates = distinct_sets.agg(
        F.count_if(~is_small) == 0, F.max("copies") > 1
    ).first()
    pairs = _find_small_set_pairs(token_stats.filter(is_small), ratio, signature_tokens)
    if not all_small:
        pairs = pairs.unionByName(
            _find_large_set_pairs(
                token_stats.filter(F.col("size") > _MAX_SMALL_SET_TOKENS), ratio
            )
        )
    if has_duplicates:
        pairs = _expand_duplicate_sets(pairs, sets, distinct_sets)
    return pairs.withColumn("similarity", F.col("shared") / F.col("combined"))


def _find_small_set_pairs(
    token_stats: DataFrame, ratio: Fraction, signature_tokens: int
) -> DataFrame:
    """Find similar pairs among sets small enough to collect into one array each."""
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    token_arrays = materialize(
        repartition_fixed(token_stats, "id")
        .groupBy("id", "size")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    pairs = _generate_candidate_pairs(
        lambda overlap: _generate_signatures(
            repartition_fixed(token_arrays, "id"), overlap, signature_tokens
        ),
        ratio,
    )
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            token_arrays.select("id", "tokens").toDF(f"id_{side}", f"tokens_{side}"),
            [f"id_{side}"],
        )
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("bigint")
    return _filter_by_threshold(pairs.withColumn("shared", intersection_size), ratio)


def _find_large_set_pairs(token_stats: DataFrame, ratio: Fraction) -> DataFrame:
    """Find similar pairs that include a large set. Keeps one row per token to support sets of any size."""
    tokens = materialize(
        with_exclusive_running_sum(
            token_stats, ["id"], ["count", "token"], F.lit(1), "rarer"
        )
    )
    signatures = tokens.withColumns(
        {
            "signature": F.xxhash64("token"),
            "best_overlap": F.col("size") - F.col("rarer"),
        }
    )
    candidates = _generate_candidate_pairs(
        lambda overlap: signatures.filter(F.col("best_overlap") >= overlap), ratio
    )
    pairs = materialize(
        candidates.filter(
            _ceil_fraction(F.col("size_b"), ratio) > _MAX_SMALL_SET_TOKENS
        )
    )
    smaller_set_tokens = fan_out_join(
        pairs, tokens.select("id", "token").toDF("id_a", "token"), "id_a"
    )
    shared_tokens = skew_join(
        smaller_set_tokens,
        tokens.select("id", "token").toDF("id_b", "token"),
        ["id_b", "token"],
    )
    return _filter_by_threshold(
        shared_tokens.groupBy(*pairs.columns).agg(F.count("*").alias("shared")), ratio
    )


def _generate_candidate_pairs(
    get_signatures: Callable[[Column], DataFrame], ratio: Fraction
) -> DataFrame:
    """Pair a smaller set `a` with a larger `b` if they share a prefix signature and can still meet the threshold.

    `get_signatures` returns the signatures each set needs for a given minimum overlap.
    """
    size = F.col("size")

    def build_join_side(suffix: str, min_overlap: Column) -> DataFrame:
        columns = (
            F.col(column).alias(f"{column}_{suffix}")
            for column in ("id", "size", "best_overlap")
        )
        return get_signatures(min_overlap).select("signature", *columns)

    matches = fan_out_join(
        build_join_side("a", _min_overlap(size, size, ratio)),
        build_join_side("b", _ceil_fraction(size, ratio)),
        "signature",
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    in_size_order = (size_a < size_b) | (
        (size_a == size_b) & (F.col("id_a") < F.col("id_b"))
    )
    can_meet_threshold = F.least("best_overlap_a", "best_overlap_b") >= _min_overlap(
        size_a, size_b, ratio
    )
    return (
        matches.filter(can_meet_threshold & in_size_order)
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )


def _generate_signatures(
    token_arrays: DataFrame, min_overlap: Column, length: int
) -> DataFrame:
    """Hash every combination of `length` tokens that could be the first ones shared with a similar set.

    `best_overlap` is the upper bound on the overlap, reached if all later tokens also match. Sets are
    padded with nulls, treated as tokens common to all sets, so sets smaller than `length` get a signature.
    """
    max_mismatches = (F.col("size") - min_overlap).cast("int")
    padded_tokens = F.concat(
        "tokens", F.array_repeat(F.lit(None).cast("string"), length - 1)
    )
    signatures = token_arrays.withColumns(
        {
            "tokens": padded_tokens,
            "spare": max_mismatches,
            "position": F.lit(0),
            "signature": F.lit(length).cast("bigint"),
        }
    )
    for token_no in range(1, length + 1):
        next_positions = F.sequence(F.col("position") + 1, F.col("spare") + token_no)
        signatures = signatures.withColumn(
            "position", F.explode(next_positions)
        ).withColumn(
            "signature",
            F.xxhash64("signature", F.element_at("tokens", F.col("position"))),
        )
    return signatures.select(
        "id",
        "size",
        "signature",
        (length + F.col("size") - F.col("position")).alias("best_overlap"),
    )


def _filter_by_threshold(pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep pairs whose `shared` count meets the threshold, put the lower id first, and add the union size `combined`."""
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    intersection_size = F.col("shared")
    return pairs.filter(
        intersection_size >= _min_overlap(size_a, size_b, ratio)
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        intersection_size,
        (size_a + size_b - intersection_size).alias("combined"),
    )


def _expand_duplicate_sets(
    pairs: DataFrame, sets: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Expand pairs of `distinct_sets` to pairs of all `sets`, including pairs of identical sets."""
    id_mapping = skew_join(
        sets.withColumnRenamed("id", "copy"), distinct_sets, ["digest", "size"]
    )
    copies = materialize(id_mapping.select("id", "copy"))
    pairs = pairs.union(
        distinct_sets.filter(F.col("copies") > 1).select("id", "id", "size", "size")
    )
    for side in ("a", "b"):
        pairs = fan_out_join(
            copies.toDF(f"id_{side}", side), materialize(pairs), f"id_{side}"
        )
    unique_pairs = pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "shared",
        "combined",
    )


def _min_overlap(size_a: Column, size_b: Column, ratio: Fraction) -> Column:
    return _ceil_fraction(size_a + size_b, ratio / (1 + ratio))


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    return F.ceil(size.cast("bigint") * ratio.numerator / ratio.denominator)
