"""Cluster taxpayers by the credit type distribution of their claims."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from refundery.operators.groups import with_exclusive_running_sum
from refundery.operators.joins import skew_join
from refundery.plans.claims import current_claims
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

MIN_CLAIMS = 5

# K-means can converge to a poor local optimum, so keep the best of several runs.
_NUM_KMEANS_RUNS = 3


def segment_taxpayers(
    served: DataFrame, lake: Lake, num_segments: int, seed: int
) -> DataFrame:
    """Return each taxpayer's k-means `segment` and Euclidean `distance` from the segment centroid.

    Segment sizes and centroids are saved to `models/taxpayer_segments`.
    """
    shares = materialize(_compute_credit_type_shares(served))
    clustered = materialize(
        shares.join(_assign_clusters(shares, num_segments, seed), "cnpj")
    )
    segment_sizes = clustered.groupBy("segment").agg(
        F.count_distinct("cnpj").alias("taxpayers")
    )
    totals = (
        clustered.groupBy("segment", "tipo_credito")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
    )
    mean_share = (F.col("total") / F.col("taxpayers")).alias("mean_share")
    centroids = lake.save(
        "models/taxpayer_segments",
        totals.select("segment", "taxpayers", "tipo_credito", mean_share),
    )
    # Each unclaimed type contributes its squared mean, so start from the centroid's squared norm.
    mean = F.col("mean_share")
    centroids = centroids.withColumn(
        "from_nothing", F.sum(mean**2).over(Window.partitionBy("segment"))
    )
    squared_distance = F.max("from_nothing") + F.sum(
        (F.col("share") - mean) ** 2 - mean**2
    )
    distance = F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance")
    return (
        skew_join(clustered, centroids, ["segment", "tipo_credito"])
        .groupBy("cnpj", "claims", "segment")
        .agg(distance)
    )


def _compute_credit_type_shares(served: DataFrame) -> DataFrame:
    """Compute each credit type's `share` of claims for every taxpayer with at least `MIN_CLAIMS` claims."""
    valid_claims = (
        current_claims(served, "tipo_credito", "cnpj")
        .dropna(subset="cnpj")
        .filter(F.col("tipo_credito") != "")
    )
    counts = valid_claims.groupBy("cnpj", "tipo_credito").count()
    counts = counts.withColumn(
        "claims", F.sum("count").over(Window.partitionBy("cnpj"))
    )
    share = (F.col("count") / F.col("claims")).alias("share")
    return counts.filter(F.col("claims") >= MIN_CLAIMS).select(
        "cnpj", "claims", "tipo_credito", share
    )


def _assign_clusters(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Run k-means on sparse vectors of credit type shares, supporting any number of credit types."""
    credit_types = shares.select("tipo_credito").distinct()
    num_features = credit_types.count()
    if not num_features:
        return shares.select("cnpj", F.lit(0).alias("segment"))
    indexed = skew_join(
        shares,
        with_exclusive_running_sum(
            credit_types, [], ["tipo_credito"], F.lit(1), "index"
        ),
        ["tipo_credito"],
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "share")))
    features_df = materialize(
        indexed.groupBy("cnpj").agg(
            _sparse_vector(num_features, entries).alias("features")
        )
    )
    models = (
        KMeans(
            k=num_segments, seed=seed + run, maxIter=100, predictionCol="segment"
        ).fit(features_df)
        for run in range(_NUM_KMEANS_RUNS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .select("cnpj", "segment")
    )


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from `(index, share)` entries. Parsing its serialised form avoids a Python UDF."""
    udt_fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector = F.struct(*(expr.alias(name) for name, expr in udt_fields.items()))
    return F.from_json(F.to_json(F.array(vector)), ArrayType(VectorUDT()))[0]
