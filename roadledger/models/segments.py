"""Cluster product models by their share of complaints per component."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, sqrt, struct

from roadledger.operators.lookup import join_lookup
from roadledger.plans.complaints.components import model_profiles
from roadledger.plans.complaints.current import MODEL
from roadledger.workspace import materialize


def _with_distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each product model's Euclidean distance to its segment centroid from the component shares."""
    shares = join_lookup(profiles, assignments, MODEL, "component")
    segment_sizes = broadcast(
        assignments.groupBy("segment").agg(count("*").alias("members"))
    )
    centroids = (
        shares.join(segment_sizes, "segment")
        .groupBy("segment", "component")
        .agg(F.sum(col("share") / col("members")).alias("mean"))
    )
    mean, share = col("mean"), col("share")
    squared_norms = broadcast(
        centroids.groupBy("segment").agg(F.sum(mean * mean).alias("from_zero"))
    )
    # Profiles are sparse: start from the centroid's squared norm and correct for the model's nonzero components.
    correction = F.sum(share * (share - 2 * mean)).alias("correction")
    squared_distance = greatest(col("from_zero") + col("correction"), lit(0.0))
    return (
        join_lookup(shares, centroids, ["segment", "component"], struct(*MODEL))
        .groupBy(*MODEL, "complaints", "segment")
        .agg(correction)
        .join(squared_norms, "segment")
        .select(
            *MODEL, "complaints", "segment", sqrt(squared_distance).alias("distance")
        )
    )


def segment_models(
    records: DataFrame, num_segments: int = 8, min_complaints: int = 10, seed: int = 1
) -> DataFrame:
    """Return each product model's k-means `segment` and its `distance` from the segment centroid.

    The features are the shares of a model's complaints that list each component. Each component is a
    separate dimension, so the fitted centroids hold one value per segment and component.
    """
    profiles = materialize(
        model_profiles(records)
        .select(
            *MODEL, col("model_complaints").alias("complaints"), "component", "share"
        )
        .filter(col("complaints") >= min_complaints)
    )
    if profiles.isEmpty():
        return profiles.select(
            *MODEL, "complaints", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    indexer = StringIndexer(
        inputCol="component", outputCol="number", stringOrderType="alphabetAsc"
    )
    indexed_df = indexer.fit(profiles).transform(profiles)
    encoded_df = (
        OneHotEncoder(inputCol="number", outputCol="axis", dropLast=False)
        .fit(indexed_df)
        .transform(indexed_df)
    )
    features_df = encoded_df.groupBy(*MODEL).agg(
        Summarizer.sum(col("axis"), col("share")).alias("features")
    )
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans_model = KMeans(
        k=num_segments, seed=seed, tol=1e-3, solver="row", predictionCol="segment"
    ).fit(features_df)
    return _with_distances(
        profiles, materialize(kmeans_model.transform(features_df).drop("features"))
    )
