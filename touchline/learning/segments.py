"""Segment buyers by their channel mix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.bounded import create_local_dataframe
from touchline.operators.ordered import with_row_number
from touchline.operators.skew import find_hot_keys, salted_join
from touchline.schemas import TableSpec
from touchline.scratch import materialize
from touchline.session import partitions_for

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    {
        "segment": "int",
        "users": "bigint",
        "channel_name": "string",
        "mean_share": "double",
    },
    key=("segment", "channel_name"),
)

_MEMBERS_DDL = "user_id string, sessions bigint, segment int, distance double"


@dataclass(frozen=True)
class Segmentation:
    """Each buyer's segment and squared centroid distance, and each segment's size and centroid."""

    members: DataFrame
    profiles: DataFrame


def segment_buyers(
    sessions: DataFrame, conversions: DataFrame, segments: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster buyers' channel shares with k-means, over distinct mixes weighted by user count."""
    spark = sessions.sparkSession
    buyers = materialize(_buyer_mixes(sessions, conversions))
    distinct_mixes = buyers.groupBy("mix_id", "mix").agg(F.count("*").alias("users"))
    mix_channels = materialize(
        distinct_mixes.select("mix_id", "users", F.inline("mix"))
    )
    channels = with_row_number(
        mix_channels.select("channel_name").distinct(), "channel_name"
    )
    if not (num_channels := channels.count()):
        return Segmentation(
            create_local_dataframe(spark, [], _MEMBERS_DDL),
            create_local_dataframe(spark, [], SEGMENT_PROFILES.ddl),
        )

    # Deterministic partitioning and row order make the seeded initialization reproducible.
    mixes = materialize(
        mix_channels.join(channels, "channel_name")
        .repartition(partitions_for(spark, buyers.count()), "mix_id")
        .groupBy("mix_id", "users")
        .agg(F.sort_array(F.collect_list(F.struct("number", "share"))).alias("entries"))
        .select(
            "mix_id",
            "users",
            _sparse_vector(F.col("entries"), num_channels).alias("features"),
        )
        .sortWithinPartitions("mix_id")
    )
    # The block solver fails when initialized with fewer than k centroids; the row solver does not.
    kmeans = KMeans(
        k=segments,
        seed=seed,
        weightCol="users",
        predictionCol="segment",
        tol=1e-2,
        solver="row",
    )
    clustered = materialize(kmeans.fit(mixes).transform(mixes).drop("features"))
    assignments, centroids, sizes = _fill_empty_segments(
        clustered, mix_channels, min(segments, mixes.count())
    )
    members = salted_join(
        buyers, assignments, find_hot_keys(buyers, ["mix_id"]), salt_by="user_id"
    )
    profiles = (
        channels.select(
            "channel_name", F.posexplode(F.lit(sizes)).alias("segment", "users")
        )
        .join(centroids, ["segment", "channel_name"], "left")
        .fillna({"mean_share": 0.0})
    )
    return Segmentation(
        members.select("user_id", "sessions", "segment", "distance"),
        profiles.select(*SEGMENT_PROFILES.columns),
    )


def _buyer_mixes(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each buyer's ``sessions`` count and ``mix`` of sorted (channel_name, share) pairs."""
    mix = F.transform(
        "counts",
        lambda entry: F.struct(
            entry["channel_name"].alias("channel_name"),
            (entry["count"] / F.col("sessions")).alias("share"),
        ),
    )
    return (
        sessions.groupBy("user_id", "channel_name")
        .count()
        .join(conversions.select("user_id").distinct(), "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("sessions"),
            F.sort_array(F.collect_list(F.struct("channel_name", "count"))).alias(
                "counts"
            ),
        )
        .select("user_id", "sessions", mix.alias("mix"))
        .withColumn("mix_id", F.md5(F.to_json("mix")))
    )


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse MLlib vector from (number, share) pairs.

    The JSON round trip is needed because only the JSON reader can build a vector in the JVM.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["number"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _fill_empty_segments(
    mixes: DataFrame, mix_channels: DataFrame, num_segments: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return each mix's segment and ``distance``, the exact centroids, and users per segment.

    K-means may leave a segment empty. The mix farthest from its centroid is then reassigned to it.
    """
    while True:
        sizes = dict(mixes.groupBy("segment").sum("users").collect())
        user_counts = [sizes.get(segment, 0) for segment in range(num_segments)]
        shares = mix_channels.join(mixes.drop("users"), "mix_id")
        mean_share = (
            F.sum(F.expr("share * users")) / F.lit(user_counts)[F.col("segment")]
        )
        centroids = shares.groupBy("segment", "channel_name").agg(
            mean_share.alias("mean_share")
        )
        centroids = materialize(centroids)
        distances = _centroid_distances(shares, centroids)
        if all(user_counts):
            return distances, centroids, user_counts
        is_farthest = (
            F.col("mix_id")
            == distances.orderBy(F.desc("distance"), "mix_id").first().mix_id
        )
        new_segment = F.when(is_farthest, user_counts.index(0)).otherwise(
            F.col("segment")
        )
        mixes = mixes.withColumn("segment", new_segment)


def _centroid_distances(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the squared Euclidean distance from each mix to its centroid.

    Mixes are sparse, so start from the centroid's squared norm and adjust for the channels present.
    """
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.pow("mean_share", 2)).alias("length")
    )
    return (
        shares.join(centroids, ["segment", "channel_name"])
        .groupBy("mix_id", "segment")
        .agg(F.sum(F.expr("share * (share - 2 * mean_share)")).alias("own"))
        .join(F.broadcast(squared_norms), "segment")
        .selectExpr("mix_id", "segment", "greatest(length + own, 0D) AS distance")
    )
