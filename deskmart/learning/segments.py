"""Investor segmentation by k-means clustering on ticket tags."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.text import parse_tags
from deskmart.storage.scratch import checkpoint_rows


@dataclass(frozen=True)
class Segment:
    """A segment's size and centroid. ``profile`` maps each tag to the mean share of a member's tickets with it."""

    number: int
    investors: int
    profile: dict[str, float]


def segment_investors(
    fact: DataFrame, num_segments: int, num_tags: int, min_tickets: int
) -> tuple[DataFrame, list[Segment]]:
    """Cluster investors with at least ``min_tickets`` tickets by their shares of the ``num_tags`` most common tags.

    Returns each investor's segment and distance from its centroid, and the segments numbered by descending size.
    """
    tickets = checkpoint_rows(
        fact.filter("investor_id IS NOT NULL").select(
            "investor_id", parse_tags().alias("tags")
        )
    )
    tags = _get_top_tags(tickets, num_tags)
    tag_shares = F.array(
        *(F.avg(F.array_contains("tags", tag).cast("int")) for tag in tags)
    ).cast("array<double>")
    profiles = tickets.groupBy("investor_id").agg(
        F.count("*").alias("ticket_count"), tag_shares.alias("profile")
    )
    clustered = _with_cluster(
        checkpoint_rows(profiles.filter(F.col("ticket_count") >= min_tickets)),
        num_segments,
    )

    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(tags)))
    ).cast("array<double>")
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("investors"), centroid.alias("mean")
    )
    sorted_clusters = sorted(
        clusters.collect(), key=lambda cluster: (-cluster.investors, cluster.mean)
    )
    segment_number = (
        F.array_position(
            F.lit([cluster.cluster for cluster in sorted_clusters]).cast("array<int>"),
            F.col("cluster"),
        )
        - 1
    )
    centroids = F.lit([cluster.mean for cluster in sorted_clusters]).cast(
        "array<array<double>>"
    )
    squared_diffs = F.zip_with(
        "profile",
        F.get(centroids, "segment"),
        lambda share, mean_share: (share - mean_share) ** 2,
    )
    assignments = clustered.withColumn("segment", segment_number.cast("int")).select(
        "investor_id",
        "ticket_count",
        "segment",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
    return assignments, [
        Segment(rank, cluster.investors, dict(zip(tags, cluster.mean)))
        for rank, cluster in enumerate(sorted_clusters)
    ]


def _get_top_tags(tickets: DataFrame, num_tags: int) -> list[str]:
    tag_counts = tickets.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    return [
        row.tag for row in tag_counts.orderBy(F.desc("count"), "tag").take(num_tags)
    ]


def _with_cluster(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add ``cluster`` by fitting k-means on the distinct profiles, weighted by investor count.

    Profiles are deduplicated because investors with few tickets often have identical ones.
    """
    features = array_to_vector("profile").alias("features")
    distinct_profiles = checkpoint_rows(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    if num_segments < 2 or distinct_profiles.count() < 2:
        return profiles.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="cluster",
        maxIter=50,
        tol=0.002,
        seed=0,
    )
    return kmeans.fit(distinct_profiles.select("count", features)).transform(
        profiles.select("*", features)
    )
