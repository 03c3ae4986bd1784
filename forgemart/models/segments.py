"""User segmentation by k-means clustering of event type distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    from_json,
    greatest,
    inline,
    lit,
    named_struct,
    octet_length,
    sort_array,
    sqrt,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgemart.operators.events import complete_events
from forgemart.operators.joins import LookupTable
from forgemart.operators.relational import with_running_sum
from forgemart.sources.scratch import materialize, materialize_and_measure

NUM_SEGMENTS = 5
SEED = 7


def user_segments(events: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's k-means ``segment`` and their ``distance`` from its centroid.

    A profile is the share of each event type in a user's events. Profiles are sparse, so a feed
    with thousands of rare types increases neither row size nor query plan size. No segment is
    empty as long as there are at least ``segments`` distinct profiles.
    """
    max_index = F.max(array_max("profile.slot"))
    users, metrics = materialize_and_measure(
        _build_user_profiles(events), last_slot=max_index
    )
    if metrics["last_slot"]:
        vectors = users.withColumn("features", _sparse_vector(metrics["last_slot"] + 1))
        model = KMeans(k=segments, seed=SEED, predictionCol="segment").fit(vectors)
        users = _fill_empty_segments(
            materialize(model.transform(vectors).drop("features")), segments
        )
    else:
        users = users.withColumn("segment", lit(0))
    return _with_distances(users)


def _build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each login's ``event_count`` and sparse ``profile``.

    A profile holds a vector index (``slot``) and a ``share`` for each of the user's event types.
    """
    counts = materialize(
        complete_events(events).groupBy("actor_login", "event_type").count()
    )
    event_types = counts.select("event_type").distinct()
    band = substring("event_type", 1, 2)
    ranked = with_running_sum(event_types, [], band, ["event_type"], lit(1))
    type_indices = ranked.select(
        "event_type", (col("running_sum") - 1).cast("int").alias("slot")
    )

    def normalize_count(entry: Column) -> Column:
        share = entry["count"] / col("event_count")
        return struct(entry["slot"].alias("slot"), share.alias("share"))

    return (
        LookupTable(type_indices, octet_length("event_type"))
        .join_to(counts, ["event_type"], spread="actor_login")
        .groupBy(col("actor_login").alias("login"))
        .agg(
            F.sum("count").alias("event_count"),
            sort_array(collect_list(struct("slot", "count"))).alias("profile"),
        )
        .withColumn("profile", transform("profile", normalize_count))
    )


def _sparse_vector(size: int) -> Column:
    """Convert ``profile`` to a sparse vector via JSON, as Spark has no built-in function for it."""
    vector_struct = named_struct(
        *(lit("type"), lit(0), lit("size"), lit(size)),
        *(lit("indices"), col("profile.slot"), lit("values"), col("profile.share")),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


def _fill_empty_segments(users: DataFrame, segments: int) -> DataFrame:
    """Fill each empty k-means segment by reassigning the profile farthest from its centroid."""
    profile_hash = xxhash64("profile")
    can_split = dict(
        users.groupBy("segment")
        .agg(F.min(profile_hash) < F.max(profile_hash))
        .collect()
    )
    empty_segments = sorted(set(range(segments)) - can_split.keys())
    splittable_segments = [segment for segment in can_split if can_split[segment]]
    if not empty_segments or not splittable_segments:
        return users
    distances = _with_distances(users.filter(col("segment").isin(splittable_segments)))
    outlier_login = distances.orderBy(desc("distance"), "login").first().login
    (outlier_hash,) = (
        users.filter(col("login") == outlier_login).select(profile_hash).first()
    )
    reassigned = when(profile_hash == outlier_hash, empty_segments[0]).otherwise(
        col("segment")
    )
    return _fill_empty_segments(users.withColumn("segment", reassigned), segments)


def _with_distances(users: DataFrame) -> DataFrame:
    """Compute the Euclidean ``distance`` from each user's profile to their segment's centroid.

    Event types missing from a sparse profile contribute their squared means, calculated as the
    centroid's squared norm minus the squared means of the types that are present.
    """
    shares = users.select("login", "event_count", "segment", inline("profile"))
    window = Window.partitionBy("segment")
    mean = col("mean")
    centroids = (
        shares.groupBy("segment", "slot")
        .agg(
            (F.sum("share") / F.round(F.sum(F.sum("share")).over(window))).alias("mean")
        )
        .withColumns(
            {"squares": F.sum(mean**2).over(window), "slots": count("*").over(window)}
        )
    )
    missing_terms = when(count("*") < F.max("slots"), F.max("squares") - F.sum(mean**2))
    squared_distance = F.sum((col("share") - mean) ** 2) + greatest(
        missing_terms, lit(0.0)
    )
    return (
        LookupTable(centroids)
        .join_to(shares, ["segment", "slot"], spread="login")
        .groupBy("login", "event_count", "segment")
        .agg(sqrt(squared_distance).alias("distance"))
    )
