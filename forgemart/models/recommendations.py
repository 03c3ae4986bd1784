"""Repository recommendations based on popularity within a user's peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forgemart.functions.clock import TimestampLike, timestamp_literal
from forgemart.functions.names import is_marked_bot, extract_org
from forgemart.operators.events import complete_events
from forgemart.operators.joins import salted_join
from forgemart.operators.relational import top_per_group, with_running_sum
from forgemart.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
BANDS_PER_COUNT = 256

# Sentinel key for the peer group of all users. Organisation names cannot contain a slash.
GLOBAL_GROUP_KEY = "/"


def recommend_repos(
    events: DataFrame, cutoff: TimestampLike, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend ``n`` unseen repositories to each non-bot user, based on events before ``cutoff``.

    Users with the same home organisation form a peer group. Candidates are ranked by popularity
    within the peer group, regardless of owner, with global popularity as the fallback.

    For a user who has interacted with *t* repositories, the best ``n`` unseen ones lie within the
    top ``n`` + *t* of a ranking. Truncating there gives exact results without a cross join of
    users and repositories.
    """
    interactions = materialize(
        complete_events(events)
        .filter(
            (col("created_at") < timestamp_literal(cutoff))
            & ~is_marked_bot("actor_login")
        )
        .select(col("actor_login").alias("login"), "repo_name")
        .distinct()
    )
    peer_groups = explode(array("home", lit(GLOBAL_GROUP_KEY)))
    memberships = materialize(_get_home_orgs(interactions)).withColumn(
        "peers", peer_groups
    )

    peer_interactions = salted_join(
        interactions, memberships, ["login"], spread="repo_name"
    )
    popularity = materialize(peer_interactions.groupBy("peers", "repo_name").count())
    band = -col("count") * BANDS_PER_COUNT + pmod(
        xxhash64("repo_name"), BANDS_PER_COUNT
    )
    rankings = with_running_sum(
        popularity, ["peers"], band, ["repo_name"], lit(1)
    ).select(
        "peers",
        _page_for_rank("running_sum").alias("page"),
        col("running_sum").alias("rank"),
        "repo_name",
    )
    max_rank = col("touched") + n
    user_pages = memberships.withColumn(
        "page", explode(sequence(lit(0), _page_for_rank(max_rank)))
    )
    candidates = (
        salted_join(user_pages, rankings, ["peers", "page"], spread="login")
        .filter(col("rank") <= max_rank)
        .groupBy("login", "repo_name")
        .agg(
            F.min(when(col("peers") != GLOBAL_GROUP_KEY, col("rank"))).alias(
                "among_peers"
            ),
            F.min("rank").alias("rank"),
        )
        .join(interactions, ["login", "repo_name"], "left_anti")
    )
    top_n = top_per_group(
        candidates, ["login"], [asc_nulls_last("among_peers"), "rank"], n
    )
    return top_n.select("login", "place", "repo_name")


def _page_for_rank(rank: Column | str) -> Column:
    """Map a rank to the page number used as a join key.

    Page size grows with rank, so most users join to one page and very active users to only a few.
    """
    return floor(sqrt(rank) / 4)


def _get_home_orgs(interactions: DataFrame) -> DataFrame:
    """Return each user's ``home`` organisation and distinct repository count (``touched``).

    The home organisation is the one where the user interacted with the most repositories,
    preferring organisations with more than one user. Ties go to the one with more repositories.
    """
    org_interactions = interactions.withColumn("home", extract_org("repo_name"))
    org_stats = org_interactions.groupBy("home").agg(
        (F.min(xxhash64("login")) < F.max(xxhash64("login"))).alias("is_shared"),
        count_distinct("repo_name").alias("repos"),
    )
    return (
        salted_join(org_interactions, org_stats, ["home"], spread="login")
        .groupBy("login", *org_stats.columns)
        .count()
        .groupBy("login")
        .agg(
            max_by("home", struct("is_shared", "count", "repos", "home")).alias("home"),
            F.sum("count").alias("touched"),
        )
    )
