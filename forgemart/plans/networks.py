"""Graph queries over contributors, repositories and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemart.graph import communities, components, forks, influence, similarity
from forgemart.plans.common_sql import CONTRIBUTIONS, RAW_FACTS
from forgemart.schemas import RAW_EVENTS
from forgemart.sources.tables import read_table


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs whose contributor sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_repos(read_table(spark, data_dir, RAW_EVENTS))


SIMILAR_REPOS_SQL = f"""
WITH {RAW_FACTS}, {CONTRIBUTIONS}, members AS (
    SELECT repo_name, login, count(*) OVER (PARTITION BY repo_name) AS size
    FROM contributions QUALIFY size >= 3
)
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.login = b.login AND a.repo_name < b.repo_name
GROUP BY a.repo_name, b.repo_name, a.size, b.size HAVING similarity >= 0.5
"""


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by shared contributors."""
    return components.collaboration_components(read_table(spark, data_dir, RAW_EVENTS))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected repository communities within the connected components."""
    return communities.repo_communities(read_table(spark, data_dir, RAW_EVENTS))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the user-repository graph."""
    return influence.repo_influence(read_table(spark, data_dir, RAW_EVENTS))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fork's parent, root repository and depth in the fork tree."""
    return forks.fork_families(read_table(spark, data_dir, RAW_EVENTS))


FORK_FAMILIES_SQL = f"""
WITH RECURSIVE {RAW_FACTS}, parents AS (
    SELECT json_extract_string(doc, '$.forkee.full_name') AS fork_name,
           first(repo_name ORDER BY created_at, event_id) AS parent_name
    FROM facts WHERE event_type_name = 'ForkEvent' AND fork_name <> repo_name GROUP BY fork_name
), descendants AS (
    SELECT fork_name, parent_name AS root_name, 1 AS depth FROM parents
    WHERE parent_name NOT IN (SELECT fork_name FROM parents)
    UNION ALL
    SELECT parents.fork_name, root_name, depth + 1
    FROM parents JOIN descendants ON parent_name = descendants.fork_name
)
SELECT * FROM parents LEFT JOIN descendants USING (fork_name)
"""
