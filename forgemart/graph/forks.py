"""Resolve forks, including forks of forks, to their root repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from forgemart.functions.documents import (
    with_columns_evaluated_once,
    parse_json_documents,
)
from forgemart.operators.events import FORK, complete_events
from forgemart.operators.joins import salted_join
from forgemart.operators.relational import union_all
from forgemart.sources.scratch import materialize, materialize_and_measure


def get_fork_parents(events: DataFrame) -> DataFrame:
    """Return each ``fork_name`` with the ``parent_name`` from its earliest fork event."""
    parsed, payload = parse_json_documents(complete_events(events, FORK), "payload")
    return (
        with_columns_evaluated_once(parsed, fork_name=payload.text("forkee.full_name"))
        .filter(col("fork_name") != col("repo_name"))
        .groupBy("fork_name")
        .agg(min_by("repo_name", struct("created_at", "id")).alias("parent_name"))
    )


def fork_families(events: DataFrame) -> DataFrame:
    """Return each fork's parent, root and depth; root and depth are null if it leads to a cycle.

    Uses pointer jumping, so a chain of *n* links resolves in log2(*n*) iterations. Of the
    unresolved forks that have a root, the one closest to it always resolves next, so an
    iteration that resolves none means that all remaining chains end in cycles.
    """
    unresolved = materialize(get_fork_parents(events)).withColumns(
        {
            "ancestor": col("parent_name"),
            "depth": lit(1).cast("long"),
            "at_root": lit(False),
        }
    )
    resolved: list[DataFrame] = []
    made_progress = True
    while made_progress:
        forks, metrics = materialize_and_measure(
            _jump_ancestor_pointers(unresolved, union_all([unresolved, *resolved])),
            total=count("*"),
            finished=count_if("at_root"),
        )
        resolved.append(forks.filter("at_root"))
        unresolved = forks.filter(~col("at_root"))
        made_progress = 0 < metrics["finished"] < metrics["total"]

    at_root = col("at_root")
    return union_all([unresolved, *resolved]).select(
        "fork_name",
        "parent_name",
        when(at_root, col("ancestor")).alias("root_name"),
        when(at_root, col("depth").cast("int")).alias("depth"),
    )


def _jump_ancestor_pointers(forks: DataFrame, all_forks: DataFrame) -> DataFrame:
    next_pointers = all_forks.select(
        col("fork_name").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("next"),
    )
    return salted_join(forks, next_pointers, ["ancestor"], "fork_name", "left").select(
        "fork_name",
        "parent_name",
        coalesce("next.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
        coalesce("next.at_root", lit(True)).alias("at_root"),
    )
