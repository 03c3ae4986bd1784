"""Merge probability prediction for closed pull requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from forgemart.functions.clock import TimestampLike, timestamp_literal
from forgemart.functions.documents import (
    with_columns_evaluated_once,
    parse_json_documents,
)
from forgemart.functions.names import is_marked_bot, extract_org
from forgemart.models.classifier import with_predicted_probability
from forgemart.operators.events import PULL_REQUEST, complete_events
from forgemart.operators.joins import salted_join
from forgemart.sources.scratch import materialize, materialize_and_measure

# An author's possible associations with a repository, and the payload fields that measure PR size.
AUTHOR_ASSOCIATIONS = (
    "OWNER",
    "MEMBER",
    "COLLABORATOR",
    "CONTRIBUTOR",
    "FIRST_TIME_CONTRIBUTOR",
    "NONE",
)
PR_SIZE_FIELDS = ("additions", "deletions", "changed_files")

NUM_FOLDS = 5
PRIOR_CLOSES = 8


def predict_merges(events: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Train on PRs closed before ``cutoff`` and predict a merge ``probability`` for the rest.

    Features include PR size, author association and the organisation's historical merge rate.
    Training rows use out-of-fold target encoding for that rate to avoid label leakage.
    """
    is_train = col("created_at") < timestamp_literal(cutoff)
    assigned_fold = when(is_train, pmod(xxhash64("id"), NUM_FOLDS))
    closed_prs, metrics = materialize_and_measure(
        _labelled_closes(events).withColumn("fold", assigned_fold),
        usual_rate=avg(when(is_train, col("merged").cast("int"))),
    )
    fold = col("fold")
    residual = col("merged").cast("int") - (metrics["usual_rate"] or 0.0)

    def target_encode(is_included: Column) -> Column:
        """Return the merge rate minus the global rate, smoothed towards 0 for small samples."""
        return F.sum(when(is_included, residual)) / (
            count_if(is_included) + PRIOR_CLOSES
        )

    # Scoring rows (null fold) contribute to no encoding and use the last, which covers all folds.
    org_encodings = closed_prs.groupBy("org_name").agg(
        array(
            *(target_encode(fold != holdout) for holdout in range(NUM_FOLDS + 1))
        ).alias("records")
    )
    examples = materialize(
        salted_join(closed_prs, org_encodings, ["org_name"], spread="id")
    )
    features = [
        get("records", coalesce(fold, lit(NUM_FOLDS)).cast("int")),
        *(log1p(greatest(field, lit(0))) for field in PR_SIZE_FIELDS),
        col("additions").isNull(),
        *(col("association") == association for association in AUTHOR_ASSOCIATIONS),
        col("draft"),
        col("author") == col("actor_login"),
        is_marked_bot("author"),
    ]
    scored = with_predicted_probability(
        examples.filter(is_train), examples.filter(~is_train), features, "merged"
    )
    return scored.select(col("id").alias("event_id"), "merged", "probability")


def _labelled_closes(events: DataFrame) -> DataFrame:
    parsed, payload = parse_json_documents(
        complete_events(events, PULL_REQUEST), "payload"
    )
    fields = {
        "action": payload.text("action"),
        "merged": payload.boolean("pull_request.merged"),
        "draft": payload.boolean("pull_request.draft"),
        "author": payload.text("pull_request.user.login"),
        "association": payload.text("pull_request.author_association"),
        **{field: payload.integer(f"pull_request.{field}") for field in PR_SIZE_FIELDS},
    }
    return (
        with_columns_evaluated_once(parsed, **fields)
        .filter((col("action") == "closed") & col("merged").isNotNull())
        .select(
            "id",
            "created_at",
            "actor_login",
            extract_org("repo_name").alias("org_name"),
            *fields,
        )
    )
