"""Queries that fit a model on earlier events and apply it to later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemart.functions.clock import TimestampLike
from forgemart.models import bots, forecast, merges, recommendations, segments
from forgemart.schemas import RAW_EVENTS
from forgemart.sources.tables import read_table


def predict_pr_merge(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Predict the merge probability of each pull request closed on or after ``cutoff``."""
    return merges.predict_merges(read_table(spark, data_dir, RAW_EVENTS), cutoff)


def detect_bot_accounts(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2023-12-25"
) -> DataFrame:
    """Compute a bot score for each account active on or after ``cutoff``."""
    return bots.score_accounts(read_table(spark, data_dir, RAW_EVENTS), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their event type distribution."""
    return segments.user_segments(read_table(spark, data_dir, RAW_EVENTS))


def recommend_repos(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Recommend ten new repositories per user, based on events before ``cutoff``."""
    return recommendations.recommend_repos(
        read_table(spark, data_dir, RAW_EVENTS), cutoff
    )


def forecast_hourly_events(
    spark: SparkSession, data_dir: str, start: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Return forecast and actual hourly volume per event type for the week from ``start``."""
    return forecast.forecast_week(read_table(spark, data_dir, RAW_EVENTS), start)
