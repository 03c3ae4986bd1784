"""Approximate queries that use sketches with fixed memory and a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgemart.analytics import sketches
from forgemart.schemas import RAW_EVENTS
from forgemart.sources.tables import read_table
from forgemart.sources.warehouse import Transaction, Warehouse


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and repositories per day and event type."""
    return sketches.daily_distincts(read_table(spark, data_dir, RAW_EVENTS))


def approx_org_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per organisation and day, then estimate monthly and total users from them."""

    def write_sketches(txn: Transaction) -> DataFrame:
        daily_sketches = sketches.build_daily_user_sketches(txn.read(RAW_EVENTS))
        return txn.replace(sketches.ORG_DAILY_USERS, daily_sketches)

    warehouse = Warehouse.trial(spark, data_dir, RAW_EVENTS)
    return sketches.estimate_org_reach_by_period(warehouse.update(write_sketches))


def approx_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: repositories that account for more than about 0.2% of all events."""
    return sketches.heavy_repos(read_table(spark, data_dir, RAW_EVENTS))


def approx_payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size quantiles per event type."""
    return sketches.payload_size_quantiles(read_table(spark, data_dir, RAW_EVENTS))
