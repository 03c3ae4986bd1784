"""Hourly volume forecasts for each event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from forgemart.functions.clock import (
    HOURS_PER_WEEK,
    TimestampLike,
    from_epoch_hour,
    to_epoch_hour,
    timestamp_literal,
)
from forgemart.operators.events import complete_events
from forgemart.operators.profiles import HIGH_VOLUME_RATIO, LOW_VOLUME_RATIO

TRAINING_WEEKS = 4


def forecast_week(
    events: DataFrame, start: TimestampLike, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return ``forecast`` and ``actual_count`` per event type for the 168 hours from ``start``.

    The forecast is the type's mean hourly count multiplied by hour-of-day and day-of-week seasonal
    factors, estimated from the weeks before ``start``. Outlier hours (outages and spikes), whose
    total volume is far from the median for that hour of the week, are excluded from training.
    Events are aggregated by type and hour first, so all later steps run on a small grid.
    """
    start_hour = to_epoch_hour(timestamp_literal(start))
    hour = col("hour")
    actual_count = col("actual_count")
    hour_range = (-training_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
    hourly_counts = (
        complete_events(events)
        .filter(col("created_at") >= from_epoch_hour(start_hour + hour_range[0]))
        .filter(col("created_at") < from_epoch_hour(start_hour + HOURS_PER_WEEK))
        .groupBy("event_type", (to_epoch_hour("created_at") - start_hour).alias("hour"))
        .agg(count("*").alias("actual_count"))
    )
    grid = (
        hourly_counts.groupBy("event_type")
        .agg(F.min(hour).alias("first_seen"))
        .filter(col("first_seen") < 0)
        .select("event_type", explode(sequence(*map(lit, hour_range))).alias("hour"))
        .join(hourly_counts, ["event_type", "hour"], "left")
        .fillna({"actual_count": 0})
        .withColumn("slot", pmod(hour, HOURS_PER_WEEK))
        .withColumn("known", when(hour < 0, actual_count))
    )

    volume, median = col("volume"), col("typical")
    is_inlier = (median == 0) | volume.between(
        median * LOW_VOLUME_RATIO, median * HIGH_VOLUME_RATIO
    )
    cleaned = (
        grid.withColumn("volume", F.sum("known").over(Window.partitionBy("slot", hour)))
        .withColumn("typical", F.median(volume).over(Window.partitionBy("slot")))
        .withColumn("ordinary", when(is_inlier, col("known")))
    )

    def mean_by(*partition_cols: Column) -> Column:
        return avg("ordinary").over(Window.partitionBy("event_type", *partition_cols))

    seasonal = try_divide(
        mean_by(col("slot") % 24) * mean_by(floor(col("slot") / 24)), mean_by()
    )
    return cleaned.select(
        "event_type",
        from_epoch_hour(start_hour + hour).alias("hour_bucket"),
        actual_count,
        coalesce(seasonal, mean_by(), lit(0.0)).alias("forecast"),
    ).filter(col("hour_bucket") >= from_epoch_hour(start_hour))
