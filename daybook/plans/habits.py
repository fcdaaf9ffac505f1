"""Daily measures from all inputs of a folder, and how they move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import habits as ha
from daybook.plans import callouts, spending, time_use, workouts


def daily_measures(spark: SparkSession, folder: str) -> DataFrame:
    """(owner_id, date, measure, value): spending, training volume, hours per activity category, and recorded metrics.

    Dates without any row of a measure have no value for it.
    """
    return ha.together(
        ha.measure(spending.spend(spark, folder), "spend", F.col("amount")),
        ha.measure(workouts.history(spark, folder), "training", F.col("weight_kg") * F.col("reps")),
        ha.category_hours(time_use.time_spent_report(spark, folder)),
        callouts.series(spark, folder).select("owner_id", F.col("day").alias("date"), F.concat(F.lit("metric "), "metric").alias("measure"), "value"))


def habit_correlations(spark: SparkSession, folder: str, min_days: int = ha.MIN_DAYS) -> DataFrame:
    """Correlation of every two daily measures of an owner that share at least min_days dates."""
    return ha.correlations(daily_measures(spark, folder), min_days)
