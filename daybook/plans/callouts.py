"""Callout jobs over the keyed daily metric table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybook import tables
from daybook.operators import callouts as co
from daybook.plans import ingest

AS_OF = dt.date(2025, 6, 30)


def series(spark: SparkSession, folder: str) -> DataFrame:
    return co.metric_series(tables.read(spark, folder, "metric_days"))


def rolling_stats(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Trailing n-row mean and sample deviation of every owner's daily metric series."""
    return co.rolling_stats(series(spark, folder), ["owner_id", "metric"], "day", n).select(
        "owner_id", "metric", "day", "value", "rolling_mean", "rolling_sd", "frame_rows")


def spike_callouts(spark: SparkSession, folder: str, k: float = 2.0, n: int = 7) -> DataFrame:
    """Days whose value exceeds the trailing mean by more than k deviations."""
    return co.deviation_callouts(series(spark, folder), k, n, "spike")


def drop_callouts(spark: SparkSession, folder: str, k: float = 2.0, n: int = 7) -> DataFrame:
    """Days whose value falls below the trailing mean by more than k deviations."""
    return co.deviation_callouts(series(spark, folder), k, n, "drop")


def robust_callouts(spark: SparkSession, folder: str, k: float = 3.0, n: int = 14) -> DataFrame:
    """Days whose value lies far from the median of the n rows before, in median deviations."""
    return co.robust_callouts(series(spark, folder), k, n)


def threshold_callouts(spark: SparkSession, folder: str, metric: str = "daily_spend", op: str = ">",
                       threshold: float = 5000) -> DataFrame:
    """Days whose metric value is strictly above or below a threshold."""
    return co.threshold_callouts(series(spark, folder), metric, op, threshold)


def callouts_last_week(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Default callouts dated in the seven days before as_of."""
    return co.callouts_last_week(co.default_callouts(series(spark, folder)), as_of)


def callouts_buffered(spark: SparkSession, folder: str, as_of=AS_OF, buffer_days: int = 3) -> DataFrame:
    """Default callouts in the eight days ending buffer_days before as_of."""
    return co.callouts_buffered(co.default_callouts(series(spark, folder)), as_of, buffer_days)


def callout_feed_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store and return spike, drop and threshold callouts over all owners' metrics, newest first."""
    path = f"{out_dir or tables.new_run_dir(spark, 'callouts')}/feed"
    return co.newest_first(ingest.write_once(co.callout_feed(series(spark, folder)), path))


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of every daily metric series."""
    return co.metric_quantiles(series(spark, folder))
