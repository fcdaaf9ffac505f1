"""Which daily measures of an owner's life move together.

A measure is a named value per owner and date, in rows of (owner_id, date, measure, value).

Scale: measures are totals of a day, so an owner has at most one row for each date and measure, whatever the
number of postings, blocks or sets behind them. Those rows move once, to one task per owner. There each day pairs its
own measures, and the pairs flow straight into running co-moments, which are all that is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 30


def measure(rows: DataFrame, name: Column | str, value: Column, date: str = "date") -> DataFrame:
    """The sum of `value` per owner, date and measure name."""
    name = F.lit(name) if isinstance(name, str) else name
    return rows.groupBy("owner_id", F.col(date).alias("date"), name.alias("measure")).agg(F.sum(value).cast("double").alias("value"))


def category_hours(daily_hours: DataFrame) -> DataFrame:
    """'hours <category>' measures from hours per owner, date and category.

    On a date with any hours, even of no length, the owner's other categories count as 0.
    """
    days = daily_hours.groupBy("owner_id", "date").agg(F.map_from_entries(F.collect_list(F.struct("category", "hours"))).alias("spent"))
    ever = daily_hours.groupBy("owner_id").agg(F.collect_set("category").alias("categories"))
    hours = F.transform("categories", lambda category: F.struct(
        F.concat(F.lit("hours "), category).alias("measure"), F.coalesce(F.try_element_at("spent", category), F.lit(0)).cast("double").alias("value")))
    return days.join(ever, "owner_id").select("owner_id", "date", F.inline(hours))


def together(*measures: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, measures)


def correlations(measures: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The Pearson correlation of each pair of an owner's measures over the dates that have both.

    Returns owner_id, measure_a (the smaller name), measure_b, days, and correlation, rounded to 9 decimals. Pairs need
    min_days dates, and each of the two must vary on them. Null, NaN and infinite values are ignored. The co-moments are taken
    around running means, so a constant added to a measure changes nothing.
    """
    finite = measures.where(F.abs("value") < float("inf"))
    days = finite.repartition("owner_id").groupBy("owner_id", "date").agg(F.array_sort(F.collect_list(F.struct("measure", "value"))).alias("day"))
    pairs = F.flatten(F.transform("day", lambda a, i: F.transform(F.slice("day", i + 2, F.size("day")), lambda b: F.struct(
        a["measure"].alias("measure_a"), b["measure"].alias("measure_b"), a["value"].alias("a"), b["value"].alias("b")))))
    both = days.select("owner_id", F.inline(pairs)).groupBy("owner_id", "measure_a", "measure_b").agg(
        F.count("*").alias("days"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"))
    return both.where((F.col("days") >= min_days) & F.col("vary")).select(
        "owner_id", "measure_a", "measure_b", "days", F.round("correlation", 9).alias("correlation"))
