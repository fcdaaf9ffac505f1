"""Time use: classify time blocks by ordered keyword rules and total the hours.

Scale: the rule table is a configuration table. Some dozens of keywords are
compiled into a single ordered CASE expression, so classification is a
per-row, codegen'd projection: no join, no shuffle, no Python. With many
keywords, one pass over each label finds them all by an automaton. Totals are
grouped aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import math

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.calendar import weekday_name
from daybook.operators.callouts import series_spikes

# Category groups used by the time-spent views.
PRODUCTIVE = ("Workout", "Work", "Projects", "Learning", "Reading-Writing", "Meditation", "Chess", "Reflection")
LEISURE = ("Chill", "Social")
GROUPS = {"productive": PRODUCTIVE, "leisure": LEISURE}
FALLBACK_CATEGORY = "Other"
MAX_CHAINED_RULES = 300
MAX_RULES = 1_000_000

CLASSIFIED_COLUMNS = ["owner_id", "doc_id", "line_no", "date", "activity", "duration_min", "category"]


def load_rules(activity_rules: DataFrame) -> list[tuple[int, str, str]]:
    """The (ordinal, category, keyword) rules in order, keywords in lower case. Every task gets them, so their number is limited."""
    rows = activity_rules.select("ordinal", "category", F.lower("keyword").alias("keyword")).distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} activity rules")
    return sorted((int(r.ordinal), r.category, r.keyword) for r in rows)


def category_expr(activity: Column, rules) -> Column:
    """First category (smallest ordinal) with a keyword inside the label, ignoring case; else 'Other'."""
    label = F.lower(activity)
    by_ordinal: dict[tuple[int, str], list[str]] = {}
    for ordinal, category, keyword in rules:
        by_ordinal.setdefault((ordinal, category), []).append(keyword)
    expr = None
    for (_, category), keywords in sorted(by_ordinal.items()):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | F.contains(label, F.lower(F.lit(kw)))
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.lit(FALLBACK_CATEGORY) if expr is None else expr.otherwise(F.lit(FALLBACK_CATEGORY))


def category_by_automaton(activity: Column, rules) -> Column:
    """The same category as category_expr gives, from one pass over each label, however many keywords there are."""
    first: dict[str, tuple[int, str]] = {}
    for ordinal, category, keyword in sorted(rules):
        first.setdefault(keyword.lower(), (ordinal, category))
    anywhere = first.pop("", None)
    built: list[ahocorasick.Automaton] = []

    def automaton() -> ahocorasick.Automaton:
        if not built:
            built.append(ahocorasick.Automaton())
            for keyword, rule in first.items():
                built[0].add_word(keyword, rule)
            built[0].make_automaton()
        return built[0]

    @F.pandas_udf("string")
    def category(labels: pd.Series) -> pd.Series:
        def of(label: str | None) -> str:
            found = [] if label is None or not first else [rule for _, rule in automaton().iter(label)]
            return min([*found, anywhere or (math.inf, FALLBACK_CATEGORY)] if label is not None else [(0, FALLBACK_CATEGORY)])[1]

        return labels.map({label: of(label) for label in labels.unique()})

    return category(F.lower(activity))


def unmatched_expr(activity: Column, rules) -> Column:
    """True when no non-empty keyword occurs in the label (ignoring case)."""
    label = F.lower(activity)
    hit = F.lit(False)
    for _, _, kw in rules:
        if kw != "":
            hit = hit | F.contains(label, F.lower(F.lit(kw)))
    return ~hit


def classify(blocks: DataFrame, rules) -> DataFrame:
    """Add the category of each block's activity label (all block columns kept)."""
    categories = category_expr if len(rules) <= MAX_CHAINED_RULES else category_by_automaton
    return blocks.withColumn("category", categories(F.col("activity"), rules))


def in_group(classified: DataFrame, group: str) -> DataFrame:
    """Blocks whose category is in the named group ('all' keeps every block)."""
    if group == "all":
        return classified
    if group not in GROUPS:
        raise ValueError(f"group must be 'all', 'productive' or 'leisure', not {group!r}")
    return classified.where(F.col("category").isin(*GROUPS[group]))


def daily_category_hours(classified: DataFrame) -> DataFrame:
    """Hours per owner, date and category, with the weekday name; wrapped durations."""
    return classified.groupBy("owner_id", "date", "category").agg(
        (F.sum("duration_min") / 60.0).alias("hours")
    ).select("owner_id", "date", "category", weekday_name(F.col("date")).alias("weekday"), "hours")


def day_timeline(classified: DataFrame) -> DataFrame:
    """Each block as a fractional start hour and a length in hours on its start date.

    A block past midnight keeps its whole length on its start date.
    """
    return classified.select(
        "owner_id", "doc_id", "line_no", "date",
        (F.col("start_min") / 60.0).alias("start_hour"),
        (F.col("duration_min") / 60.0).alias("length_hours"),
        "activity", "category",
    )


def daily_coverage(blocks: DataFrame) -> DataFrame:
    """How much of each day the blocks cover, per owner and date with a covered minute.

    A block covers duration_min minutes from start_min on; those past midnight belong to the next date. Returns logged_min
    (of all blocks together), covered_min (in any block), double_min (in two or more), untracked_min, and longest_gap_min
    between midnights. Blocks that only touch do not overlap, and equal blocks count as often as they occur.

    The day is swept along the minutes at which blocks start or end. These are summed up before anything is sorted,
    so that a day has at most 1441 rows, however many blocks it has.
    """
    end = F.col("start_min") + F.col("duration_min")

    def piece(date: Column, since: Column, until: Column) -> Column:
        return F.struct(date.alias("date"), since.cast("int").alias("since"), until.cast("int").alias("until"))

    pieces = F.filter(
        F.array(piece(F.col("date"), F.col("start_min"), F.least(end, F.lit(1440))), piece(F.date_add("date", 1), F.lit(0), end - 1440)),
        lambda p: p["until"] > p["since"])
    edges = (
        blocks.select("owner_id", F.inline(pieces))
        .select("owner_id", "date", F.inline(F.array(
            F.struct(F.col("since").alias("minute"), F.lit(1).alias("opened")), F.struct(F.col("until").alias("minute"), F.lit(-1).alias("opened")))))
        .groupBy("owner_id", "date", "minute").agg(F.sum("opened").alias("opened"))
    )
    day = Window.partitionBy("owner_id", "date").orderBy("minute")
    stretches = edges.select(
        "owner_id", "date", "minute", (F.col("minute") - F.lag("minute", 1, 0).over(day)).alias("length"),
        (F.sum("opened").over(day) - F.col("opened")).alias("depth"))
    length, depth = F.col("length"), F.col("depth")
    covered = F.sum(F.when(depth > 0, length).otherwise(0))
    return stretches.groupBy("owner_id", "date").agg(
        F.sum(length * depth).alias("logged_min"), covered.cast("int").alias("covered_min"),
        F.sum(F.when(depth > 1, length).otherwise(0)).cast("int").alias("double_min"), (1440 - covered).cast("int").alias("untracked_min"),
        F.greatest(F.max(F.when(depth == 0, length)), 1440 - F.max("minute")).cast("int").alias("longest_gap_min"))


def unclassified_labels(blocks: DataFrame, rules) -> DataFrame:
    """Labels only the catch-all matches: block count, distinct owners and hours per exact label."""
    return (
        blocks.where(unmatched_expr(F.col("activity"), rules))
        .groupBy("activity")
        .agg(
            F.count("*").alias("blocks"),
            F.countDistinct("owner_id").alias("owners"),
            (F.sum("duration_min") / 60.0).alias("hours"),
        )
    )


def sleep_drops(classified: DataFrame, k: float = 2.0, n: int = 7, category: str = "Sleep") -> DataFrame:
    """Days whose hours in `category` fall below mean - k sd of the trailing n-row frame.

    The series has one row per owner and date with any block; value is the
    category's hours that day (0 if none).
    """
    daily = classified.groupBy("owner_id", "date").agg(
        (F.sum(F.when(F.col("category") == category, F.col("duration_min")).otherwise(0)) / 60.0).alias("value")
    )
    return series_spikes(daily, ["owner_id"], "date", k=k, n=n, direction="drop")
