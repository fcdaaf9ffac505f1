"""Time-use jobs over a folder of input tables: note ingest, classification, hours, callouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.operators import routines
from daybook.operators import time_use as tu
from daybook.plans import ingest
from daybook.sources import notes

START = dt.date(2024, 7, 1)
AS_OF = dt.date(2025, 6, 30)


def blocks(spark: SparkSession, folder: str, start=START, as_of=AS_OF) -> DataFrame:
    return notes.time_blocks(tables.read(spark, folder, "day_notes"), start, as_of)


def rules(spark: SparkSession, folder: str):
    return tu.load_rules(tables.read(spark, folder, "activity_rules"))


def classified(spark: SparkSession, folder: str, start=START, as_of=AS_OF) -> DataFrame:
    return tu.classify(blocks(spark, folder, start, as_of), rules(spark, folder))


def day_notes_ingest(spark: SparkSession, folder: str, start=START, as_of=AS_OF, out_dir: str | None = None, run: str = "first") -> DataFrame:
    """Parse and store note versions not stored by an earlier run; one row per current time block dated start..as_of.

    Rejected lines are stored beside the blocks.
    """
    lines = ingest.note_lines(tables.read(spark, folder, "day_notes"), out_dir or tables.new_run_dir(spark, "notes"), run)
    return notes.blocks_of(lines.where(F.col("date").between(F.lit(start), F.lit(as_of))))


def day_notes_rejects(spark: SparkSession, folder: str, start=START, as_of=AS_OF) -> DataFrame:
    """Task lines set aside: impossible clocks and empty labels."""
    return notes.time_block_rejects(tables.read(spark, folder, "day_notes"), start, as_of)


def classify_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Every time block with the first rule category whose keyword occurs in its label."""
    return classified(spark, folder).select(*tu.CLASSIFIED_COLUMNS)


def time_in_group(spark: SparkSession, folder: str, group: str = "productive") -> DataFrame:
    """Time blocks whose category is in the productive (default) or leisure group."""
    return tu.in_group(classified(spark, folder), group).select(*tu.CLASSIFIED_COLUMNS)


def time_spent_report(spark: SparkSession, folder: str, group: str = "all") -> DataFrame:
    """Hours per owner, day and category over all blocks or one group."""
    return tu.daily_category_hours(tu.in_group(classified(spark, folder), group))


def day_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each time block as a fractional start hour and a length in hours."""
    return tu.day_timeline(classified(spark, folder))


def daily_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of every day that an owner's notes cover, cover twice or leave open."""
    return tu.daily_coverage(blocks(spark, folder))


def daily_routines(spark: SparkSession, folder: str, min_days: int = routines.MIN_DAYS, min_share: float = routines.MIN_SHARE) -> DataFrame:
    """Categories of activities that follow one another on many of an owner's days."""
    return routines.daily_routines(classified(spark, folder), min_days, min_share)


def unclassified_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that only the catch-all category matches."""
    return tu.unclassified_labels(blocks(spark, folder), rules(spark, folder))


def sleep_drop_callouts(spark: SparkSession, folder: str, k: float = 2.0, n: int = 7) -> DataFrame:
    """Days when an owner's logged sleep falls far below their trailing seven-row pattern."""
    return tu.sleep_drops(classified(spark, folder), k=k, n=n)
