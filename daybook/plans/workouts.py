"""Workout jobs over a folder of input tables: log ingest, stored history, names and progression."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.operators import names as nm
from daybook.operators import workouts as wo
from daybook.operators.clusters import name_clusters
from daybook.plans import ingest
from daybook.sources import workout_logs as wl

APPEND_CUTOFF = dt.datetime(2025, 1, 1)
AS_OF = dt.date(2025, 6, 30)


def parsed_sets(spark: SparkSession, folder: str) -> DataFrame:
    return wl.workout_sets(tables.read(spark, folder, "workout_logs"))


def workout_log_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, run: str = "first") -> DataFrame:
    """Parse and store workout logs not stored by an earlier run; one row per set of all stored logs.

    A log with a bad line is rejected whole; rejects are stored beside the sets.
    """
    return wl.sets_of(ingest.ingest(tables.read(spark, folder, "workout_logs"), "log_id", wl.parse_workout_lines,
                                    out_dir or tables.new_run_dir(spark, "workout_logs"), "workout_logs", run, ("kind",)))


def workout_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rejected workout log with its first bad line and reason."""
    return wl.workout_rejects(tables.read(spark, folder, "workout_logs"))


def append_sets(spark: SparkSession, folder: str, cutoff=APPEND_CUTOFF) -> DataFrame:
    """Sets of logs submitted before cutoff followed by those submitted at or after it, all kept."""
    logs = tables.read(spark, folder, "workout_logs")
    cols = ["owner_id", "log_id", "date", "line_no", "exercise_name", "set_number", "weight_kg", "reps", "volume"]
    history = wl.workout_sets(logs.where(F.col("submitted_at") < F.lit(cutoff))).select(*cols)
    new = wl.workout_sets(logs.where(F.col("submitted_at") >= F.lit(cutoff))).select(*cols)
    return history.unionByName(new)


def history(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return wo.workout_history(
        tables.read(spark, folder, "workouts"), tables.read(spark, folder, "workout_sets"), start_date, end_date)


def workout_history(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Stored workouts joined to their sets, newest first."""
    return wo.ordered_history(history(spark, folder, start_date, end_date))


def vocabulary(spark: SparkSession, folder: str):
    return nm.load_vocabulary(tables.read(spark, folder, "exercise_vocab"))


def canonicalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw stored exercise name with its closest standard name and score."""
    return nm.canonicalize(tables.read(spark, folder, "workout_sets"), vocabulary(spark, folder)).select(
        "exercise_name", "canonical", "score")


def enrich_sets(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Stored sets with week start, recomputed volume and canonical exercise name."""
    # Names come from the sets alone, so the join of sets and workouts runs once.
    canonical = nm.canonicalize(tables.read(spark, folder, "workout_sets"), vocabulary(spark, folder))
    return wo.enrich_sets(history(spark, folder, start_date, end_date), canonical)


def volume_progression(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Progression per day, week, muscle group and standard exercise."""
    return wo.volume_progression(enrich_sets(spark, folder, start_date, end_date))


def weekly_muscle_volume(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Recomputed volume per owner, muscle group and week."""
    return wo.weekly_muscle_volume(history(spark, folder, start_date, end_date))


def training_frequency(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Number of sets per owner, week and muscle group."""
    return wo.training_frequency(history(spark, folder, start_date, end_date))


def personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Heaviest weight per owner and standard exercise with the first date it was lifted."""
    return wo.personal_bests(enrich_sets(spark, folder))


def weekly_training_streaks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Longest and current runs of consecutive active weeks per owner."""
    return wo.weekly_training_streaks(tables.read(spark, folder, "workouts"), as_of)


def duplicate_log_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Workout logs submitted more than once."""
    return wo.duplicate_submissions(tables.read(spark, folder, "workout_logs"))


def exercise_summary(spark: SparkSession, folder: str, exercise_name=None, start_date=None, end_date=None) -> DataFrame:
    """Volume, weight and rep statistics per owner and raw exercise name over parsed sets."""
    return wo.exercise_summary(parsed_sets(spark, folder), exercise_name, start_date, end_date)


def exercise_progress(spark: SparkSession, folder: str, exercise_name: str = "Bench press") -> DataFrame:
    """Daily progress of one exercise per owner over parsed sets."""
    return wo.exercise_progress(parsed_sets(spark, folder), exercise_name)


def unknown_exercise_names(spark: SparkSession, folder: str, min_score: int = 80) -> DataFrame:
    """Raw stored names that match no standard name well, with their set counts."""
    sets = tables.read(spark, folder, "workout_sets")
    return wo.unknown_names(nm.canonicalize(sets, vocabulary(spark, folder)), min_score)


def approx_top_exercises(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Raw exercise names used by at least 1% of stored sets, with counts and shares."""
    return wo.top_names(tables.read(spark, folder, "workout_sets"), support)


def exercise_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stored exercise names grouped into clusters of near-identical spellings."""
    return name_clusters(tables.read(spark, folder, "workout_sets"))
