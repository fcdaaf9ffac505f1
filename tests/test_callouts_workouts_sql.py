"""Callout and stored-workout jobs against their reference SQL in DuckDB."""

import pytest

from daybook.plans import callouts, callouts_sql, workouts, workouts_sql
from tests.conftest import assert_same_rows

CASES = [
    (callouts.rolling_stats, callouts_sql.ROLLING_STATS_SQL),
    (callouts.spike_callouts, callouts_sql.SPIKE_CALLOUTS_SQL),
    (callouts.drop_callouts, callouts_sql.DROP_CALLOUTS_SQL),
    (callouts.threshold_callouts, callouts_sql.THRESHOLD_CALLOUTS_SQL),
    (callouts.callouts_last_week, callouts_sql.CALLOUTS_LAST_WEEK_SQL),
    (callouts.callouts_buffered, callouts_sql.CALLOUTS_BUFFERED_SQL),
    (callouts.callout_feed_report, callouts_sql.CALLOUT_FEED_REPORT_SQL),
    (workouts.workout_history, workouts_sql.WORKOUT_HISTORY_SQL),
    (workouts.training_frequency, workouts_sql.TRAINING_FREQUENCY_SQL),
    (workouts.duplicate_log_submissions, workouts_sql.DUPLICATE_LOG_SUBMISSIONS_SQL),
    (workouts.weekly_training_streaks, workouts_sql.WEEKLY_TRAINING_STREAKS_SQL),
    (workouts.approx_top_exercises, workouts_sql.APPROX_TOP_EXERCISES_SQL),
    (workouts.canonicalize_names, workouts_sql.CANONICALIZE_NAMES_SQL),
    (workouts.unknown_exercise_names, workouts_sql.UNKNOWN_EXERCISE_NAMES_SQL),
    (workouts.enrich_sets, workouts_sql.ENRICH_SETS_SQL),
    (workouts.volume_progression, workouts_sql.VOLUME_PROGRESSION_SQL),
    (workouts.weekly_muscle_volume, workouts_sql.WEEKLY_MUSCLE_VOLUME_SQL),
    (workouts.personal_bests, workouts_sql.PERSONAL_BESTS_SQL),
    (workouts.workout_log_ingest, workouts_sql.WORKOUT_LOG_INGEST_SQL),
    (workouts.append_sets, workouts_sql.APPEND_SETS_SQL),
    (workouts.exercise_summary, workouts_sql.EXERCISE_SUMMARY_SQL),
    (workouts.exercise_progress, workouts_sql.EXERCISE_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, folder, job, sql):
    assert_same_rows(job(spark, folder), duck, sql)


def test_feed_is_newest_first(spark, folder):
    rows = callouts.callout_feed_report(spark, folder).select("date", "std_devs_away").collect()
    dates = [r.date for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_history_is_presented_in_order(spark, folder):
    rows = workouts.workout_history(spark, folder).select("date", "exercise_name", "set_number").collect()
    keys = [(-r.date.toordinal(), r.exercise_name, r.set_number) for r in rows]
    assert keys == sorted(keys)
