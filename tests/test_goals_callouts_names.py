"""Hand-worked cases for goals, callouts and exercise names, on small tables built here."""

import datetime as dt
from daybook.operators import names as nm
from daybook.operators import time_use as tu

GOAL_SCHEMA = (
    "owner_id bigint, ordinal int, name string, target double, unit string, direction string, "
    "start_date date, end_date date, include_weekends boolean, frequency string"
)
EDIT_SCHEMA = (
    "edit_id bigint, owner_id bigint, edited_at timestamp_ntz, op string, name string, target double, "
    "unit string, direction string, start_date date, end_date date, include_weekends boolean, frequency string"
)
SEP1, SEP30 = dt.date(2024, 9, 1), dt.date(2024, 9, 30)


def _goal(owner, ordinal, name, target, direction="greater", weekends=True):
    return (owner, ordinal, name, float(target), "hours", direction, SEP1, SEP30, weekends, None)


def test_classification_rules(spark):
    rules = [(1, "Sleep", "Sleep"), (2, "Admin", "Bus"), (7, "Reflection", "Review"), (10, "Chess", "Chess"),
             (13, "Filler", "")]
    blocks = spark.createDataFrame([("Business plan",), ("Chess review",), ("Idle",), ("SLEEP",)], "activity string")
    got = [r.c for r in blocks.select(tu.category_expr(blocks.activity, rules).alias("c")).collect()]
    assert got == ["Admin", "Reflection", "Filler", "Sleep"]
    assert [r.c for r in blocks.select(tu.category_expr(blocks.activity, rules[:2]).alias("c")).collect()][2] == "Other"


def test_canonical_names(spark):
    vocab = [(1, "Bench press", "bench press", "bench press"), (2, "Shoulder press", "shoulder press", "press shoulder"),
             (3, "Row", "row", "row")]
    names = spark.createDataFrame(
        [("Barbell bench press", 1), ("  SHOULDER-press ", 1), ("press shoulder", 1), ("", 1)],
        "exercise_name string, uses bigint")
    out = {r.exercise_name: (r.canonical, r.score) for r in nm.canonical_names(names, vocab).collect()}
    assert out["Barbell bench press"] == ("Bench press", 90)
    assert out["  SHOULDER-press "] == ("Shoulder press", 100)
    assert out["press shoulder"] == ("Shoulder press", 95)
    assert out[""] == ("Bench press", 0)
