"""Correlations of daily measures: reference SQL, a plain formula, and what must not change them."""

import datetime as dt
import math
import random

import pytest

from daybook.operators import habits as ha
from daybook.plans import habits, habits_sql
from tests.conftest import assert_same_rows

DAY = dt.date(2024, 1, 1)
SCHEMA = "owner_id bigint, date date, measure string, value double"


def made_up_measures():
    pick = random.Random(9)
    for owner in range(4):
        for day in range(60):
            mood = pick.gauss(0, 1)
            for name, value in {"a": mood, "b": -2 * mood + pick.gauss(0, 1), "é": pick.gauss(5, 3), "flat": 7.0}.items():
                if pick.random() < 0.8:
                    yield owner, DAY + dt.timedelta(day), name, value


def plain_correlations(rows, min_days):
    days = {}
    for owner, date, name, value in rows:
        days.setdefault((owner, name), {})[date] = value
    for (owner, a), first in days.items():
        for (other, b), second in days.items():
            shared = first.keys() & second.keys()
            if owner == other and a < b and len(shared) >= min_days:
                x, y = [first[date] for date in shared], [second[date] for date in shared]
                mean_x, mean_y = math.fsum(x) / len(x), math.fsum(y) / len(y)
                if min(x) < max(x) and min(y) < max(y):
                    up = math.fsum((p - mean_x) * (q - mean_y) for p, q in zip(x, y))
                    yield (owner, a, b), (len(x), up / math.sqrt(math.fsum((p - mean_x) ** 2 for p in x) * math.fsum((q - mean_y) ** 2 for q in y)))


def _found(spark, rows, min_days=30):
    return {tuple(row)[:3]: (row.days, row.correlation) for row in ha.correlations(spark.createDataFrame(rows, SCHEMA), min_days).collect()}


def test_equals_the_plain_formula(spark):
    rows = list(made_up_measures())
    found, want = _found(spark, rows), dict(plain_correlations(rows, 30))
    assert found.keys() == want.keys() and len(want) >= 10
    for key, (days, correlation) in want.items():
        assert found[key] == (days, pytest.approx(correlation, abs=2e-9))
    assert _found(spark, rows, 48).keys() == dict(plain_correlations(rows, 48)).keys()


def test_an_added_constant_changes_nothing(spark):
    rows = list(made_up_measures())
    moved = [(owner, date, name, value + 1e6 if name == "a" else value) for owner, date, name, value in rows]
    found, after = _found(spark, rows), _found(spark, moved)
    assert found.keys() == after.keys()
    assert all(abs(found[key][1] - after[key][1]) < 3e-9 for key in found)


def test_odd_values_are_ignored(spark):
    rows = list(made_up_measures())
    odd = [(owner, DAY - dt.timedelta(i), name, value) for i, value in enumerate([math.inf, -math.inf, math.nan, None], 1) for owner in range(4) for name in "ab"]
    assert _found(spark, rows + odd) == _found(spark, rows)


def test_a_day_with_blocks_counts_other_categories_as_zero(spark):
    hours = spark.createDataFrame([(1, DAY, "Work", 2.0), (1, DAY + dt.timedelta(1), "Chess", 0.0), (2, DAY, "Chess", 1.0)],
                                  "owner_id bigint, date date, category string, hours double")
    found = {(row.owner_id, row.date.day, row.measure): row.value for row in ha.category_hours(hours).collect()}
    assert found == {(1, 1, "hours Work"): 2.0, (1, 1, "hours Chess"): 0.0, (1, 2, "hours Work"): 0.0, (1, 2, "hours Chess"): 0.0, (2, 1, "hours Chess"): 1.0}


def test_matches_reference_sql(spark, duck, folder):
    assert_same_rows(habits.habit_correlations(spark, folder), duck, habits_sql.HABIT_CORRELATIONS_SQL)
