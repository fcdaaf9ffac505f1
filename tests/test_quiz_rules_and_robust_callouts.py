"""Quizzes drawn by weight, classification by many keywords, and callouts by median."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from daybook.operators import time_use as tu
from daybook.operators import topics as tp
from daybook.plans import callouts, callouts_sql, time_use
from tests.conftest import assert_same_rows

DAY = dt.date(2024, 1, 1)


def test_quizzes_follow_the_weights(spark):
    """Over many owners with the same topics, ordered pairs come as often as drawing without putting back gives them."""
    weights = {"a": 4.0, "b": 2.0, "c": 1.0, "d": 1.0}
    n = 20_000
    table = spark.createDataFrame([(topic, weight) for topic, weight in [*weights.items(), ("a", 0.5), ("never", 0.0), ("unknown", None)]], "topic string, weight double")
    quizzes = tp.draw_quiz(table.withColumn("owner_id", F.explode(F.sequence(F.lit(1), F.lit(n)))), questions=2)
    pairs = Counter(tuple(row.pair) for row in quizzes.groupBy("owner_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("question", "topic"))), lambda q: q["topic"]).alias("pair")).collect())
    for a, b in permutations(weights, 2):
        expected = n * weights[a] / 8 * weights[b] / (8 - weights[a])
        assert abs(pairs[a, b] - expected) < 5 * expected**0.5
    assert sum(pairs.values()) == n == sum(n for pair, n in pairs.items() if set(pair) <= set(weights))


def test_many_keywords_give_the_same_categories(spark, folder):
    blocks, rules = time_use.blocks(spark, folder), time_use.rules(spark, folder)
    same = tu.category_by_automaton(F.col("activity"), rules).eqNullSafe(tu.category_expr(F.col("activity"), rules))
    assert blocks.where(~same).count() == 0
    pick = random.Random(15)
    many = [(pick.randrange(50), f"c{pick.randrange(9)}", "".join(pick.choices("abcdé ", k=pick.randint(2, 7)))) for _ in range(50_000)]
    labels = ["", None, "ABCÉ", "xyz", *("".join(pick.choices("abcdeéx ", k=pick.randint(0, 12))) for _ in range(300))]
    found = tu.classify(spark.createDataFrame([(label,) for label in labels], "activity string"), many).collect()
    for row in found:
        hits = [(ordinal, category) for ordinal, category, keyword in many if row.activity is not None and keyword in row.activity.lower()]
        assert row.category == (min(hits)[1] if hits else "Other"), row


def test_too_many_rules(spark, monkeypatch):
    monkeypatch.setattr(tu, "MAX_RULES", 2)
    with pytest.raises(ValueError):
        tu.load_rules(spark.createDataFrame([(1, "a", x) for x in "abc"], "ordinal int, category string, keyword string"))


def _series(spark, *values):
    return spark.createDataFrame([(1, "steps", DAY + dt.timedelta(i), value) for i, value in enumerate(values)], "owner_id bigint, metric string, day date, value double")


def test_robust_callouts_match_reference_sql(spark, duck, folder):
    assert_same_rows(callouts.robust_callouts(spark, folder), duck, callouts_sql.ROBUST_CALLOUTS_SQL)
