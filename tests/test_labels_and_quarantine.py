"""Dashboard labels, quarantined lines, similar topics and recurring payments on hand-worked rows."""

import datetime as dt
import os
from decimal import Decimal
from daybook.operators import spending as sp
from daybook.operators import topics as tp
from daybook.plans import spending, spending_sql
from tests.conftest import assert_same_rows

MONDAY = dt.date(2024, 9, 2)


def _label(spark, label, schema, *row):
    return spark.createDataFrame([row], schema).select(label).first()[0]


def test_similar_topics_by_hand(spark):
    rows = [(1, "War of 1812"), (1, "the WAR  of 1812"), (1, "1812, war: of, of"), (1, "War"), (1, "..."), (2, "War of 1812"), (1, "Étude é"), (1, "É étude x y")]
    found = tp.similar_topics(spark.createDataFrame(rows, "owner_id bigint, topic string")).collect()
    assert {(row.topic_a, row.topic_b, row.similarity) for row in found} == {
        ("the war of 1812", "war of 1812", 0.75), ("1812, war: of, of", "the war of 1812", 0.75), ("1812, war: of, of", "war of 1812", 1.0)}


def test_recurring_payments_by_hand(spark):
    def paid(month, year=2024, level3=None, amount=10, day=1, description="Rent"):
        return 1, dt.date(year, month, day), description, Decimal(amount), "Expenses", "Home", level3

    rows = [paid(11, 2023), paid(12, 2023), paid(1), paid(1, day=31, amount=5), paid(3), paid(4), paid(6), paid(7), paid(8),
            paid(1, level3="x"), paid(2, level3="x"), paid(2, description="rent")]
    spend = spark.createDataFrame(rows, "owner_id bigint, date date, description string, amount decimal(18,2), level1 string, level2 string, level3 string")
    found = {tuple(row)[5:] for row in sp.recurring_payments(spend).collect()}
    assert found == {("2023-11", "2024-01", 3, 4, Decimal(35)), ("2024-06", "2024-08", 3, 3, Decimal(30))}


def test_recurring_payments_match_reference_sql(spark, duck, folder):
    assert_same_rows(spending.recurring_payments(spark, folder), duck, spending_sql.RECURRING_PAYMENTS_SQL)
