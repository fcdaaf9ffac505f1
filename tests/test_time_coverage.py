"""Coverage of days by time blocks: hand-worked days, and the sum of all durations."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from daybook.operators import time_use as tu
from daybook.plans import time_use

DAY = dt.date(2024, 12, 31)
NEXT = dt.date(2025, 1, 1)


def _coverage(spark, rows):
    blocks = spark.createDataFrame(rows, "owner_id bigint, date date, start_min int, duration_min int")
    return {tuple(row)[:2]: tuple(row)[2:] for row in tu.daily_coverage(blocks).collect()}


def test_hand_worked_days(spark):
    found = _coverage(spark, [
        (1, DAY, 60, 60), (1, DAY, 90, 60), (1, DAY, 150, 30), (1, DAY, 1380, 120),  # an overlap, a touch, and one past midnight
        (2, DAY, 600, 10), (2, DAY, 600, 10), (2, DAY, 600, 0),  # twice the same, and no length
        (3, DAY, 0, 1439), (3, DAY, 1439, 1), (4, DAY, 700, 0)])
    assert found == {
        (1, DAY): (210, 180, 30, 1260, 1200), (1, NEXT): (60, 60, 0, 1380, 1380),
        (2, DAY): (20, 10, 10, 1430, 830), (3, DAY): (1440, 1440, 0, 0, 0)}


def test_equals_a_count_of_minutes(spark):
    pick = random.Random(8)
    rows = [(owner, DAY, pick.randrange(1440), pick.choice([0, 1, 30, 400, 1439])) for owner in range(60) for _ in range(pick.randrange(1, 9))]
    depth = {}
    for owner, date, start, length in rows:
        for minute in range(start, start + length):
            day = depth.setdefault((owner, date + dt.timedelta(minute // 1440)), [0] * 1440)
            day[minute % 1440] += 1
    want = {}
    for key, day in depth.items():
        gaps = "".join("x" if n else "-" for n in day).split("x")
        covered = sum(n > 0 for n in day)
        want[key] = (sum(day), covered, sum(n > 1 for n in day), 1440 - covered, max(map(len, gaps)))
    assert _coverage(spark, rows) == want


def test_logged_minutes_add_up_to_all_durations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    logged = time_use.daily_time_coverage(spark, folder).groupBy("owner_id").agg(F.sum("logged_min").alias("n"))
    durations = time_use.blocks(spark, folder).where("duration_min > 0").groupBy("owner_id").agg(F.sum("duration_min").alias("n"))
    assert sorted(map(tuple, logged.collect())) == sorted(map(tuple, durations.collect()))
