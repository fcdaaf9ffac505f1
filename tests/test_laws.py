"""Jobs without a fixed SQL statement, checked against exact counterparts, laws and round trips."""

import datetime as dt

from pyspark.sql import functions as F
from daybook.plans import callouts, spending, store, time_use, workouts
from tests.conftest import rows_of_spark


def test_approx_quantiles_rank_bound(spark, folder):
    series = callouts.series(spark, folder)
    values = {}
    for r in series.collect():
        values.setdefault((r.owner_id, r.metric), []).append(r.value)
    for r in callouts.approx_metric_quantiles(spark, folder).collect():
        v = sorted(values[(r.owner_id, r.metric)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_exercises_bounds(spark, folder):
    sets = workouts.tables.read(spark, folder, "workout_sets")
    total = sets.count()
    counts = {r.exercise_name: r["count"] for r in sets.groupBy("exercise_name").count().collect()}
    got = {r.exercise_name: r.est_sets for r in workouts.approx_top_exercises(spark, folder).collect()}
    assert {n for n, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[n] >= 0.009 * total and abs(got[n] - counts[n]) <= 0.001 * total for n in got)


def test_append_sets_is_ingest_for_any_cutoff(spark, folder):
    cols = ["owner_id", "log_id", "date", "line_no", "exercise_name", "set_number", "weight_kg", "reps", "volume"]
    whole = rows_of_spark(workouts.workout_log_ingest(spark, folder).select(*cols))
    for cutoff in (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2030, 1, 1)):
        assert rows_of_spark(workouts.append_sets(spark, folder, cutoff)) == whole


def test_csv_round_trips_are_exact(spark, folder, tmp_path):
    got = store.postings_csv_roundtrip(spark, folder, str(tmp_path / "p"))
    assert rows_of_spark(got) == rows_of_spark(spending.ledger_postings_ingest(spark, folder))
    got = store.time_blocks_csv_roundtrip(spark, folder, str(tmp_path / "b"))
    assert rows_of_spark(got) == rows_of_spark(time_use.day_notes_ingest(spark, folder))


def test_monthly_spend_is_category_total(spark, folder):
    by_cat = spending.monthly_category_spend(spark, folder).groupBy("owner_id", "month").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"))
    assert rows_of_spark(by_cat) == rows_of_spark(spending.monthly_spend(spark, folder))



def test_breakdown_panels_equal_separate_totals(spark, folder):
    from daybook.functions.calendar import period_label
    from daybook.operators import spending as sp

    rows = sp.without_loans(sp.default_spend(spending.spend(spark, folder)), True)
    label = period_label(F.col("date"), "monthly")
    total = rows.groupBy("owner_id", label.alias("period_label")).agg(F.sum("amount").alias("amount")).select(
        "owner_id", F.lit("total").alias("panel"), "period_label", F.lit(None).cast("string").alias("category"), "amount")
    by_level = sp.spend_by_level(rows).select("owner_id", F.lit("by_level").alias("panel"), "period_label", "category", "amount")
    drill = sp.category_drilldown(rows).select(
        "owner_id", F.lit("drilldown").alias("panel"), "period_label", F.col("level3").alias("category"), "amount")
    want = total.unionByName(by_level).unionByName(drill).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    assert rows_of_spark(spending.expense_breakdown_report(spark, folder)) == rows_of_spark(want)
