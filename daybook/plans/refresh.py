"""The scheduled refresh: ingest new files for all owners, then rebuild every report.

Layout under the output folder::

    listed/, ingested/                  parsed rows by source and night (see daybook.plans.ingest)
    amounts/, changes/                  spending totals, changed by each night's uploads (see daybook.plans.spend_totals)
    goals/snapshot=<night>/             the goal list after edits (never edited in place)
    workouts/...                        appended workouts (see daybook.plans.store)
    reports/<night>/<report>/           rebuilt report tables

Resuming: a night's step is skipped when a later attempt finds it complete, so a run
that failed part way resumes where it stopped. Notes are ingested whatever their date and
filtered when read, so a note written ahead of its day is there when the day comes.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.operators import callouts as co
from daybook.operators import goals as go
from daybook.operators import spending as sp
from daybook.operators import time_use as tu
from daybook.operators import workouts as wo
from daybook.operators.names import canonicalize, load_vocabulary
from daybook.plans import ingest, spend_totals, store
from daybook.sources import config, ledger, notes, topics
from daybook.sources import workout_logs as wl

AS_OF = dt.date(2025, 6, 30)
NOTES_START = dt.date(2024, 1, 1)
TIME_SPENT_START = dt.date(2024, 7, 1)
REPORTS_AT_ONCE = 4


def nightly_refresh(spark: SparkSession, folder: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Run the refresh for the night of `as_of`; returns (table, rows) for every table written."""
    out = out_dir or tables.new_run_dir(spark, "refresh")
    night = as_of.isoformat()

    def read(name: str) -> DataFrame:
        return tables.read(spark, folder, name)

    lines = ingest.ledger_lines(read("ledger_docs"), out, night)
    postings, ledger_rejects = ledger.postings_of(lines), ledger.rejects_of(lines)
    note_rows = ingest.note_lines(read("day_notes"), out, night).where(F.col("date").between(F.lit(NOTES_START), F.lit(as_of)))
    blocks, note_rejects = notes.blocks_of(note_rows), notes.rejects_of(note_rows)
    topic_rows = ingest.ingest(read("topic_notes"), "doc_id", topics.topic_rows, out, "topics", night)

    # Workouts: parsed logs are appended to the store once per workout.
    logs = read("workout_logs")
    store.append_workouts(spark, logs, read("workouts"), read("workout_sets"), f"{out}/workouts")
    appended = store.committed(spark, f"{out}/workouts", "workout_sets")
    history = wo.workout_history(read("workouts"), read("workout_sets"))
    if appended is not None:
        history = history.unionByName(appended.select(
            "owner_id", "workout_id", "set_id", F.col("workout_date").alias("date"), "muscle_group",
            "exercise_name", "set_number", "weight_kg", "reps", "notes"))

    # Goals: a new snapshot for the night.
    goal_snapshot = ingest.write_once(
        go.apply_goal_edits(config.goal_list(read("config_docs")), read("goal_edits")), f"{out}/goals/snapshot={night}")

    rules = tu.load_rules(read("activity_rules"))
    classified = tu.classify(blocks, rules)
    # Spending totals change by what the night's uploads add and replace.
    totals = spend_totals.refresh_totals(read("ledger_docs"), out, run=night).where(F.col("date") <= F.lit(as_of))
    payins = config.payin_entries(read("config_docs"))
    series = co.metric_series(read("metric_days"))
    vocab = load_vocabulary(read("exercise_vocab"))
    enriched = wo.enrich_sets(history, canonicalize(history, vocab))

    reports = {
        "postings": postings,
        "time_blocks": blocks,
        "topics": topic_rows,
        "runway_report": sp.runway(
            sp.current_burn(sp.weighted_burn(sp.monthly_spend(totals))),
            sp.latest_net_worth(read("net_worth_snapshots"), as_of)),
        "monthly_net_report": sp.monthly_net(payins, postings),
        "monthly_category_spend": sp.monthly_category_spend(totals),
        "time_spent_report": tu.daily_category_hours(classified.where(F.col("date") >= F.lit(TIME_SPENT_START))),
        "goal_progress_report": go.goal_progress(go.active_goals(goal_snapshot, as_of), classified, as_of),
        "callout_feed_report": co.callout_feed(series),
        "volume_progression": wo.volume_progression(enriched),
        "parse_quality_report": _quality(ledger_rejects, note_rejects, wl.workout_rejects(logs),
                                         config.config_rejects(read("config_docs"))),
    }

    def write(name: str) -> tuple[str, int, str]:
        path = f"{out}/reports/{night}/{name}"
        return name, ingest.write_once(reports[name], path).count(), path

    # Reports do not depend on each other, so one fills the cores that another's last tasks leave idle.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written = list(pool.map(inheritable_thread_target(spark)(write), reports))
    return spark.createDataFrame(written, "table string, rows bigint, path string")


def _quality(ledger_rejects: DataFrame, note_rejects: DataFrame, log_rejects: DataFrame, config_rejects: DataFrame):
    parts = [
        ledger_rejects.select("owner_id", F.lit("ledger").alias("source"), "reason", F.col("doc_id").alias("document")),
        note_rejects.select("owner_id", F.lit("notes").alias("source"), "reason", F.col("doc_id").alias("document")),
        log_rejects.select("owner_id", F.lit("workouts").alias("source"), "reason", F.col("log_id").alias("document")),
        config_rejects.select("owner_id", F.lit("config").alias("source"), "reason", F.col("doc_id").alias("document")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("owner_id", "source", "reason").agg(
        F.count("*").alias("rejects"), F.countDistinct("document").alias("documents"))
