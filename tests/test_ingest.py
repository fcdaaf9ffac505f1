"""Ingests take each document once, over restarts and nights; odd values are set aside, not fatal."""

import datetime as dt
import random

from pyspark.sql import functions as F

from daybook import tables
from daybook.operators.components import connected_components
from daybook.plans import ingest, store
from daybook.sources import config

AT = dt.datetime(2024, 5, 1)
NOTE = "owner_id bigint, doc_id string, file_name string, text string, modified_at timestamp_ntz"


def _notes(spark, *days):
    return spark.createDataFrame([(1, f"n{day}", f"2024-05-{day:02}.md", f"- [x] 09:00 - 10:00 Task {day}", AT) for day in days], NOTE)


def test_note_dated_ahead_is_kept(spark, tmp_path):
    out = str(tmp_path)
    ingest.note_lines(_notes(spark, 1, 9), out, "first")
    lines = ingest.note_lines(_notes(spark, 1, 9, 10), out, "second")
    assert sorted(row.doc_id for row in lines.collect()) == ["n1", "n10", "n9"]


def test_file_that_arrives_during_a_restart_is_kept(spark, tmp_path):
    out = str(tmp_path)

    def stop(_):
        raise InterruptedError

    try:
        ingest.ingest(_notes(spark, 1), "doc_id", stop, out, "notes", "first")
    except InterruptedError:
        pass
    again = ingest.ingest(_notes(spark, 1, 2), "doc_id", lambda new: new.select("doc_id"), out, "notes", "first")
    assert [row.doc_id for row in again.collect()] == ["n1"]
    later = ingest.ingest(_notes(spark, 1, 2), "doc_id", lambda new: new.select("doc_id"), out, "notes", "second")
    assert sorted(row.doc_id for row in later.collect()) == ["n1", "n2"]


def test_ledger_lines_are_stored_with_rejects(spark, tmp_path):
    text = "2024/05/01 Shop\n  Expenses:Food  ₹10.50\n  Expenses:Food:Out:Late:More  ₹3\n"
    docs = spark.createDataFrame([("d1", 1, "ledgers/1/2024-05.ledger", text, AT)], "doc_id string, owner_id bigint, path string, text string, uploaded_at timestamp_ntz")
    lines = ingest.ledger_lines(docs, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/ingested/ledger/run=first").groupBy("kind").count().collect()
    assert lines.count() == 2 and {row.kind: row["count"] for row in kept} == {"posting": 1, "reject": 1}


def test_odd_config_values_stop_nobody(spark):
    def payins(amount):
        return f"2024-05-01: {{amount: {amount}, type: salary}}\n"

    texts = [payins(10), payins(".inf"), payins(".nan"), payins("0x_"), payins(10**20), payins(5) + "? [a]\n: 1\n"]
    docs = spark.createDataFrame([(f"d{i}", i, "payins", "p", text, AT) for i, text in enumerate(texts)],
                                 "doc_id string, owner_id bigint, kind string, path string, text string, modified_at timestamp_ntz")
    assert {row.owner_id: float(row.amount) for row in config.payin_entries(docs).collect()}.get(0) == 10
    assert {row.owner_id for row in config.payin_entries(docs).collect()} <= {0, 5}
    assert 3 in {row.owner_id for row in config.config_rejects(docs).where("kind = 'payins'").collect()}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(300)] + [("x", "y"), ("y", "y"), (None, "x")], "a string, b string")
    found = connected_components(links).collect()
    assert len(found) == 301 and {row.component for row in found} == {"0000", "x"}


LOG = "log_id string, owner_id bigint, log_date date, text string, submitted_at timestamp_ntz"


def test_appended_workouts_may_join_the_stored_table(spark, tmp_path):
    """Stored tables that already hold appended workouts take more of them."""
    folder, kept = str(tmp_path / "in"), str(tmp_path / "store")
    workouts = spark.createDataFrame([(2**62 + 5, 1, dt.date(2024, 1, 1), "Push", AT)], "workout_id bigint, owner_id bigint, workout_date date, muscle_group string, created_at timestamp_ntz")
    sets = spark.createDataFrame([(9, 2**62 + 5)], "set_id bigint, workout_id bigint")
    logs = [(f"l{i}", 1, dt.date(2024, 5, i + 1), "Push\nBench press - 10, 20 - 5, 5", AT) for i in range(4)]
    replay = ("l9", 1, dt.date(2024, 5, 1), logs[0][3], AT)
    workouts.write.parquet(tables.table_path(folder, "workouts"))
    sets.write.parquet(tables.table_path(folder, "workout_sets"))
    counts = []
    for rows in (logs[:2], [*logs[:2], replay], [*logs, replay]):
        spark.createDataFrame(rows, LOG).write.mode("overwrite").parquet(tables.table_path(folder, "workout_logs"))
        counts.append(store.store_workout_logs(spark, folder, kept).count())
    assert counts == [4, 0, 4]
    appended = store.committed(spark, kept, "workout_sets")
    assert appended.select("set_id").distinct().count() == 8 and appended.where(f"workout_id <= {2**62 + 5} OR set_id <= 9").count() == 0
    assert appended.select("workout_id").distinct().count() == 4


def _edited(listed, edits):
    """The same edits one by one on plain lists."""
    for op, name, target in edits:
        if op == "add":
            listed.append([name, target])
        elif op == "delete":
            listed[:] = [goal for goal in listed if goal[0] != name]
        else:
            first = next((goal for goal in listed if goal[0] == name), None)
            if first and target is not None:
                first[1] = target
    return listed
