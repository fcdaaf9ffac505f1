"""Streams stopped and restarted part way give the batch result; the workout store appends once."""

import datetime as dt
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook import tables
from daybook.plans import store
from daybook.sources import ledger, notes
from daybook.streaming import jobs


def _land(df, folder, name, parts, staging):
    """Write a table as several files, as an upload folder would receive them; returns the file paths."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    order = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*df.columns[:2])))
    files = []
    for i in range(1, parts + 1):
        out = f"{staging}/{name}-{i}"
        order.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        files.append(f"{out}/{part}")
    return files


def _arrive(file, folder, name, i):
    os.rename(file, f"{folder}/{name}.parquet/part-{i}.parquet")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_stream_restarts(spark, tmp_path):
    src = tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "ledger_docs")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    files = _land(src, landing, "ledger_docs", 4, str(tmp_path / "staging"))
    # The first run sees only the files landed so far and stops; the second resumes from its checkpoint.
    for i in (0, 1):
        _arrive(files[i], landing, "ledger_docs", i)
    jobs.ledger_stream_ingest(spark, landing, state)
    for i in (2, 3):
        _arrive(files[i], landing, "ledger_docs", i)
    got = jobs.ledger_stream_ingest(spark, landing, state)
    assert _rows(got) == _rows(ledger.ledger_postings(src))


def test_notes_stream_matches_batch(spark, tmp_path):
    src = tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "day_notes")
    landing = str(tmp_path / "landing")
    for i, f in enumerate(_land(src, landing, "day_notes", 3, str(tmp_path / "staging"))):
        _arrive(f, landing, "day_notes", i)
    got = jobs.day_notes_stream_blocks(spark, landing, str(tmp_path / "state"))
    assert _rows(got) == _rows(notes.time_blocks(src))


def test_metric_stream_withdraws_stale_callouts(spark, tmp_path):
    day0 = dt.date(2024, 1, 1)
    schema = "owner_id bigint, metric string, day date, value double, recorded_at timestamp_ntz"
    base = [(1, "steps", day0 + dt.timedelta(i), 10.0, dt.datetime(2024, 2, 1)) for i in range(6)]
    spike = [(1, "steps", day0 + dt.timedelta(6), 80.0, dt.datetime(2024, 2, 1))]
    fix = [(1, "steps", day0 + dt.timedelta(6), 10.0, dt.datetime(2024, 2, 2))]  # a later correction
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.createDataFrame(base + spike, schema).coalesce(1).write.mode("append").parquet(f"{folder}/metric_days.parquet")
    first = jobs.metric_stream_spikes(spark, folder, state)
    assert first.count() == 1
    spark.createDataFrame(fix, schema).coalesce(1).write.mode("append").parquet(f"{folder}/metric_days.parquet")
    assert jobs.metric_stream_spikes(spark, folder, state).count() == 0


def test_workout_stream_restarts(spark, tmp_path):
    """Logs that land in parts, some of them twice, are stored once, as by one batch."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    files = _land(tables.read(spark, folder, "workout_logs"), landing, "workout_logs", 3, str(tmp_path / "staging"))
    for name in ("workouts", "workout_sets"):
        tables.read(spark, folder, name).write.parquet(tables.table_path(landing, name))
    for i, file in enumerate(files):
        shutil.copyfile(file, f"{landing}/workout_logs.parquet/again-{i}.parquet")
        _arrive(file, landing, "workout_logs", i)
        found = jobs.workout_log_stream_store(spark, landing, state)
    assert jobs.workout_log_stream_store(spark, landing, state).count() == found.count()
    once = store.store_workout_logs(spark, folder, str(tmp_path / "once"))
    assert _rows(found.drop("source_log_id")) == _rows(once.select(*found.columns).drop("source_log_id"))


def test_store_appends_once(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store_dir = str(tmp_path / "store")
    first = store.store_workout_logs(spark, folder, store_dir)
    assert first.count() > 0
    assert first.groupBy("source_log_id", "line_no", "set_number").count().where("count > 1").count() == 0
    assert store.store_workout_logs(spark, folder, store_dir).count() == 0
    assert _rows(store.stored_sets(spark, store_dir)) == _rows(first)
    # Replays (same owner, date and text) are stored once, under their smallest log id.
    logs = tables.read(spark, folder, "workout_logs")
    groups = logs.groupBy("owner_id", "log_date", "text").agg(F.min("log_id").alias("first"))
    stored_ids = {r.source_log_id for r in first.select("source_log_id").distinct().collect()}
    assert stored_ids <= {r.first for r in groups.collect()}
