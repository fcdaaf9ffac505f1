"""Streaming ingest: keep the parsed tables current as files arrive, resumable after a stop.

Every stream reads new Parquet files from a folder (``readStream``), and a
``foreachBatch`` step writes the batch's output under ``run=<batch id>``
with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; the checkpoint records which batches are
done. Readers combine the runs:

- ledgers and notes are upserted by document: each batch also records the
  versions it saw, and the current rows are those of the latest version
  per (owner, path) or (owner, file name), whatever order files arrive in;
- metric callouts keep each series in the stream's state, and a batch judges
  only the days that its records can change; the latest verdict on a day
  wins, so late and corrected records update or withdraw earlier callouts;
- workout logs go through the same append step as the batch store, which
  skips workouts already stored, so replays add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.operators import callouts as co
from daybook.plans import store
from daybook.plans.ingest import exists, is_dir
from daybook.sources import ledger, notes
from daybook.streaming.series import changed_days


def source_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """New files of one input table as a stream.

    The table ``<folder>/<name>.parquet`` is either a folder that files land
    in, or a single file (then its parent folder is watched for that name).
    """
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, process) -> None:
    """Process everything available now, batch by batch, then stop (resumes from the checkpoint)."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write(df: DataFrame, state_dir: str, table: str, batch_id: int, *partition_by: str) -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{state_dir}/{table}/run={batch_id}")


def _latest(versions: DataFrame, keys, order) -> DataFrame:
    return versions.groupBy(*keys).agg(F.max(F.struct(order, "doc_id")).alias("v")).select(F.col("v.doc_id").alias("doc_id"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


# ---- ledgers -------------------------------------------------------------

def ledger_batch(state_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        _write(ledger.parse_ledger_lines(batch.select("owner_id", "doc_id", "text")), state_dir, "lines", batch_id)
        _write(batch.select("owner_id", "path", "doc_id", "uploaded_at"), state_dir, "versions", batch_id)

    return process


def current_ledger_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Posting and reject rows of the latest upload per (owner, path) among all processed batches."""
    versions = _read_or_none(spark, f"{state_dir}/versions")
    if versions is None:
        return None
    lines = spark.read.parquet(f"{state_dir}/lines")
    return lines.join(_latest(versions, ["owner_id", "path"], "uploaded_at"), "doc_id", "left_semi").drop("run")


def ledger_stream_ingest(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Ingest ledger files as they land; returns the current postings."""
    state_dir = state_dir or tables.new_run_dir(spark, "ledger_stream")
    run_until_caught_up(source_stream(spark, folder, "ledger_docs", max_files), f"{state_dir}/_checkpoint",
                        ledger_batch(state_dir))
    return ledger.postings_of(current_ledger_lines(spark, state_dir))


# ---- day notes -----------------------------------------------------------

def notes_batch(state_dir: str, start=notes.DEFAULT_START, as_of=notes.DEFAULT_AS_OF):
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = notes.parse_note_lines(batch.select("owner_id", "doc_id", "file_name", "text"), start, as_of)
        _write(parsed, state_dir, "lines", batch_id)
        _write(batch.select("owner_id", "file_name", "doc_id", "modified_at"), state_dir, "versions", batch_id)

    return process


def current_note_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    versions = _read_or_none(spark, f"{state_dir}/versions")
    if versions is None:
        return None
    lines = spark.read.parquet(f"{state_dir}/lines")
    return lines.join(_latest(versions, ["owner_id", "file_name"], "modified_at"), "doc_id", "left_semi").drop("run")


def day_notes_stream_blocks(spark: SparkSession, folder: str, state_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Keep the time-block table current as note files arrive or are edited."""
    state_dir = state_dir or tables.new_run_dir(spark, "notes_stream")
    run_until_caught_up(source_stream(spark, folder, "day_notes", max_files), f"{state_dir}/_checkpoint",
                        notes_batch(state_dir))
    return notes.blocks_of(current_note_lines(spark, state_dir))


# ---- metric callouts -----------------------------------------------------

def metric_batch(state_dir: str, k: float = 2.0, n: int = 7):
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.date_from_unix_date("day"))
        _write(rows, state_dir, "changed_days", batch_id)
        changed = batch.sparkSession.read.parquet(f"{state_dir}/changed_days/run={batch_id}")
        stats = co.rolling_stats(changed.where("value IS NOT NULL"), ["owner_id", "metric", "stretch"], "day", n)
        found = co.find_callouts(stats.where("judged"), co.deviation(k, n), co.deviation(k, n, "drop"))
        _write(found.select("owner_id", "metric", "date", "check", "value", "std_devs_away"), state_dir, "callouts", batch_id)

    return process


def current_callouts(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """For each day of each series, the callouts of the latest batch that judged it."""
    changed = _read_or_none(spark, f"{state_dir}/changed_days")
    if changed is None:
        return None
    latest = changed.where("judged").groupBy("owner_id", "metric", F.col("day").alias("date")).agg(F.max("run").alias("run"))
    found = spark.read.parquet(f"{state_dir}/callouts")
    return found.join(latest, ["owner_id", "metric", "date", "run"], "left_semi").drop("run")


def metric_stream_spikes(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files: int | None = None, n: int = 7) -> DataFrame:
    """Spike and drop callouts kept current as metric records arrive, including late and corrected ones."""
    state_dir = state_dir or tables.new_run_dir(spark, "metric_stream")
    changed = changed_days(source_stream(spark, folder, "metric_days", max_files), n)
    run_until_caught_up(changed, f"{state_dir}/_checkpoint", metric_batch(state_dir, n=n))
    return current_callouts(spark, state_dir)


# ---- workout logs --------------------------------------------------------

def workout_batch(state_dir: str, stored_workouts: DataFrame, stored_sets: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        store.append_workouts(batch.sparkSession, batch, stored_workouts, stored_sets, state_dir, run_id=f"b{batch_id}")

    return process


def workout_log_stream_store(spark: SparkSession, folder: str, state_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Store workout logs as they are submitted; returns every appended set."""
    state_dir = state_dir or tables.new_run_dir(spark, "workout_stream")
    run_until_caught_up(source_stream(spark, folder, "workout_logs", max_files), f"{state_dir}/_checkpoint",
                        workout_batch(state_dir, tables.read(spark, folder, "workouts"), tables.read(spark, folder, "workout_sets")))
    sets = store.stored_sets(spark, state_dir)
    return sets.select(
        "source_log_id", "owner_id", "workout_date", "muscle_group", "line_no", "exercise_name", "set_number",
        "weight_kg", "reps", "volume",
    )
