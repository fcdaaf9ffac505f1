"""Writing jobs: CSV round trips and appending parsed workouts to the stored tables.

Every job writes under a folder it is given (by default a fresh folder
under the cluster's shared folder, see ``daybook.tables.shared_dir``), and
reads back what it wrote.

Workout store layout (all Parquet, each run in its own ``run=<id>``
sub-folder):

- ``logs/``: the logs that the run takes, with the workout each belongs to, written first;
- ``workout_sets/`` and ``workouts/``: appended sets and headers;
- ``sources/``: the logs again, written last, which commits the run.

Readers only see committed runs. Logs with the same owner, date and text (by
its SHA-256) are one workout. New workouts and sets are numbered above all stored ones.
A run that stopped part way is not committed, and its logs are taken by the next
run; so reruns and replays append nothing twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.plans.ingest import complete_runs
from daybook.sources import csv_io
from daybook.sources import ledger
from daybook.sources import notes
from daybook.sources import workout_logs as wl

WORKOUT_KEY = ["owner_id", "log_date", "text_sha256"]

STORED_SET_COLUMNS = [
    "source_log_id", "workout_id", "owner_id", "workout_date", "muscle_group", "line_no", "exercise_name",
    "set_number", "weight_kg", "reps", "volume", "notes",
]


def postings_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every posting as CSV with a header to a folder per run and read it back with declared types."""
    path = (out_dir or tables.new_run_dir(spark, "postings_csv"))
    csv_io.write_postings_csv(ledger.ledger_postings(tables.read(spark, folder, "ledger_docs")), path)
    return csv_io.read_postings_csv(spark, path)


def time_blocks_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write time blocks as CSV with clock-text columns and read them back as minutes."""
    path = (out_dir or tables.new_run_dir(spark, "time_blocks_csv"))
    csv_io.write_time_blocks_csv(notes.time_blocks(tables.read(spark, folder, "day_notes")), path)
    return csv_io.read_time_blocks_csv(spark, path)


def workout_keys(logs: DataFrame) -> DataFrame:
    """Every log with the key of its workout. A missing date or text is a value like any other."""
    return logs.select("log_id", "owner_id", F.coalesce(F.col("log_date").cast("string"), F.lit("")).alias("log_date"),
                       F.coalesce(F.sha2(F.col("text"), 256), F.lit("")).alias("text_sha256"))


def committed(spark: SparkSession, store_dir: str, table: str) -> DataFrame | None:
    """Rows of one store table from committed runs only (None when nothing is stored yet)."""
    runs = complete_runs(spark, f"{store_dir}/sources")
    if not runs:
        return None
    return spark.read.option("basePath", f"{store_dir}/{table}").parquet(*(f"{store_dir}/{table}/run={run}" for run in runs))


def _numbered(rows: DataFrame, column: str, *stored: DataFrame | None) -> DataFrame:
    """rows with ids above all those in the stored tables; unique, with gaps."""
    highest = [table.agg(F.max(column)).first()[0] or 0 for table in stored if table is not None]
    return rows.withColumn(column, F.monotonically_increasing_id() + F.lit(max([0, *highest]) + 1))


def append_workouts(spark: SparkSession, logs: DataFrame, stored_workouts: DataFrame, stored_sets: DataFrame, store_dir: str,
                    run_id: str | None = None) -> str | None:
    """Append the workouts of `logs` not stored yet; returns the run id written, or None if nothing was new.

    Sets of a new workout come from its smallest log id. A given run_id is that of a batch that may be
    repeated: a committed batch is left as it is.
    """
    if run_id is not None and run_id in complete_runs(spark, f"{store_dir}/sources"):
        return run_id
    known = committed(spark, store_dir, "sources")
    new = workout_keys(logs)
    if known is not None:
        new = new.join(known.select("log_id"), "log_id", "left_anti")
    run_id = run_id or uuid.uuid4().hex

    def stored(table: str, rows: DataFrame) -> DataFrame:
        path = f"{store_dir}/{table}/run={run_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    groups = new.groupBy(*WORKOUT_KEY).agg(F.min("log_id").alias("source_log_id"))
    if known is not None:
        groups = groups.join(known.select(*WORKOUT_KEY), WORKOUT_KEY, "left_anti")
    # Ids depend on how rows are spread over tasks, so they are written down before they are used.
    groups = stored("new_workouts", _numbered(groups, "workout_id", stored_workouts, known))
    old = [] if known is None else [known.select(*WORKOUT_KEY, "workout_id").distinct()]
    numbers = reduce(DataFrame.unionByName, old, groups.select(*WORKOUT_KEY, "workout_id"))
    sources = stored("logs", new.join(numbers, WORKOUT_KEY))
    if sources.isEmpty():
        return None
    first = groups.select("workout_id", "source_log_id")
    parsed = wl.workout_sets(logs.join(first.select(F.col("source_log_id").alias("log_id")), "log_id", "left_semi"))
    parsed = parsed.dropDuplicates(["log_id", "line_no", "set_number"])  # a file that is delivered twice repeats its rows
    rows = parsed.join(first, parsed["log_id"] == first["source_log_id"]).select(
        "source_log_id", "workout_id", "owner_id", F.col("date").alias("workout_date"), "muscle_group", "line_no",
        "exercise_name", "set_number", "weight_kg", "reps", "volume", "notes",
    )
    sets = stored("workout_sets", _numbered(rows, "set_id", stored_sets, committed(spark, store_dir, "workout_sets")))
    stored("workouts", sets.select("workout_id", "owner_id", "workout_date", "muscle_group").distinct())
    stored("sources", sources)
    return run_id


def store_workout_logs(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Append newly parsed workouts to the stored tables; returns the set rows this run appended."""
    store_dir = store_dir or tables.new_run_dir(spark, "workout_store")
    logs = tables.read(spark, folder, "workout_logs")
    run = append_workouts(spark, logs, tables.read(spark, folder, "workouts"), tables.read(spark, folder, "workout_sets"), store_dir)
    empty = spark.createDataFrame([], _stored_schema(spark))
    if run is None:
        return empty
    return spark.read.parquet(f"{store_dir}/workout_sets/run={run}").select(*STORED_SET_COLUMNS)


def _stored_schema(spark: SparkSession):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(
        "source_log_id string, workout_id bigint, owner_id bigint, workout_date date, muscle_group string, "
        "line_no int, exercise_name string, set_number int, weight_kg decimal(5,2), reps int, "
        "volume decimal(10,2), notes string"
    )


def stored_sets(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Committed appended sets with the smallest log id seen for their workout as source_log_id."""
    sets = committed(spark, store_dir, "workout_sets")
    if sets is None:
        return None
    first = committed(spark, store_dir, "sources").groupBy("workout_id").agg(F.min("log_id").alias("first_log_id"))
    return sets.join(first, "workout_id").withColumn("source_log_id", F.col("first_log_id")).select(*STORED_SET_COLUMNS)

