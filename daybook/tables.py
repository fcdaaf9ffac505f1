"""Reading the input tables and finding the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The inputs this library reads, one Parquet table each under a folder.
INPUT_TABLES = (
    "ledger_docs",
    "day_notes",
    "workout_logs",
    "workouts",
    "workout_sets",
    "topic_notes",
    "config_docs",
    "goal_edits",
    "net_worth_snapshots",
    "category_budgets",
    "metric_days",
    "phone_ledgers",
    "activity_rules",
    "exercise_vocab",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that write tables or streaming checkpoints place them under this
    folder, so they survive the loss of any executor. It must be set by
    whoever starts the session (a shared file system on a cluster).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/daybook/{kind}/{uuid.uuid4().hex}"
