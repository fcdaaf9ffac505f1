"""Incremental ingest: parse each document once, over any number of runs and restarts.

Layout under the output folder, for each source::

    listed/<source>/run=<run>/     ids of the documents that the run takes
    ingested/<source>/run=<run>/   their parsed rows, rejected lines included

A run writes its list first and parses exactly that list, so a restart takes up the same
documents and files that arrived in between are left for the next run. Documents count as
seen only once their run's parse is complete (Spark's _SUCCESS marker).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.sources import ledger, notes


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    store, found = _path(spark, path)
    return store.exists(found)


def is_dir(spark: SparkSession, path: str) -> bool:
    store, found = _path(spark, path)
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def complete_runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the run=<name> folders under path whose write has finished."""
    store, found = _path(spark, path)
    if not store.exists(found):
        return []
    runs = [status.getPath().getName() for status in store.listStatus(found)]
    return sorted(run.removeprefix("run=") for run in runs if run.startswith("run=") and exists(spark, f"{path}/{run}/_SUCCESS"))


def write_once(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """The table at path, written from df unless an earlier attempt has finished it."""
    spark = df.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        if partition_by:
            # Rows of one partition meet in few files; large partitions are still split.
            df = df.hint("rebalance", *partition_by)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a partitioned table without rows has no file to read a schema from


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all complete runs under path, with the run's name as a column."""
    runs = [f"{path}/run={run}" for run in complete_runs(spark, path)]
    named = StructType([*schema.fields, StructField("run", StringType())])
    return spark.read.schema(named).option("basePath", path).parquet(*runs) if runs else spark.createDataFrame([], named)


def taken(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """(doc_id, run): the documents that each complete ingest of a source has taken."""
    listed = read_runs(spark, f"{out_dir}/listed/{source}", StructType([StructField("doc_id", StringType())]))
    return listed.where(F.col("run").isin(complete_runs(spark, f"{out_dir}/ingested/{source}")))


def ingest(docs: DataFrame, id_column: str, parse: Callable[[DataFrame], DataFrame], out_dir: str, source: str,
           run: str = "first", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Parse the documents that no other run has taken; return the parsed rows of all complete runs."""
    spark = docs.sparkSession
    listed, ingested = f"{out_dir}/listed/{source}", f"{out_dir}/ingested/{source}"

    def not_seen(rows: DataFrame) -> DataFrame:
        others = [other for other in complete_runs(spark, ingested) if other != run]
        if not others:
            return rows
        return rows.join(spark.read.parquet(*(f"{listed}/run={other}" for other in others)), id_column, "left_anti")

    taken = not_seen(write_once(not_seen(docs.select(id_column)), f"{listed}/run={run}"))
    parsed = parse(docs.join(taken, id_column, "left_semi"))
    write_once(parsed, f"{ingested}/run={run}", *partition_by)
    return read_runs(spark, ingested, parsed.schema).drop("run")


def ledger_uploads(docs: DataFrame, out_dir: str, run: str = "first", source: str = "ledger") -> DataFrame:
    """Ingested posting and reject lines of every upload, replaced or not, stored by kind and month."""
    return ingest(docs, "doc_id", lambda new: ledger.parse_ledger_lines(new.select("owner_id", "doc_id", "text"))
                  .withColumn("month", F.date_format("date", "yyyy-MM")), out_dir, source, run, ("kind", "month"))


def ledger_lines(docs: DataFrame, out_dir: str, run: str = "first") -> DataFrame:
    """Ingested posting and reject lines of the latest upload of every ledger."""
    return ledger_uploads(docs, out_dir, run).join(ledger.latest_uploads(docs), "doc_id", "left_semi")


def note_lines(docs: DataFrame, out_dir: str, run: str = "first") -> DataFrame:
    """Ingested time blocks and rejected lines of the latest version of every note, whatever its date."""
    rows = ingest(docs, "doc_id", lambda new: notes.parse_note_lines(new.select("owner_id", "doc_id", "file_name", "text"), None, None),
                  out_dir, "notes", run, ("kind",))
    return rows.join(notes.latest_versions(docs), "doc_id", "left_semi")
