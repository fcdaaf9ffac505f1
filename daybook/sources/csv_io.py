"""CSV sinks and sources for postings and time blocks, with declared schemas on read.

Written with a header; fields holding separators, quotes or line breaks
are quoted and inner quotes doubled. Null levels are written as empty
fields and empty strings as ``""``, so both survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.ledger import POSTING_COLUMNS
from daybook.sources.notes import BLOCK_COLUMNS

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}

POSTINGS_CSV_SCHEMA = (
    "owner_id bigint, doc_id string, block_no int, line_no int, date date, description string, "
    "amount string, level1 string, level2 string, level3 string"
)
TIME_BLOCKS_CSV_SCHEMA = (
    "owner_id bigint, doc_id string, line_no int, date date, start_time string, end_time string, "
    "duration string, activity string"
)


def write_postings_csv(postings: DataFrame, path: str) -> None:
    postings.select(*POSTING_COLUMNS).write.options(**_OPTIONS).mode("overwrite").csv(path)


def read_postings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read postings back; an amount may carry the rupee sign and commas, and a bad amount becomes null."""
    raw = spark.read.options(**_OPTIONS).schema(POSTINGS_CSV_SCHEMA).csv(path)
    amount = F.regexp_replace(F.col("amount"), "[₹,]", "").try_cast("decimal(18,2)")
    return raw.withColumn("amount", amount).select(*POSTING_COLUMNS)


def _clock(minutes):
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60)))


def write_time_blocks_csv(blocks: DataFrame, path: str) -> None:
    """Times as HH:MM and the duration as H:MM:SS (hours not padded)."""
    d = F.col("duration_min")
    duration = F.format_string("%d:%02d:00", F.floor(d / 60).cast("int"), F.pmod(d, F.lit(60)))
    blocks.select(
        "owner_id", "doc_id", "line_no", "date", _clock(F.col("start_min")).alias("start_time"),
        _clock(F.col("end_min")).alias("end_time"), duration.alias("duration"), "activity",
    ).write.options(**_OPTIONS).mode("overwrite").csv(path)


def _minutes(text):
    parts = F.split(text, ":")
    return (F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int")).cast("int")


def read_time_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.options(**_OPTIONS).schema(TIME_BLOCKS_CSV_SCHEMA).csv(path)
    return raw.select(
        "owner_id", "doc_id", "line_no", "date",
        _minutes(F.col("start_time")).alias("start_min"), _minutes(F.col("end_time")).alias("end_min"),
        _minutes(F.col("duration")).alias("duration_min"), "activity",
    ).select(*BLOCK_COLUMNS)
