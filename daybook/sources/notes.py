"""Dated daily notes -> one row per ticked time block, plus rejected task lines.

A note file is named ``YYYY-MM-DD.md`` after its day. Task lines look like
``- [x] 07:00 - 08:00 label`` (optionally ``:`` or white space before the
label, and a trailing `` ✅ YYYY-MM-DD``). A block past midnight wraps:
its duration is taken modulo one day and it counts on the note's date.

Scale: lines are exploded per document in the task that read it (no
shuffle). The latest version per (owner, file name) is chosen on the
metadata columns and applied to the parsed rows with a semi join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import WS, lines, strip

FILE_RE = "^([0-9]{4}-[0-9]{2}-[0-9]{2})[.]md$"
TASK_RE = f"(?s)- \\[x\\] ([0-9]{{2}}):([0-9]{{2}}) - ([0-9]{{2}}):([0-9]{{2}})(?::|{WS})*(.*)$"
DONE_MARK_RE = f"(?s){WS}✅.*$"
DEFAULT_START = dt.date(2024, 7, 1)
DEFAULT_AS_OF = dt.date(2025, 6, 30)

BLOCK_COLUMNS = ["owner_id", "doc_id", "line_no", "date", "start_min", "end_min", "duration_min", "activity"]
REJECT_COLUMNS = ["owner_id", "doc_id", "line_no", "raw", "reason"]


def note_date(file_name):
    """The note's day from its file name, or null unless the name is exactly YYYY-MM-DD.md with a real date."""
    return F.try_to_date(F.regexp_extract(file_name, FILE_RE, 1), "yyyy-MM-dd")


def latest_versions(day_notes: DataFrame) -> DataFrame:
    """doc_id of the latest version per (owner_id, file_name); ties go to the greatest doc_id."""
    return (
        day_notes.groupBy("owner_id", "file_name")
        .agg(F.max(F.struct("modified_at", "doc_id")).alias("v"))
        .select(F.col("v.doc_id").alias("doc_id"))
    )


def parse_note_lines(notes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parse notes (owner_id, doc_id, file_name, text) dated start..as_of into block and reject rows (``kind``).

    A bound that is None is left out.

    Task lines are picked and parsed inside each document's line array and
    only then exploded, so later filters on the parsed columns (category,
    activity) stay above the explode instead of re-running the line regexes.
    """
    dated = notes.select("owner_id", "doc_id", note_date(F.col("file_name")).alias("date"), "text").where("date IS NOT NULL")
    if start is not None:
        dated = dated.where(F.col("date") >= F.lit(start))
    if as_of is not None:
        dated = dated.where(F.col("date") <= F.lit(as_of))
    numbered = F.transform(lines(F.col("text")), lambda x, i: F.struct((i + 1).alias("line_no"), x.alias("raw")))
    tasks = F.filter(numbered, lambda x: F.contains(x["raw"], F.lit("- [x] ")) & F.regexp_like(x["raw"], F.lit(TASK_RE)))

    def parse(x):
        raw = x["raw"]

        def part(i):
            return F.regexp_extract(raw, TASK_RE, i).cast("int")

        sh, sm, eh, em = part(1), part(2), part(3), part(4)
        label = strip(F.regexp_replace(F.regexp_extract(raw, TASK_RE, 5), DONE_MARK_RE, ""))
        return F.struct(x["line_no"].alias("line_no"), raw.alias("raw"), sh.alias("sh"), sm.alias("sm"),
                        eh.alias("eh"), em.alias("em"), label.alias("activity"))

    exploded = dated.select(
        "owner_id", "doc_id", "date", F.explode(F.transform(tasks, parse)).alias("t")
    ).select("owner_id", "doc_id", "date", "t.*")
    sh, sm, eh, em = F.col("sh"), F.col("sm"), F.col("eh"), F.col("em")
    start_min = sh * 60 + sm
    end_min = eh * 60 + em
    reason = (
        F.when((sh > 23) | (eh > 23) | (sm > 59) | (em > 59), F.lit("bad_clock"))
        .when(F.col("activity") == "", F.lit("empty_label"))
    )
    return exploded.select(
        "owner_id", "doc_id", "line_no", "date",
        start_min.alias("start_min"), end_min.alias("end_min"),
        F.pmod(end_min - start_min, F.lit(1440)).alias("duration_min"),
        "activity", "raw", reason.alias("reason"),
        F.when(reason.isNull(), F.lit("block")).otherwise(F.lit("reject")).alias("kind"),
    )


def note_lines(day_notes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Block and reject rows of the latest version of every note dated start..as_of."""
    parsed = parse_note_lines(day_notes.select("owner_id", "doc_id", "file_name", "text"), start, as_of)
    return parsed.join(latest_versions(day_notes), "doc_id", "left_semi")


def blocks_of(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("kind") == "block").select(*BLOCK_COLUMNS)


def rejects_of(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def time_blocks(day_notes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per ticked time block of the chosen note versions."""
    return blocks_of(note_lines(day_notes, start, as_of))


def time_block_rejects(day_notes: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Task lines with an impossible clock (bad_clock) or no label (empty_label)."""
    return rejects_of(note_lines(day_notes, start, as_of))
