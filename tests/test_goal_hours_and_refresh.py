"""Goal hours on hand-worked blocks, and reports of two nights over growing inputs."""

import datetime as dt
import os
import shutil

from daybook import tables
from daybook.plans import refresh

MAY = dt.date(2024, 5, 1)


def _goals(spark):
    rows = [(1, 1, "Chess", MAY), (1, 2, "Work", MAY), (1, 3, "Chess", dt.date(2024, 5, 3)), (2, 1, "Work", MAY)]
    return spark.createDataFrame(rows, "owner_id bigint, ordinal int, name string, start_date date")


def _blocks(spark):
    rows = [(1, "Chess", dt.date(2024, 4, 30), 60), (1, "Chess", MAY, 90), (1, "Chess", dt.date(2024, 5, 4), 30), (1, "Chess", dt.date(2024, 5, 9), 600), (2, "Chess", MAY, 60)]
    return spark.createDataFrame([(*row, "game", 540, 540 + row[3]) for row in rows],
                                 "owner_id bigint, category string, date date, duration_min int, activity string, start_min int, end_min int")


def test_second_night_has_what_the_first_lacked(spark, tmp_path):
    """A note dated between two nights, and one that arrives after the first."""
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in tables.INPUT_TABLES:
        if name != "day_notes":
            os.makedirs(folder, exist_ok=True)
            shutil.copyfile(tables.table_path(sample, name), tables.table_path(folder, name))

    def night(as_of, *days):
        rows = [(f"n{day}", 1, f"2024-08-{day:02}.md", "- [x] 09:00 - 10:00 Chess", dt.datetime(2024, 8, 1)) for day in days]
        spark.createDataFrame(rows, "doc_id string, owner_id bigint, file_name string, text string, modified_at timestamp_ntz").write.mode(
            "overwrite").parquet(tables.table_path(folder, "day_notes"))
        written = {row.table: row.rows for row in refresh.nightly_refresh(spark, folder, out, dt.date(2024, 8, as_of)).collect()}
        return written["time_blocks"]

    assert night(5, 1, 9) == 1
    assert night(10, 1, 9, 10) == 3
