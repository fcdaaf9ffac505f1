"""Keyed state for daily series: what late and corrected records change.

The state of a series is the record kept for each day. When records arrive, the series passes on only the days whose
rolling statistics they can change, with as many earlier days as the statistics look back on.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Functions that run inside Python workers ship with their tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE = "days array<int>, recorded array<bigint>, kept array<double>"
_CHANGED = "owner_id bigint, metric string, day int, value double, judged boolean, stretch int"


def _newest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The record that counts for each day of each series in a batch: the latest one, then the greatest value."""
    for batch in batches:
        ordered = batch.sort_values(["recorded_at", "value"], na_position="first", kind="stable")
        yield ordered.drop_duplicates(["owner_id", "metric", "day"], keep="last")


def _affected(days: list[int], changed: set[int], n: int) -> tuple[set[int], set[int]]:
    """Places in the ordered days whose frame of n rows holds a changed day, and the places of all rows in those frames."""
    judged = {place for day in changed for first in [bisect_left(days, day)] for place in range(first, min(first + n, len(days)))}
    return judged, {row for place in judged for row in range(max(0, place - n + 1), place + 1)}


def changed_days(records: DataFrame, n: int) -> DataFrame:
    """Follow a stream of records (owner_id, metric, day, value, recorded_at) and pass on what each batch changes.

    Returns rows of (owner_id, metric, day, value, judged, stretch), with day as a number. Where judged is true, callouts of that day
    must be judged again; a null value there withdraws them. The other rows complete the frames of n rows, which
    never reach beyond a stretch. For each day the latest record counts (ties: the greatest value); null and NaN values take
    the day out of the series.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series: dict[int, tuple[int, float]] = {}
        if state.exists:
            series = {day: (recorded, value) for day, recorded, value in zip(*state.get)}
        changed = set()
        for batch in batches:
            recorded_at = batch["recorded_at"].to_numpy("datetime64[us]").astype(np.int64)
            for day, recorded, value in zip(batch["day"].tolist(), recorded_at.tolist(), batch["value"].tolist()):
                before, kept = series.get(day, (-(2**63) - 1, np.nan))
                if recorded > before or (recorded == before and not value <= kept and value == value):
                    series[day] = (recorded, value)
                    if value != kept and (value == value or kept == kept):
                        changed.add(day)
        state.update((list(series), [recorded for recorded, _ in series.values()], [value for _, value in series.values()]))
        days = sorted(day for day, (_, value) in series.items() if value == value)
        judged, rows = _affected(days, changed, n)
        places = np.array(sorted(rows), np.int64)
        withdrawn = sorted(changed - set(days))
        found = pd.DataFrame({
            "day": [days[place] for place in places] + withdrawn,
            "value": [series[days[place]][1] for place in places] + [None] * len(withdrawn),
            "judged": [place in judged for place in places] + [True] * len(withdrawn),
            "stretch": [*np.cumsum(np.diff(places, prepend=places[:1]) > 1), *[-1] * len(withdrawn)]})
        found.insert(0, "owner_id", key[0])
        found.insert(1, "metric", key[1])
        yield found

    rows = records.selectExpr("owner_id", "metric", "unix_date(day) AS day", "nullif(value, double('NaN')) AS value", "recorded_at")
    newest = rows.mapInPandas(_newest, rows.schema)
    return newest.groupBy("owner_id", "metric").applyInPandasWithState(update, _CHANGED, _STATE, "append", GroupStateTimeout.NoTimeout)
