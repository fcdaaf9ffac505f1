"""When a series settled at a new level: its best split into stretches that each keep near their mean.

Every new level costs a penalty, so that a single odd month does not make one. The best split is found by dynamic
programming over the ends of stretches, in whole numbers, so that equal costs are seen as equal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from math import lcm

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions that run inside Python workers ship with their tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_MONTHS = 3
PENALTY = 3
_MONEY = pa.decimal128(18, 2)
_LEVELS = pa.schema({"owner_id": pa.int64(), "first_month": pa.string(), "last_month": pa.string(), "months": pa.int32(), "level": _MONEY, "change": _MONEY})


def best_cuts(values: list[int], shortest: int, penalty: Fraction) -> tuple[int, ...]:
    """Where each stretch but the first starts in the split of least cost; ties go to fewer stretches, then to earlier cuts.

    The cost is the sum of squared distances from each stretch's mean, and for each stretch penalty times the mean squared
    distance from the mean of all values. There must be at least `shortest` values.
    """
    n = len(values)
    # All costs times `scale` are whole numbers.
    whole = lcm(*range(1, n + 1))
    scale = whole * n * penalty.denominator
    sums, squares = [0, *accumulate(values)], [0, *accumulate(value * value for value in values)]
    a_level = (squares[n] * n - sums[n] ** 2) * (whole // n) * penalty.numerator

    def spread(start: int, end: int) -> int:
        return (squares[end] - squares[start]) * scale - (sums[end] - sums[start]) ** 2 * (scale // (end - start))

    best: dict[int, tuple[int, int, tuple[int, ...]]] = {0: (0, 0, ())}
    for end in range(shortest, n + 1):
        best[end] = min(
            (cost + spread(start, end) + a_level, levels + 1, cuts + (start,))
            for start, (cost, levels, cuts) in best.items() if end - start >= shortest)
    return best[n][2][1:]


def level_shifts(monthly: DataFrame, min_months: int = MIN_MONTHS, penalty: float = PENALTY) -> DataFrame:
    """The levels of each owner's monthly amounts (owner_id, month, amount), in order.

    Months without a row are skipped. Returns owner_id, first_month, last_month, months, level (the mean, rounded), and change
    from the level before (null for the first). Owners with fewer than min_months months have no rows.
    """
    exact = Fraction(str(penalty))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for owner, months in zip(*(column.to_pylist() for column in batch.columns)):
                cents = [int(month["amount"].scaleb(2)) for month in months]
                starts = (0, *best_cuts(cents, min_months, exact))
                before = None
                for start, end in zip(starts, (*starts[1:], len(months))):
                    total, n = sum(cents[start:end]), end - start
                    level = Decimal((2 * abs(total) + n) // (2 * n)).scaleb(-2).copy_sign(total)
                    rows.append((owner, months[start]["month"], months[end - 1]["month"], n, level, None if before is None else level - before))
                    before = level
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _LEVELS.types)], schema=_LEVELS)

    series = monthly.groupBy("owner_id").agg(F.array_sort(F.collect_list(F.struct("month", "amount"))).alias("months"))
    return series.where(F.size("months") >= min_months).mapInArrow(
        split, "owner_id bigint, first_month string, last_month string, months int, level decimal(18,2), change decimal(18,2)")
