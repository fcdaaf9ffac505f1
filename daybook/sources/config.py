"""YAML config files -> pay-in rows and goal rows, with files that do not parse set aside.

YAML has no Spark reader, so each file is parsed by ``yaml.safe_load`` in a
small per-row helper inside ``mapInPandas`` (Arrow batches). Only the
latest file per owner and kind is parsed: the choice is made on metadata
and applied with a semi join first. Dates stay text while loading (no
implicit timestamp typing), so an impossible date is an unreadable value,
not a broken file.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The YAML helpers run inside Python workers; ship them with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAYIN_SCHEMA = (
    "owner_id bigint, doc_id string, date date, amount decimal(18,2), type string, reason string"
)
GOAL_SCHEMA = (
    "owner_id bigint, doc_id string, ordinal int, name string, target double, unit string, "
    "direction string, start_date date, end_date date, include_weekends boolean, "
    "frequency string, reason string"
)
GOAL_COLUMNS = [
    "owner_id", "ordinal", "name", "target", "unit", "direction", "start_date",
    "end_date", "include_weekends", "frequency",
]
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _loader():
    import yaml

    class TextDates(yaml.SafeLoader):
        """Safe loader that keeps dates and times as text."""

    TextDates.yaml_implicit_resolvers = {
        k: [(tag, rx) for tag, rx in v if tag != "tag:yaml.org,2002:timestamp"]
        for k, v in yaml.SafeLoader.yaml_implicit_resolvers.items()
    }
    return yaml, TextDates


def _date(value):
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and _DATE.match(value.strip()):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError:
            return None
    return None


def _number(value):
    """A number that fits decimal(18,2), else None."""
    if isinstance(value, bool) or not isinstance(value, (int, float)) or not abs(value) < 10**16 - 1:
        return None
    return value


def _text(value):
    return None if value is None else str(value)


def _load(text):
    """Whether a file loads, and its value. Odd scalars such as ``0x_`` raise other errors than YAML's own."""
    yaml, loader = _loader()
    try:
        return True, yaml.load(text or "", Loader=loader)
    except (yaml.YAMLError, ValueError, TypeError, ArithmeticError, LookupError, AttributeError, RecursionError):
        return False, None


def _payin_rows(owner_id, doc_id, text):
    ok, data = _load(text)
    if not ok:
        return [(owner_id, doc_id, None, None, None, "invalid_yaml")]
    if not isinstance(data, dict):
        return [(owner_id, doc_id, None, None, None, "not_a_map")]
    rows = []
    for key, value in data.items():
        day = _date(key) if isinstance(key, str) else None
        if day is None or not isinstance(value, dict):
            continue
        amount = _number(value.get("amount"))
        if amount is None:
            continue
        cents = Decimal(repr(amount)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        rows.append((owner_id, doc_id, day, cents, _text(value.get("type")), None))
    return rows


def _weekends(value):
    if value is None:
        return True
    if isinstance(value, bool):
        return value
    if isinstance(value, str) and value.strip().lower() in ("true", "false"):
        return value.strip().lower() == "true"
    return bool(value)


def _goal_rows(owner_id, doc_id, text):
    ok, data = _load(text)
    if not ok:
        return [(owner_id, doc_id, None, None, None, None, None, None, None, None, None, "invalid_yaml")]
    budgets = data.get("budgets") if isinstance(data, dict) else None
    if not isinstance(budgets, list):
        return [(owner_id, doc_id, None, None, None, None, None, None, None, None, None, "no_budgets_list")]
    rows = []
    for ordinal, entry in enumerate(budgets, start=1):
        if not isinstance(entry, dict):
            continue
        name, target, direction = entry.get("name"), _number(entry.get("target")), entry.get("direction")
        start, end = _date(entry.get("start_date")), _date(entry.get("end_date"))
        if name is None or target is None or direction is None or start is None or end is None:
            continue
        rows.append((
            owner_id, doc_id, ordinal, str(name), float(target), _text(entry.get("unit")), str(direction),
            start, end, _weekends(entry.get("include_weekends")), _text(entry.get("frequency")), None,
        ))
    return rows


def _mapper(row_fn, columns):
    def run(batches):
        for pdf in batches:
            out = []
            for owner_id, doc_id, text in zip(pdf["owner_id"], pdf["doc_id"], pdf["text"]):
                out.extend(row_fn(int(owner_id), doc_id, text))
            yield pd.DataFrame(out, columns=columns)

    return run


def latest_config(config_docs: DataFrame, kind: str) -> DataFrame:
    """The latest file of one kind per owner (ties: greatest doc_id)."""
    docs = config_docs.where(F.col("kind") == kind)
    latest = (
        docs.groupBy("owner_id")
        .agg(F.max(F.struct("modified_at", "doc_id")).alias("v"))
        .select(F.col("v.doc_id").alias("doc_id"))
    )
    return docs.join(latest, "doc_id", "left_semi").select("owner_id", "doc_id", "text")


def payin_lines(config_docs: DataFrame) -> DataFrame:
    cols = [c.split()[0] for c in PAYIN_SCHEMA.split(", ")]
    return latest_config(config_docs, "payins").mapInPandas(_mapper(_payin_rows, cols), PAYIN_SCHEMA)


def goal_lines(config_docs: DataFrame) -> DataFrame:
    cols = [c.split()[0] for c in GOAL_SCHEMA.split(", ")]
    return latest_config(config_docs, "goals").mapInPandas(_mapper(_goal_rows, cols), GOAL_SCHEMA)


def entries_of(payins: DataFrame) -> DataFrame:
    return payins.where(F.col("reason").isNull()).select("owner_id", "doc_id", "date", "amount", "type")


def goals_of(goals: DataFrame) -> DataFrame:
    return goals.where(F.col("reason").isNull()).select(*GOAL_COLUMNS)


def payin_entries(config_docs: DataFrame) -> DataFrame:
    """One row per dated pay-in of each owner's latest payins file."""
    return entries_of(payin_lines(config_docs))


def goal_list(config_docs: DataFrame) -> DataFrame:
    """One row per goal of each owner's latest goals file, ordinal = position in the list."""
    return goals_of(goal_lines(config_docs))


def config_rejects(config_docs: DataFrame) -> DataFrame:
    """One row per latest config file that does not parse (owner_id, doc_id, kind, reason)."""
    pay = payin_lines(config_docs).where(F.col("reason").isNotNull()).select(
        "owner_id", "doc_id", F.lit("payins").alias("kind"), "reason")
    goals = goal_lines(config_docs).where(F.col("reason").isNotNull()).select(
        "owner_id", "doc_id", F.lit("goals").alias("kind"), "reason")
    return pay.unionByName(goals)
