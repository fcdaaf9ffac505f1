"""Budgets, net worth, repeated topics and imported files on hand-worked rows."""

import datetime as dt
import os
from decimal import Decimal
from urllib.parse import quote

from pyspark.sql import functions as F
from daybook.operators import balances, spending, topics
from daybook.sources import files, ledger, notes

AT = dt.datetime(2024, 5, 1)
MAY = dt.date(2024, 5, 1)


def test_budget_takes_the_latest_entry(spark):
    spend = spark.createDataFrame([(1, "2024-05", "Food", Decimal(120)), (1, "2024-05", None, Decimal(5)), (1, "2024-05", "Travel", Decimal(7))],
                                  "owner_id bigint, month string, level2 string, amount decimal(18,2)")
    entries = [(1, "Food", 50, AT), (2, "Food", 100, AT), (3, "Home", 0, AT), (4, "Travel", 9, AT), (5, "Travel", None, AT + dt.timedelta(1)), (6, "food", 3, AT)]
    budgets = spark.createDataFrame([(i, 1, MAY, category, None if amount is None else Decimal(amount), at) for i, category, amount, at in entries],
                                    "budget_id bigint, owner_id bigint, month date, category string, amount decimal(18,2), entered_at timestamp_ntz")
    found = {row.category: tuple(None if x is None else int(x) for x in row[3:]) for row in spending.against_budget(spend, budgets).collect()}
    assert found == {"Food": (120, 100, 20, 0), None: (5, None, None, None), "Travel": (7, None, None, None), "Home": (0, 0, 0, 0), "food": (0, 3, 0, 3)}


def test_net_worth_by_month(spark):
    taken = [(1, dt.date(2024, 3, 1), 100), (2, dt.date(2024, 3, 9), 200), (3, dt.date(2024, 3, 9), 300), (4, dt.date(2024, 5, 1), 250), (5, dt.date(2024, 6, 1), None)]
    snapshots = spark.createDataFrame([(i, 1, on, None if worth is None else Decimal(worth)) for i, on, worth in taken],
                                      "snapshot_id bigint, owner_id bigint, taken_on date, net_worth decimal(18,2)")
    burns = spark.createDataFrame([(1, "2024-04", Decimal(50)), (1, "2024-06", Decimal(1))], "owner_id bigint, month string, burn decimal(20,3)")
    found = [tuple(row)[1:6] for row in spending.net_worth_by_month(snapshots, burns).orderBy("month").collect()]
    assert found == [("2024-03", 300, None, None, None), ("2024-05", 250, -50, 50, 5.0)]


def test_topics_repeat_across_notes_only(spark):
    notes_table = spark.createDataFrame([("a", "p1"), ("b", "p1"), ("c", "p2")], "doc_id string, path string")
    rows = [("a", "Café  X"), ("c", "café x"), ("c", "CAFÉ X"), ("a", "once"), ("b", "once")]
    found = topics.repeated_topics(spark.createDataFrame([(1, *row) for row in rows], "owner_id bigint, doc_id string, topic string"), notes_table).collect()
    assert [tuple(row) for row in found] == [(1, "café x", ["p1", "p2"], 3)]


def test_imported_files_give_the_same_rows(spark, tmp_path):
    ledgers = {"ledgers/1/2024-05 é%[x].ledger": "2024/05/01 Shop\r\n  Expenses:Food  ₹10.50\r\n\r\n", "_b": ""}
    note = ("2024-05-02.md", "- [x] 09:00 - 10:30 Läsa\n")
    for source, name, text in [*(("ledger", *item) for item in ledgers.items()), ("note", *note), ("other", "x", "y")]:
        encoded = quote(name, safe="").replace("_", "%5F")
        os.makedirs(tmp_path / source / "7", exist_ok=True)
        (tmp_path / source / "7" / encoded).write_bytes(text.encode())
    imported = files.read_documents(spark, str(tmp_path))
    assert {(row.source, row.path): row.text for row in imported.collect()} == {**{("ledger", k): v for k, v in ledgers.items()}, ("note", note[0]): note[1]}
    table = spark.createDataFrame([(f"7/{path}", 7, path, text, AT) for path, text in ledgers.items()],
                                  "doc_id string, owner_id bigint, path string, text string, uploaded_at timestamp_ntz")
    assert ledger.ledger_postings(files.ledger_docs(imported)).collect() == ledger.ledger_postings(table).collect()
    assert [(row.owner_id, row.duration_min, row.activity) for row in notes.time_blocks(files.day_notes(imported), None, None).collect()] == [(7, 90, "Läsa")]


def test_files_are_listed_by_tasks(spark, tmp_path):
    for owner in ("7", "8", "x"):
        for name in ("a.ledger", "b.ledger", "c.txt", ".hidden.ledger"):
            os.makedirs(tmp_path / "ledger" / owner, exist_ok=True)
            (tmp_path / "ledger" / owner / name).write_text("" if name[0] == "b" else name)
    found = files.read_documents(spark, str(tmp_path), "{ledger,note}/[^8]/*.ledger")
    assert found.inputFiles() == []  # the driver keeps no list of files
    assert sorted((row.owner_id, row.path, row.text) for row in found.collect()) == [(7, "a.ledger", "a.ledger"), (7, "b.ledger", "")]
    assert {row.modified_at.timestamp() for row in found.where("path = 'a.ledger'").collect()} == {
        os.stat(tmp_path / "ledger/7/a.ledger").st_mtime_ns // 1_000_000 / 1000}


LEDGER = """2024/01/01 Starting Balances
  Assets:Bank  ₹1,000.00
  Equity

2024/01/05 Shop
  Expenses:Food  ₹10.50 ; ₹99
  Assets:My bank  -₹10.50

2024/02/30 Bad day
  A  ₹1
  B  ₹-2

2024/02/03 Omitted
  Expenses:Food  ₹4
  Assets:Bank

2024/02/04 Twice
  A
  B

2024/02/05 Dollars
  A  $5
  B  ₹5

2024/02/06 Odd
  A  ₹1.2.3
  B  ₹0.10
  ; nothing
"""


def test_balances(spark):
    docs = spark.createDataFrame([("old", 1, "p", "2024/01/01 x\n  A  ₹1", AT), ("new", 1, "p", LEDGER, AT + dt.timedelta(1)), ("none", 1, "q", None, AT)],
                                 "doc_id string, owner_id bigint, path string, text string, uploaded_at timestamp_ntz")
    found = balances.unbalanced_transactions(ledger.ledger_transactions(docs)).orderBy("block_no").collect()
    assert [(row.block_no, row.date, row.reason, row.difference) for row in found] == [
        (3, None, "unbalanced", -1), (5, dt.date(2024, 2, 4), "several_elided", None),
        (6, dt.date(2024, 2, 5), "unreadable", None), (7, dt.date(2024, 2, 6), "unreadable", None)]
    history = balances.account_balances(ledger.ledger_transactions(docs, opening_balances=True)).collect()
    assert {(row.account, row.month): (row.change, row.balance) for row in history} == {
        ("Assets:Bank", "2024-01"): (1000, 1000), ("Equity", "2024-01"): (-1000, -1000), ("Assets:Bank", "2024-02"): (-4, 996),
        ("Expenses:Food", "2024-01"): (Decimal("10.5"), Decimal("10.5")), ("Expenses:Food", "2024-02"): (4, Decimal("14.5")),
        ("Assets:My bank", "2024-01"): (Decimal("-10.5"), Decimal("-10.5"))}
