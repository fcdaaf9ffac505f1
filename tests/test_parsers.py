"""Hand-worked cases for the document parsers, on small documents built here (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from daybook.operators import spending as sp
from daybook.sources import config, ledger, notes

LEDGER = (
    "2024/06/30 Starting Balances\n"
    "    Assets:Banking:Main  ₹5,00,000\n"
    "\n"
    "2024/07/01 Mortgage\n"
    "    Expenses:Home:Loan  ₹40,000\n"
    "    Assets:Banking:Main\n"
    "\n\n"
    "  2024/07/02 Market\n"
    "    Expenses:Food:Groceries  ₹1,250.50 ; weekly shop\n"
    "    Expenses:Food  ₹100\n"
    "    Expenses:Home:Furniture  ₹3,000\n"
    "    Assets:Banking:Main  -₹4,350.50\n"
    "    Expenses:Travel  $20\n"
    "    Expenses:Odd Name  ₹5\n"
    "\n"
    "2024/07/03 Transfer\n"
    "    Assets:Banking:Savings  ₹10,000\n"
    "    A:B:C:D  ₹1\n"
    "    Expenses:Food  ₹1.2.3\n"
    "    Expenses:Food  ₹1.234\n"
    "\n"
    "2024/02/30 Impossible\n"
    "    Expenses:Food  ₹9\n"
    "\n"
    "not a header\n"
    "    Expenses:Food  ₹7\n"
)


def _docs(spark, rows, schema="owner_id bigint, doc_id string, path string, text string, uploaded_at timestamp_ntz"):
    return spark.createDataFrame(rows, schema)


def test_ledger_postings_and_rejects(spark):
    crlf = LEDGER.replace("\n", "\r\n")
    docs = _docs(spark, [
        (1, "d1", "a.ledger", LEDGER, dt.datetime(2024, 8, 1)),
        (2, "d2", "a.ledger", crlf, dt.datetime(2024, 8, 1)),
        (2, "d0", "a.ledger", "2024/07/01 Old\n    Expenses:Food  ₹1\n", dt.datetime(2024, 7, 1)),
        (3, "d3", "b.ledger", None, dt.datetime(2024, 8, 1)),
    ])
    rows = ledger.ledger_postings(docs).where("owner_id = 1").orderBy("line_no").collect()
    assert [(r.line_no, r.block_no, str(r.amount), r.level1, r.level2, r.level3) for r in rows] == [
        (5, 2, "40000.00", "Expenses", "Home", "Loan"),
        (10, 3, "1250.50", "Expenses", "Food", "Groceries"),
        (11, 3, "100.00", "Expenses", "Food", None),
        (12, 3, "3000.00", "Expenses", "Home", "Furniture"),
        (18, 4, "10000.00", "Assets", "Banking", "Savings"),
    ]
    assert rows[1].description == "Market" and rows[1].date == dt.date(2024, 7, 2)
    assert sum(r.amount for r in rows) == Decimal("54350.50")
    # The CRLF copy parses the same, and its older upload of the same path is ignored.
    assert ledger.ledger_postings(docs).where("owner_id = 2").count() == 5
    rejects = ledger.ledger_rejects(docs).where("owner_id = 1").orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [
        (19, "too_many_levels"), (20, "bad_amount"), (21, "bad_amount"), (23, "bad_date")]
    assert rejects[-1].raw == "2024/02/30 Impossible"


def test_spending_views(spark):
    docs = _docs(spark, [(1, "d1", "a.ledger", LEDGER, dt.datetime(2024, 8, 1))])
    spend = sp.spend_only(ledger.ledger_postings(docs))

    def total(df):
        return sum(r.amount for r in df.collect())

    assert spend.count() == 4 and total(spend) == Decimal("24350.50")
    assert total(sp.spend_without_home_or_loan(spend)) == Decimal("1350.50")
    assert total(sp.spend_in_category(spend)) == Decimal("1350.50")
    assert total(sp.default_spend(spend)) == Decimal("21350.50")
    assert total(sp.default_spend(spend, exclude_loans=True)) == Decimal("1350.50")
    # Null level3 is its own group, so the breakdown keeps 'Expenses:Food'.
    assert total(sp.spend_breakdown(spend)) == Decimal("24350.50")


def test_burn_and_runway(spark):
    monthly = spark.createDataFrame(
        [(1, "2024-01", Decimal(100)), (1, "2024-02", Decimal(200)), (1, "2024-04", Decimal(400)),
         (1, "2024-05", Decimal(300))], "owner_id bigint, month string, amount decimal(18,2)")
    burns = {r.month: r.burn for r in sp.weighted_burn(monthly).collect()}
    assert [float(burns[m]) for m in ("2024-01", "2024-02", "2024-04", "2024-05")] == [60, 150, 310, 320]
    worth = spark.createDataFrame([(1, Decimal(3200))], "owner_id bigint, net_worth decimal(18,2)")
    out = sp.runway(sp.current_burn(sp.weighted_burn(monthly)), worth).orderBy("fraction").collect()
    assert [r.months for r in out] == [1.0, 2.5, 5.0, 10.0]
    zero = spark.createDataFrame([(1, "2024-01", Decimal(0))], "owner_id bigint, month string, amount decimal(18,2)")
    assert sp.runway(sp.current_burn(sp.weighted_burn(zero)), worth).first().months is None


def test_day_note_blocks(spark):
    text = (
        "- [x] 07:00 - 08:00 Gym ✅ 2024-09-02\n"
        "- [x] 09:00 - 10:30: Business plan\n"
        "- [ ] 11:00 - 12:00 Chess\n"
        "  - [x] 20:00 - 20:45 Chess review\n"
        "- [x] 21:00 - 21:00 Idle\n"
        "- [x] 23:00 - 07:00 Sleep\n"
        "- [X] 01:00 - 02:00 Upper case\n"
        "- [x] 24:00 - 01:00 Late\n"
        "- [x] 9:00 - 10:00 One digit\n"
        "- [x] 10:00 - 11:00   \n"
    )
    docs = spark.createDataFrame(
        [(1, "n1", "2024-09-02.md", text, dt.datetime(2024, 9, 2)),
         (1, "n0", "2024-09-02.md", "- [x] 01:00 - 02:00 Old", dt.datetime(2024, 9, 1)),
         (1, "n2", "Untitled.md", text, dt.datetime(2024, 9, 2)),
         (1, "n3", "2024-9-2.md", text, dt.datetime(2024, 9, 2))],
        "owner_id bigint, doc_id string, file_name string, text string, modified_at timestamp_ntz")
    blocks = notes.time_blocks(docs).orderBy("line_no").collect()
    assert [(r.activity, r.duration_min) for r in blocks] == [
        ("Gym", 60), ("Business plan", 90), ("Chess review", 45), ("Idle", 0), ("Sleep", 480)]
    assert {r.date for r in blocks} == {dt.date(2024, 9, 2)} and {r.doc_id for r in blocks} == {"n1"}
    rejects = notes.time_block_rejects(docs).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(8, "bad_clock"), (10, "empty_label")]


def test_yaml_configs(spark):
    payins = "2024-07-01:\n  amount: 110000\n  type: salary\n2024-02-30:\n  amount: 5\nnote: x\n2024-08-01:\n  amount: 1.005\n"
    goals = (
        "budgets:\n"
        "  - name: Chess\n    target: 30\n    unit: hours\n    direction: greater\n"
        "    start_date: '2024-09-01'\n    end_date: '2024-09-30'\n"
        "  - name: Broken\n    target: 5\n    direction: less\n    start_date: '2024-13-01'\n    end_date: '2024-12-01'\n"
        "#  - name: Hidden\n"
        "  - name: Read\n    target: 10\n    direction: less\n    start_date: 2024-09-01\n    end_date: 2024-09-30\n"
        "    include_weekends: false\n    frequency: weekly\n"
    )
    docs = spark.createDataFrame(
        [(1, "c1", "payins", payins, dt.datetime(2024, 1, 1)), (1, "c2", "goals", goals, dt.datetime(2024, 1, 1)),
         (2, "c3", "goals", "budgets: [unclosed", dt.datetime(2024, 1, 1)),
         (2, "c4", "payins", "- just\n- a list\n", dt.datetime(2024, 1, 1))],
        "owner_id bigint, doc_id string, kind string, text string, modified_at timestamp_ntz")
    p = config.payin_entries(docs).orderBy("date").collect()
    assert [(r.date, str(r.amount), r.type) for r in p] == [
        (dt.date(2024, 7, 1), "110000.00", "salary"), (dt.date(2024, 8, 1), "1.00", None)]
    g = config.goal_list(docs).orderBy("ordinal").collect()
    assert [(r.ordinal, r.name, r.include_weekends, r.frequency) for r in g] == [
        (1, "Chess", True, None), (3, "Read", False, "weekly")]
    assert sorted((r.owner_id, r.kind) for r in config.config_rejects(docs).collect()) == [(2, "goals"), (2, "payins")]
