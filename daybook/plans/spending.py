"""Spending jobs over a folder of input tables: ingest, views, breakdowns, burn, runway, net.

Each function takes (spark, folder) and returns a lazy DataFrame built from
``ledger_docs`` (and ``config_docs`` / ``net_worth_snapshots`` where named),
with the documented default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import tables
from daybook.functions.calendar import period_label
from daybook.operators import balances, level_shifts
from daybook.operators import payins as pay
from daybook.operators import spending as sp
from daybook.operators.callouts import series_spikes
from daybook.plans import ingest
from daybook.sources import config, ledger

AS_OF = dt.date(2025, 6, 30)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting of the latest upload of each ledger path."""
    return ledger.ledger_postings(tables.read(spark, folder, "ledger_docs"))


def spend(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Spending rows: shares applied, level1 in Expenses/Assets, level2 not Banking."""
    p = postings(spark, folder)
    if as_of is not None:
        p = p.where(F.col("date") <= F.lit(as_of))
    return sp.spend_only(p)


def ledger_postings_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, run: str = "first") -> DataFrame:
    """Parse and store ledger files not stored by an earlier run; one typed row per current posting.

    Rejected lines are stored beside the postings, which are partitioned by month.
    """
    lines = ingest.ledger_lines(tables.read(spark, folder, "ledger_docs"), out_dir or tables.new_run_dir(spark, "ledger"), run)
    return ledger.postings_of(lines)


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines that break the posting grammar (bad_date, too_many_levels, bad_amount)."""
    return ledger.ledger_rejects(tables.read(spark, folder, "ledger_docs"))


def posting_calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday name and day, week and month labels of every posting."""
    return sp.calendar_columns(postings(spark, folder))


def spend_only(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that count as spending, with the home-loan share applied."""
    return spend(spark, folder)


def spend_without_home_or_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Spending rows without any Home row and without any Loan row."""
    return sp.spend_without_home_or_loan(spend(spark, folder))


def spend_in_category(spark: SparkSession, folder: str, category: str = "Food") -> DataFrame:
    """Spending rows of one second-level category."""
    return sp.spend_in_category(spend(spark, folder), category)


def default_spend(spark: SparkSession, folder: str, exclude_loans: bool = False) -> DataFrame:
    """The default discretionary spending view."""
    return sp.default_spend(spend(spark, folder), exclude_loans=exclude_loans)


def spend_breakdown(spark: SparkSession, folder: str, period: str = "monthly") -> DataFrame:
    """Spending totals per period, category path, description and date."""
    return sp.spend_breakdown(default_spend(spark, folder), period)


def spend_by_level(spark: SparkSession, folder: str, period: str = "monthly", level: str = "level2") -> DataFrame:
    """Spending totals per period and one chosen category level."""
    return sp.spend_by_level(default_spend(spark, folder), period, level)


def category_drilldown(spark: SparkSession, folder: str, category: str = "Food", period: str = "monthly") -> DataFrame:
    """Expense totals per period and level-3 category for one level-2 category."""
    return sp.category_drilldown(default_spend(spark, folder), category, period)


def spend_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each owner's level-2 categories ranked by first appearance."""
    return sp.spend_categories(default_spend(spark, folder))


def monthly_category_spend(spark: SparkSession, folder: str, exclude_loans: bool = False) -> DataFrame:
    """Spending per owner, month and level-2 category."""
    return sp.monthly_category_spend(sp.without_loans(spend(spark, folder), exclude_loans))


def monthly_spend(spark: SparkSession, folder: str, exclude_loans: bool = False) -> DataFrame:
    """Spending per owner and calendar month."""
    return sp.monthly_spend(sp.without_loans(spend(spark, folder), exclude_loans))


def current_spend_by_month(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Spending per owner and month from spend rows dated up to as_of (the burn-rate basis)."""
    return sp.monthly_spend(spend(spark, folder, as_of))


def weighted_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's weighted burn rate per owner."""
    return sp.weighted_burn(monthly_spend(spark, folder))


def current_burn(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each owner's weighted burn at their latest month with spending up to as_of."""
    return sp.current_burn(sp.weighted_burn(sp.monthly_spend(spend(spark, folder, as_of))))


def runway_report(spark: SparkSession, folder: str, as_of=AS_OF, exclude_loans: bool = False) -> DataFrame:
    """Months each owner's net worth lasts at the current burn, for four fractions of net worth."""
    monthly = sp.monthly_spend(sp.without_loans(spend(spark, folder, as_of), exclude_loans))
    burn = sp.current_burn(sp.weighted_burn(monthly))
    worth = sp.latest_net_worth(tables.read(spark, folder, "net_worth_snapshots"), as_of)
    return sp.runway(burn, worth)


def daily_spend_callouts(spark: SparkSession, folder: str, k: float = 2.0, n: int = 7) -> DataFrame:
    """Days on which an owner's spending spikes above their trailing seven-row pattern."""
    return series_spikes(sp.daily_spend(spend(spark, folder)), ["owner_id"], "date", k=k, n=n, direction="spike")


def payins(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dated pay-in of each owner's latest payins file."""
    return config.payin_entries(tables.read(spark, folder, "config_docs"))


def payin_entries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the pay-ins of each owner's latest payins file, and files that do not parse with their reason; return the pay-ins."""
    lines = config.payin_lines(tables.read(spark, folder, "config_docs"))
    return config.entries_of(ingest.write_once(lines, f"{out_dir or tables.new_run_dir(spark, 'config')}/payins"))


def recurring_payments(spark: SparkSession, folder: str, min_months: int = 3) -> DataFrame:
    """Payments that return month after month, with how long they ran and what they cost."""
    return sp.recurring_payments(spend(spark, folder), min_months)


def payin_ledger_matches(spark: SparkSession, folder: str, max_days: int = pay.MAX_DAYS, max_percent: float = pay.MAX_PERCENT) -> DataFrame:
    """The income posting that records each pay-in, in ledgers or phone ledgers, or nulls where none does."""
    income = [ledger.ledger_postings(tables.read(spark, folder, source)).where(F.col("level1") == "Income").withColumn("source", F.lit(source))
              for source in ("ledger_docs", "phone_ledgers")]
    return pay.match_payins(payins(spark, folder), income[0].unionByName(income[1]), max_days, max_percent)


def spending_level_shifts(spark: SparkSession, folder: str, min_months: int = level_shifts.MIN_MONTHS, penalty: float = level_shifts.PENALTY) -> DataFrame:
    """The levels that each owner's monthly spending settled at, one after the other."""
    return level_shifts.level_shifts(monthly_spend(spark, folder), min_months, penalty)


def monthly_net_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pay-ins minus all raw postings per owner and month, with a status."""
    return sp.monthly_net(payins(spark, folder), postings(spark, folder))


def expense_breakdown_report(
    spark: SparkSession,
    folder: str,
    view: str = "default",
    period: str = "monthly",
    level: str = "level2",
    category: str = "Food",
    exclude_loans: bool = True,
) -> DataFrame:
    """The spending breakdown page as one long table of its panels.

    view 'all' uses every spending row, 'default' the discretionary view;
    exclude_loans drops Loan rows as the page does. Panels (column ``panel``):
    'total' per period, 'by_level' per period and chosen level, 'drilldown'
    per period and level3 of one category.
    """
    base = spend(spark, folder)
    if view == "default":
        rows = sp.default_spend(base)
    elif view == "all":
        rows = base
    else:
        raise ValueError(f"view must be 'default' or 'all', not {view!r}")
    if level not in sp.LEVELS:
        raise ValueError(f"level must be one of {sp.LEVELS}, not {level!r}")
    rows = sp.without_loans(rows, exclude_loans)
    # All panels come from one pass: grouping sets over (period), (period, level) and
    # (period, drilldown), where drilldown is null outside the chosen category and
    # wraps level3 so that a null level3 stays a group of its own.
    in_drill = (F.col("level1") == "Expenses") & (F.col("level2") == category)
    keyed = rows.select(
        "owner_id", period_label(F.col("date"), period).alias("period_label"),
        F.col(level).alias("level_value"),
        F.when(in_drill, F.struct(F.col("level3").alias("v"))).alias("drill"),
        "amount",
    )
    grouped = keyed.groupingSets(
        [["owner_id", "period_label"], ["owner_id", "period_label", "level_value"],
         ["owner_id", "period_label", "drill"]],
        "owner_id", "period_label", "level_value", "drill",
    ).agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.grouping_id().alias("g"))
    # grouping_id bits (level_value, drill): 3 = period only, 1 = by level, 2 = by drilldown.
    panel = F.when(F.col("g") == 3, "total").when(F.col("g") == 1, "by_level").otherwise("drilldown")
    category_col = F.when(F.col("g") == 1, F.col("level_value")).when(F.col("g") == 2, F.col("drill.v"))
    return grouped.where((F.col("g") != 2) | F.col("drill").isNotNull()).select(
        "owner_id", panel.alias("panel"), "period_label", category_col.alias("category"), "amount")


def monthly_category_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per owner, month and category against the owner's budget, with the amounts over and under it."""
    return sp.against_budget(monthly_category_spend(spark, folder), tables.read(spark, folder, "category_budgets"))


def net_worth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each owner's net worth month by month in Indian units, its change, and how long it would last."""
    return sp.net_worth_by_month(tables.read(spark, folder, "net_worth_snapshots"), weighted_burn(spark, folder))


def ledger_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger transactions whose postings do not balance, per owner and file."""
    return balances.unbalanced_transactions(ledger.ledger_transactions(tables.read(spark, folder, "ledger_docs")))


def account_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly change and closing balance of every ledger account, opening balances included."""
    return balances.account_balances(ledger.ledger_transactions(tables.read(spark, folder, "ledger_docs"), opening_balances=True))


def ledger_account_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of an owner whose names differ only in case, spaces or one typo, in ledgers and phone ledgers together."""
    postings = [balances.account_postings(ledger.ledger_transactions(tables.read(spark, folder, source), opening_balances=True))
                for source in ("ledger_docs", "phone_ledgers")]
    return balances.renamed_accounts(postings[0].unionByName(postings[1]))
