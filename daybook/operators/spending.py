"""Spending views, breakdowns, burn rate and runway over parsed postings.

All functions take the postings table (see ``daybook.sources.ledger``) or a
view of it and return DataFrames. Amounts stay DECIMAL so sums do not
depend on partition order. Every grouping and window includes
``owner_id``; the windows run over one owner's months (tens of rows),
never over raw postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.calendar import day_label, month_label, period_label, week_label, weekday_name
from daybook.functions.numbers import indian_units

# Share of an amount that counts as one's own spend: (level2, level3, share).
DEFAULT_SHARES = [("Home", "Loan", 0.5)]
# Level-1 accounts that count as spending, and the level-2 account that never does.
SPEND_LEVEL1 = ("Expenses", "Assets")
NON_SPEND_LEVEL2 = "Banking"
# Discretionary view: allowed level-2 categories and excluded (level2, level3) pairs.
DEFAULT_ALLOWED_LEVEL2 = ("Bike", "Entertainment", "Food", "Vice", "Subscriptions", "Home", "SelfCare")
DEFAULT_EXCLUDED_PAIRS = (
    ("Home", "Furniture"),
    ("Tax", "IncomeTax"),
    ("SelfCare", "Gym"),
    ("Entertainment", "DelhiSpa"),
    ("Vice", "Stuff"),
)
# Burn weights for this month, the previous month with spending and the one before.
BURN_WEIGHTS = (0.6, 0.3, 0.1)
RUNWAY_FRACTIONS = (1.0, 0.5, 0.25, 0.1)
DEFAULT_AS_OF = dt.date(2025, 6, 30)

SPEND_COLUMNS = ["owner_id", "doc_id", "line_no", "date", "description", "amount", "level1", "level2", "level3"]


def _share_factor(shares) -> Column:
    expr = F.lit(None)
    for level2, level3, share in shares:
        expr = F.when((F.col("level2") == level2) & (F.col("level3") == level3), F.lit(share)).otherwise(expr)
    return expr


def shared_amount(shares=DEFAULT_SHARES) -> Column:
    """The amount times its share (half of a home loan by default); others unchanged.

    The rule list is a handful of literals compiled into one CASE expression.
    """
    factor = _share_factor(shares)
    return F.when(factor.isNull(), F.col("amount")).otherwise(
        (F.col("amount") * factor.cast("decimal(4,3)")).cast("decimal(18,2)")
    )


def is_spend() -> Column:
    """level1 in (Expenses, Assets) and level2 not Banking, a null level2 kept (null-safe)."""
    return F.col("level1").isin(*SPEND_LEVEL1) & ~F.col("level2").eqNullSafe(NON_SPEND_LEVEL2)


def apply_shares(postings: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Replace each amount by its shared amount."""
    return postings.withColumn("amount", shared_amount(shares))


def spend_only(postings: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Postings that count as spending, with shares applied.

    level1 in (Expenses, Assets) and level2 not Banking; a null level2 is kept
    (null-safe comparison).
    """
    return apply_shares(postings, shares).where(is_spend()).select(*SPEND_COLUMNS)


def without_loans(spend: DataFrame, exclude_loans: bool = True) -> DataFrame:
    """Drop rows with level3 = 'Loan' (nulls kept) when asked."""
    return spend.where(~F.col("level3").eqNullSafe("Loan")) if exclude_loans else spend


def spend_without_home_or_loan(spend: DataFrame) -> DataFrame:
    """Drop every Home row and every Loan row; rows with null levels are kept."""
    return spend.where(~F.col("level2").eqNullSafe("Home") & ~F.col("level3").eqNullSafe("Loan"))


def spend_in_category(spend: DataFrame, category: str = "Food") -> DataFrame:
    """Rows of one level-2 category (exact, case-sensitive)."""
    return spend.where(F.col("level2") == category)


def default_spend(
    spend: DataFrame,
    allowed=DEFAULT_ALLOWED_LEVEL2,
    excluded_pairs=DEFAULT_EXCLUDED_PAIRS,
    exclude_loans: bool = False,
) -> DataFrame:
    """Discretionary view: allowed level-2 categories minus excluded (level2, level3) pairs."""
    excluded = F.lit(False)
    for level2, level3 in excluded_pairs:
        excluded = excluded | ((F.col("level2") == level2) & F.col("level3").eqNullSafe(level3))
    kept = spend.where(F.col("level2").isin(*allowed) & ~excluded)
    return without_loans(kept, exclude_loans)


def calendar_columns(postings: DataFrame) -> DataFrame:
    """weekday name, day, Monday-Sunday week and month labels of each posting's date."""
    d = F.col("date")
    return postings.select(
        "doc_id", "line_no", "date",
        weekday_name(d).alias("weekday"), day_label(d).alias("day"),
        week_label(d).alias("week"), month_label(d).alias("month"),
    )


def spend_breakdown(spend: DataFrame, period: str = "monthly") -> DataFrame:
    """Totals per period, full category path, description and date; null levels are their own groups."""
    label = period_label(F.col("date"), period)
    return (
        spend.groupBy("owner_id", label.alias("period_label"), "level1", "level2", "level3", "description", "date")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


LEVELS = ("level1", "level2", "level3")


def spend_by_level(spend: DataFrame, period: str = "monthly", level: str = "level2") -> DataFrame:
    """Totals per period and one chosen category level."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, not {level!r}")
    label = period_label(F.col("date"), period)
    return (
        spend.groupBy("owner_id", label.alias("period_label"), F.col(level).alias("category"))
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def category_drilldown(spend: DataFrame, category: str = "Food", period: str = "monthly") -> DataFrame:
    """For one level-2 category of Expenses: totals per period and level-3 category."""
    label = period_label(F.col("date"), period)
    return (
        spend.where((F.col("level1") == "Expenses") & (F.col("level2") == category))
        .groupBy("owner_id", label.alias("period_label"), "level3")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def spend_categories(spend: DataFrame) -> DataFrame:
    """Distinct non-null level-2 categories per owner, ranked by first appearance (date, doc_id, line_no)."""
    first = (
        spend.where(F.col("level2").isNotNull())
        .groupBy("owner_id", "level2")
        .agg(F.min(F.struct("date", "doc_id", "line_no")).alias("first_seen"))
    )
    w = Window.partitionBy("owner_id").orderBy("first_seen")
    return first.select("owner_id", "level2", F.row_number().over(w).cast("int").alias("rank"))


def monthly_category_spend(spend: DataFrame) -> DataFrame:
    """Sum per owner, month 'YYYY-MM' and level2 (null level2 its own group)."""
    return (
        spend.groupBy("owner_id", month_label(F.col("date")).alias("month"), "level2")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Sum per owner and month that has rows; months without rows are absent."""
    return (
        spend.groupBy("owner_id", month_label(F.col("date")).alias("month"))
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def recurring_payments(spend: DataFrame, min_months: int = 3) -> DataFrame:
    """Payments made in at least min_months calendar months in a row, one row for each such run.

    A payment is an owner's rows with the same levels and description (nulls equal each other). Returns these, first_month,
    last_month, months, payments and their total. Rows are added up by month first, so runs are found among months.
    """
    payment = ["owner_id", "level1", "level2", "level3", "description"]
    monthly = spend.groupBy(*payment, (F.year("date") * 12 + F.month("date")).alias("month_no")).agg(
        F.min("date").alias("date"), F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    # In a run, months and row numbers grow together.
    run = F.col("month_no") - F.row_number().over(Window.partitionBy(*payment).orderBy("month_no"))
    return (
        monthly.withColumn("run", run).groupBy(*payment, "run")
        .agg(month_label(F.min("date")).alias("first_month"), month_label(F.max("date")).alias("last_month"),
             F.count("*").cast("int").alias("months"), F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("total"))
        .where(F.col("months") >= min_months).drop("run")
    )


def weighted_burn(monthly: DataFrame, weights=BURN_WEIGHTS) -> DataFrame:
    """burn = 0.6 x + 0.3 x(previous month present) + 0.1 x(the one before); missing terms count 0.

    Gaps are skipped, not zero: the lags run over the owner's months with rows.
    """
    w = Window.partitionBy("owner_id").orderBy("month")
    x = F.col("amount")
    burn = F.lit(0).cast("decimal(20,3)")
    for i, weight in enumerate(weights):
        term = x if i == 0 else F.lag(x, i).over(w)
        burn = burn + F.coalesce(term, F.lit(0)) * F.lit(weight).cast("decimal(3,2)")
    return monthly.select("owner_id", "month", x.alias("spend"), burn.cast("decimal(20,3)").alias("burn"))


def current_burn(burns: DataFrame) -> DataFrame:
    """Burn at each owner's latest month with spending (even if incomplete)."""
    return (
        burns.groupBy("owner_id")
        .agg(F.max(F.struct("month", "burn")).alias("m"))
        .select("owner_id", F.col("m.month").alias("month"), F.col("m.burn").alias("burn"))
    )


def latest_net_worth(snapshots: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest non-null snapshot with taken_on <= as_of per owner (ties: greatest snapshot_id)."""
    return (
        snapshots.where((F.col("taken_on") <= F.lit(as_of)) & F.col("net_worth").isNotNull())
        .groupBy("owner_id")
        .agg(F.max(F.struct("taken_on", "snapshot_id", "net_worth")).alias("s"))
        .select("owner_id", F.col("s.net_worth").alias("net_worth"))
    )


def runway(burn: DataFrame, net_worth: DataFrame, fractions=RUNWAY_FRACTIONS) -> DataFrame:
    """Months and years that each fraction of net worth lasts at the current burn; null for zero burn."""
    fr = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction")
    joined = burn.join(net_worth, "owner_id").select(
        "owner_id", "month", F.col("burn").cast("double").alias("burn"), "net_worth", fr
    )
    months = F.try_divide(F.col("net_worth").cast("double") * F.col("fraction"), F.nullif(F.col("burn"), F.lit(0.0)))
    return joined.select(
        "owner_id", "month", "burn", "net_worth", "fraction",
        months.alias("months"), (months / 12).alias("years"),
    )


def daily_spend(spend: DataFrame) -> DataFrame:
    """Daily series per owner: x = sum of amounts as double, on days with rows."""
    return spend.groupBy("owner_id", "date").agg(F.sum("amount").cast("double").alias("value"))


def monthly_net(payins: DataFrame, postings: DataFrame) -> DataFrame:
    """Pay-ins minus postings per owner and month present on either side, with a status.

    A full outer merge written as a signed union and one aggregation (one shuffle, no join).
    """
    zero = F.lit(0).cast("decimal(18,2)")
    pay = payins.select("owner_id", month_label(F.col("date")).alias("month"), F.col("amount").alias("p"), zero.alias("s"))
    out = postings.select("owner_id", month_label(F.col("date")).alias("month"), zero.alias("p"), F.col("amount").alias("s"))
    totals = pay.unionByName(out).groupBy("owner_id", "month").agg(
        F.coalesce(F.sum("p"), zero).cast("decimal(18,2)").alias("payins"),
        F.coalesce(F.sum("s"), zero).cast("decimal(18,2)").alias("spend"),
    )
    net = (F.col("payins") - F.col("spend")).cast("decimal(18,2)")
    return totals.select(
        "owner_id", "month", "payins", "spend", net.alias("net"),
        F.when(net >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("status"),
    )


def against_budget(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spending (owner_id, month, level2, amount) beside the latest budget of each month and category.

    A later entry replaces an earlier one (ties: greatest budget_id), and one without amount withdraws the budget.
    """
    limits = (budgets.groupBy("owner_id", month_label(F.col("month")).alias("month"), "category")
              .agg(F.max(F.struct("entered_at", "budget_id", "amount")).alias("latest"))
              .select("owner_id", "month", "category", F.lit(None).cast("decimal(18,2)").alias("spend"), F.col("latest.amount").alias("budget"))
              .where("budget IS NOT NULL"))
    spent = spend.select("owner_id", "month", F.col("level2").alias("category"), F.col("amount").alias("spend"), F.lit(None).cast("decimal(18,2)").alias("budget"))
    both = spent.unionByName(limits).groupBy("owner_id", "month", "category").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(18,2)").alias("spend"), F.max("budget").alias("budget"))

    def excess(more: str, less: str) -> Column:
        return F.when(F.col("budget").isNotNull(), F.greatest(F.col(more) - F.col(less), F.lit(0))).cast("decimal(18,2)")

    return both.select("*", excess("spend", "budget").alias("over"), excess("budget", "spend").alias("under"))


def net_worth_by_month(snapshots: DataFrame, burns: DataFrame) -> DataFrame:
    """Each owner's last net worth of every month with a snapshot, its change, and the months it lasts at the burn known then."""
    month = month_label(F.col("taken_on")).alias("month")
    worth = (snapshots.where(F.col("net_worth").isNotNull()).groupBy("owner_id", month)
             .agg(F.max(F.struct("taken_on", "snapshot_id", "net_worth")).alias("s"))
             .select("owner_id", "month", F.col("s.net_worth").alias("net_worth")))
    months = (worth.unionByName(burns.select("owner_id", "month", "burn"), allowMissingColumns=True)
              .groupBy("owner_id", "month").agg(F.max("net_worth").alias("net_worth"), F.max("burn").alias("burn")))
    so_far = Window.partitionBy("owner_id").orderBy("month")
    listed = months.withColumn("burn", F.last("burn", ignorenulls=True).over(so_far)).where(F.col("net_worth").isNotNull())
    net_worth = F.col("net_worth")
    return listed.select(
        "owner_id", "month", "net_worth", (net_worth - F.lag("net_worth").over(so_far)).cast("decimal(18,2)").alias("change"), "burn",
        F.try_divide(net_worth.cast("double"), F.nullif(F.col("burn").cast("double"), F.lit(0.0))).alias("runway_months"),
        indian_units(net_worth).alias("label"))
