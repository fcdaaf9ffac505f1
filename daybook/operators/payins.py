"""Which ledger posting records which pay-in: one-to-one matching within limits on days and amounts.

Pairs are taken best first, as one would by hand, but every owner's pay-ins are matched apart, and those too far
apart in time to want the same posting, too. Of its fitting postings a pay-in needs only as many as there can be others
that take one before it, so that the number of postings of a day does not matter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_DAYS = 5
MAX_PERCENT = 1


def match_payins(payins: DataFrame, postings: DataFrame, max_days: int = MAX_DAYS, max_percent: float = MAX_PERCENT) -> DataFrame:
    """Each pay-in (owner_id, date, amount; one a date) with its posting (owner_id, source, doc_id, line_no, date, amount).

    A pay-in and a posting of its owner fit if they are at most max_days days apart, either way, and their amounts differ by at
    most max_percent % of the pay-in's. Fitting pairs are taken in this order, if neither side is taken yet: fewest days
    apart, smallest difference, earliest pay-in, then source, doc_id and line_no. Returns owner_id, date, amount, source, doc_id,
    line_no, posting_date, posting_amount; the last five are null for a pay-in without a posting.
    """
    apart = F.coalesce(F.datediff("date", F.lag("date").over(Window.partitionBy("owner_id").orderBy("date"))) > 2 * max_days, F.lit(True))
    grouped = payins.select("owner_id", "date", "amount", apart.cast("int").alias("apart")).select(
        "owner_id", "date", "amount", F.sum("apart").over(Window.partitionBy("owner_id").orderBy("date")).alias("period"))
    near = F.sequence(F.date_sub("date", max_days), F.date_add("date", max_days))
    posted = postings.select("owner_id", F.col("date").alias("posting_date"), F.col("amount").alias("posting_amount"), "source", "doc_id", "line_no")
    difference = F.abs(F.col("amount") - F.col("posting_amount"))
    fitting = (
        grouped.withColumn("posting_date", F.explode(near)).join(posted, ["owner_id", "posting_date"])
        .where(difference * 100 <= F.abs("amount") * F.lit(Decimal(str(max_percent))))
        .select("owner_id", "period", F.struct(
            F.abs(F.datediff("posting_date", "date")).alias("days"), difference.alias("difference"), "date",
            "source", "doc_id", "line_no", "posting_date", "posting_amount").alias("pair")))
    # Others that can want the same posting lie within twice max_days of a pay-in, one a date.
    best = Window.partitionBy("owner_id", "period", "pair.date").orderBy("pair")
    needed = fitting.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 4 * max_days + 1)

    def take(taken, pair):
        used = F.exists(taken, lambda other: (other["date"] == pair["date"]) | (
            (other["source"] == pair["source"]) & (other["doc_id"] == pair["doc_id"]) & (other["line_no"] == pair["line_no"])))
        return F.when(used, taken).otherwise(F.concat(taken, F.array(pair)))

    pairs = needed.groupBy("owner_id", "period").agg(F.array_sort(F.collect_list("pair")).alias("pairs"))
    matched = pairs.select("owner_id", F.inline(F.aggregate("pairs", F.slice("pairs", 1, 0), take)))
    return payins.select("owner_id", "date", "amount").join(matched.drop("days", "difference"), ["owner_id", "date"], "left")
