"""Double-entry checks and account balances over whole ledger transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.components import connected_components
from daybook.operators.topics import common_form


def unbalanced_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions whose postings do not balance, with the first reason that fits.

    One omitted amount balances a transaction, whatever its other postings hold.
    """
    reason = (F.when(F.col("n_elided") > 1, "several_elided").when(F.col("n_unreadable") > 0, "unreadable")
              .when(F.col("total") != 0, "unbalanced"))
    return (transactions.where("n_elided <> 1").withColumn("reason", reason).where("reason IS NOT NULL")
            .select("owner_id", "doc_id", "path", "block_no", "date", "description", "reason",
                    F.when(F.col("reason") == "unbalanced", F.col("total")).alias("difference")))


def account_postings(transactions: DataFrame) -> DataFrame:
    """(owner_id, month, account, amount) of every posting that counts towards a balance.

    An omitted amount is what brings its transaction to 0. Transactions with an impossible date, an unreadable
    posting or several omitted amounts are left out.
    """
    return (transactions.where("date IS NOT NULL AND n_elided <= 1 AND n_unreadable = 0")
            .select("owner_id", F.date_format("date", "yyyy-MM").alias("month"), "total", F.explode("postings").alias("p"))
            .select("owner_id", "month", "p.account", F.when(F.col("p.elided"), -F.col("total")).otherwise(F.col("p.amount")).alias("amount")))


def account_balances(transactions: DataFrame) -> DataFrame:
    """Monthly change and closing balance of every account."""
    months = account_postings(transactions).groupBy("owner_id", "account", "month").agg(F.sum("amount").cast("decimal(28,2)").alias("change"))
    so_far = Window.partitionBy("owner_id", "account").orderBy("month")
    return months.withColumn("balance", F.sum("change").over(so_far).cast("decimal(28,2)"))


def renamed_accounts(postings: DataFrame) -> DataFrame:
    """Accounts of an owner that are spelt in several ways, from (owner_id, account, amount) rows.

    Spellings belong together if they are equal without regard to case, white space and Unicode form, or differ then by one character
    inserted, deleted or replaced, over any number of steps. Returns owner_id, account, main_account (the spelling with most postings,
    then the smallest), postings, balance, and merged_balance of all spellings together.

    Texts one edit apart are equal once at most one character is left out of each, so pairs are looked up by those shorter texts.
    """
    spellings = postings.groupBy("owner_id", "account").agg(F.count("*").alias("postings"), F.sum("amount").cast("decimal(28,2)").alias("balance"))
    spellings = spellings.withColumn("form", F.replace(common_form(F.col("account")), F.lit(" "), F.lit("")))
    form = F.col("form")
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1))),
                          lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))
    keys = spellings.select("owner_id", "form").distinct().select("owner_id", "form", F.explode(F.array_union(F.array(form), shorter)).alias("key"))
    other = keys.withColumnRenamed("form", "other")
    near = keys.join(other, ["owner_id", "key"]).where((form < F.col("other")) & (F.levenshtein("form", "other", 1) >= 0))

    def node(text: str):
        return F.concat_ws(" ", F.col("owner_id").cast("string"), text)

    groups = connected_components(near.select(node("form").alias("a"), node("other").alias("b")))
    grouped = spellings.withColumn("node", node("form")).join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    group = Window.partitionBy("owner_id", "group")
    return (grouped.select(
        "owner_id", "account", F.first("account").over(group.orderBy(F.desc("postings"), "account")).alias("main_account"), "postings", "balance",
        F.sum("balance").over(group).cast("decimal(28,2)").alias("merged_balance"), F.count("*").over(group).alias("spellings"))
        .where("spellings > 1").drop("spellings"))
