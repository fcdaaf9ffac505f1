"""Ledger files -> one typed row per posting, plus rejected lines.

A ledger is plain text: blocks separated by one or more white-space-only
lines. A block whose first line is ``YYYY/MM/DD description`` is a
transaction; each later line ``Account:Sub:Sub  ₹1,25,000.50 ; note`` is a
posting. Blocks mentioning ``Starting Balances`` are opening balances and
are skipped.

Scale: the whole parse is narrow. Each document is split into a line
array once; block boundaries are found with array functions
(``filter`` over line indexes, then ``slice``), so no window, sort or
shuffle is needed to number blocks and lines. The only exchange is the
choice of the latest upload per (owner, path), done on the small metadata
columns and applied to the parsed rows with a semi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import WS, is_blank, lines, strip

# Transaction header on a trimmed first line: date, white space, description.
HEADER_RE = f"(?s)^([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}){WS}+(.*)$"
# Posting on a trimmed line: account of word characters (any script) and
# colons, white space, the rupee sign, then digits, dots and commas.
POSTING_RE = f"(?U)^([\\w:]+){WS}+₹([0-9.,]+)"
# A valid amount once commas are gone: at most one dot and two decimals.
AMOUNT_RE = "^([0-9]+[.]?[0-9]{0,2}|[.][0-9]{1,2})$"
OPENING_MARKER = "Starting Balances"

POSTING_COLUMNS = [
    "owner_id", "doc_id", "block_no", "line_no", "date", "description",
    "amount", "level1", "level2", "level3",
]
REJECT_COLUMNS = ["owner_id", "doc_id", "line_no", "raw", "reason"]


def latest_uploads(ledger_docs: DataFrame) -> DataFrame:
    """doc_id of the latest upload per (owner_id, path); ties go to the greatest doc_id.

    Aggregates only the metadata columns (partial aggregation map-side), never the text.
    """
    return (
        ledger_docs.groupBy("owner_id", "path")
        .agg(F.max(F.struct("uploaded_at", "doc_id")).alias("v"))
        .select(F.col("v.doc_id").alias("doc_id"))
    )


def _blocks(docs: DataFrame) -> DataFrame:
    """One row per block: block_no, index of its first line, the block's lines.

    Block starts are found in one pass over the line array; each block is
    sliced out once, and only the block (never the whole document) is
    carried into the exploded rows, so the work is linear in the text.
    """
    lines_col, starts_col = F.col("lines"), F.col("starts")
    n = F.size(lines_col)
    starts = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: ~is_blank(F.get(lines_col, i)) & ((i == 0) | is_blank(F.get(lines_col, i - 1))),
    )
    blocks = F.transform(
        starts_col,
        lambda s, k: F.struct(
            (k + 1).alias("block_no"),
            s.alias("s"),
            F.slice(lines_col, s + 1, F.coalesce(F.get(starts_col, k + 1), n) - s).alias("block"),
        ),
    )
    return (
        docs.select("owner_id", "doc_id", lines(F.col("text")).alias("lines"))
        .withColumn("starts", starts)
        .select("owner_id", "doc_id", F.explode(blocks).alias("b"))
        .select("owner_id", "doc_id", "b.block_no", "b.s", "b.block")
    )


def parse_ledger_lines(docs: DataFrame, currency: str = "₹", opening_marker: str = OPENING_MARKER) -> DataFrame:
    """Parse ledger documents (owner_id, doc_id, text) into posting and reject rows.

    Returns one DataFrame with a ``kind`` column ('posting' or 'reject') so a
    job can write both tables in one pass. Use :func:`ledger_postings` and
    :func:`ledger_rejects` for the two views.
    """
    posting_re = POSTING_RE.replace("₹", currency)
    header = strip(F.col("block")[0])
    marker = F.exists("block", lambda x: F.contains(x, F.lit(opening_marker)))
    date = F.try_to_date(F.regexp_extract(header, HEADER_RE, 1), "yyyy/MM/dd")
    # A transaction with a good date yields its later lines; one with an
    # impossible date yields only its header line, flagged as bad_date.
    candidates = F.when(
        F.col("date").isNull(),
        F.array(F.struct(F.lit(0).alias("p"), F.col("block")[0].alias("raw"))),
    ).otherwise(
        F.transform(F.slice("block", 2, F.greatest(F.size("block") - 1, F.lit(0))),
                    lambda x, i: F.struct((i + 1).alias("p"), x.alias("raw")))
    )

    def parse(c):
        t = strip(c["raw"])
        number = F.regexp_replace(F.regexp_extract(t, posting_re, 2), ",", "")
        return F.struct(
            c["p"].alias("p"), c["raw"].alias("raw"),
            F.regexp_like(t, F.lit(posting_re)).alias("is_posting"),
            F.regexp_extract(t, posting_re, 1).alias("account"),
            F.when(F.regexp_like(number, F.lit(AMOUNT_RE)), number.try_cast("decimal(18,2)")).alias("amount"),
        )

    # Lines are parsed inside the block array and exploded afterwards, so
    # filters on the parsed columns never re-run the line regexes.
    rows = (
        _blocks(docs)
        .where(~marker & F.regexp_like(header, F.lit(HEADER_RE)))
        .select("owner_id", "doc_id", "block_no", "s", "block", date.alias("date"),
                strip(F.regexp_extract(header, HEADER_RE, 2)).alias("description"))
        .select("owner_id", "doc_id", "block_no", "s", "date", "description",
                F.explode(F.transform(candidates, parse)).alias("c"))
        .where(F.col("date").isNull() | F.col("c.is_posting"))
        .select("owner_id", "doc_id", "block_no", (F.col("s") + F.col("c.p") + 1).alias("line_no"),
                "date", "description", F.col("c.raw").alias("raw"), F.col("c.account").alias("account"),
                F.col("c.amount").alias("amount"))
    )
    parts = F.split(F.col("account"), ":")
    amount = F.col("amount")
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.size(parts) >= 4, F.lit("too_many_levels"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    ok = reason.isNull()
    return rows.select(
        "owner_id", "doc_id", "block_no", "line_no",
        F.when(ok, F.col("date")).alias("date"),
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, F.get(parts, 0)).alias("level1"),
        F.when(ok, F.get(parts, 1)).alias("level2"),
        F.when(ok, F.get(parts, 2)).alias("level3"),
        "raw", reason.alias("reason"),
        F.when(ok, F.lit("posting")).otherwise(F.lit("reject")).alias("kind"),
    )


def _current(parsed: DataFrame, ledger_docs: DataFrame) -> DataFrame:
    return parsed.join(latest_uploads(ledger_docs), "doc_id", "left_semi")


def ledger_lines(ledger_docs: DataFrame, **kw) -> DataFrame:
    """Posting and reject rows of the latest upload of every (owner, path)."""
    docs = ledger_docs.select("owner_id", "doc_id", "text")
    return _current(parse_ledger_lines(docs, **kw), ledger_docs)


def ledger_postings(ledger_docs: DataFrame, **kw) -> DataFrame:
    """One typed row per posting of the latest upload of every ledger path."""
    return ledger_lines(ledger_docs, **kw).where(F.col("kind") == "posting").select(*POSTING_COLUMNS)


def ledger_rejects(ledger_docs: DataFrame, **kw) -> DataFrame:
    """Lines that break the grammar: bad_date, too_many_levels or bad_amount."""
    return ledger_lines(ledger_docs, **kw).where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def postings_of(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("kind") == "posting").select(*POSTING_COLUMNS)


def rejects_of(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("kind") == "reject").select(*REJECT_COLUMNS)


def _without_comment(line: Column) -> Column:
    return strip(F.regexp_replace(line, "(?s);.*$", ""))


def _at_rupee(text: Column) -> Column:
    """A line's text, and what stands before and after its first rupee sign; the latter is null without one."""
    before = F.substring_index(text, "₹", 1)
    return F.struct(text.alias("text"), before.alias("before"),
                    F.when(F.contains(text, F.lit("₹")), F.substring(text, F.length(before) + 2, F.length(text))).alias("after"))


def _posting(parts: Column) -> Column:
    """A transaction's posting: text, account, amount, and whether the amount is left out."""
    text, before, after = parts["text"], parts["before"], parts["after"]
    number = F.regexp_replace(F.regexp_extract(after, "^-?([0-9.,]*)", 1), ",", "")
    amount = F.when(F.regexp_like(number, F.lit(AMOUNT_RE)), number.try_cast("decimal(18,2)"))
    minus_before = F.endswith(before, F.lit("-"))
    account = F.when(minus_before, F.substring(before, F.lit(1), F.length(before) - 1)).otherwise(before)
    return F.struct(
        text.alias("text"), F.when(after.isNull(), text).otherwise(strip(account)).alias("account"),
        F.when(minus_before | F.startswith(after, F.lit("-")), -amount).otherwise(amount).cast("decimal(28,2)").alias("amount"),
        # Two spaces or a tab without a rupee sign set off an amount in another currency.
        (after.isNull() & ~F.regexp_like(text, F.lit("\t|  "))).alias("elided"),
    )


def ledger_transactions(ledger_docs: DataFrame, opening_balances: bool = False) -> DataFrame:
    """One row per transaction of the latest uploads, with all its postings.

    Columns: owner_id, doc_id, path, block_no, date (null if impossible), description, postings, n_elided,
    n_unreadable, and total, the sum of the readable amounts.
    """
    header = strip(F.col("block")[0])
    blocks = _blocks(ledger_docs).where(F.regexp_like(header, F.lit(HEADER_RE)))
    if not opening_balances:
        blocks = blocks.where(~F.exists("block", lambda line: F.contains(line, F.lit(OPENING_MARKER))))
    texts = F.filter(F.transform(F.slice("block", 2, F.size("block")), _without_comment), lambda text: text != "")
    parsed = F.struct(
        F.try_to_date(F.regexp_extract(header, HEADER_RE, 1), "yyyy/MM/dd").alias("date"),
        strip(F.regexp_extract(header, HEADER_RE, 2)).alias("description"), F.transform(F.transform(texts, _at_rupee), _posting).alias("postings"))
    # Rows made by a generator are parsed once, however often later steps use their columns.
    rows = blocks.select("owner_id", "doc_id", "block_no", F.inline(F.array(parsed)))
    total = F.aggregate("postings", F.lit(0).cast("decimal(28,2)"),
                        lambda total, posting: (total + F.coalesce(posting["amount"], F.lit(0))).cast("decimal(28,2)"))
    counted = rows.select(
        "*", F.size(F.filter("postings", lambda posting: posting["elided"])).alias("n_elided"),
        F.size(F.filter("postings", lambda posting: posting["amount"].isNull() & ~posting["elided"])).alias("n_unreadable"),
        total.alias("total"))
    paths = ledger_docs.select("doc_id", "path").join(latest_uploads(ledger_docs), "doc_id", "left_semi")
    return counted.join(paths, "doc_id")
