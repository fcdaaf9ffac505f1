"""Conversations as training texts of limited length, and back.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Prefix sums of the turns'
tokens cut a conversation between turns into spans that fit the budget. Every span becomes one window: first the
conversation's opening system turn, then as many of the turns just before the span as the history allows,
then the span. Only the assistant's texts inside the span are targets, so each is learnt once.

Control strings inside texts get a backslash (``<\\|``; one more where there are some already), which reading takes
away again. Everything runs as column expressions. Conversations are dealt out by stretches of turn
numbers, so a very long one is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048  # tokens of a window
HISTORY = 512  # of them, for repeated turns
MAX_SYSTEM = 512  # a longer system turn is not repeated
STRETCH_BITS = 10  # a stretch has 1024 turn numbers
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings; unescape gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def count_tokens(text: Column) -> Column:
    """Words, numbers and single signs: a measure of length that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]"))


def _written(turns: DataFrame, measure) -> DataFrame:
    """Every turn as it is written, with its stretch, length in tokens and the place of its text."""
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    text = escape(F.col("text"))
    rows = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.select(
        "conv_id", F.shiftright("turn", STRETCH_BITS).alias("stretch"), "turn", "role",
        F.concat(head, text, F.lit(END)).alias("written"), F.length(head).alias("head"), F.length(text).alias("length"),
    ).withColumn("tokens", measure(F.col("written")).cast("bigint"))


def _opening_system_turns(rows: DataFrame) -> DataFrame:
    """The opening system turn of conversations of several stretches, once for each later stretch."""
    spread = (rows.groupBy("conv_id").agg(F.min("turn").alias("turn"), F.min("stretch").alias("first"), F.collect_set("stretch").alias("stretches"))
              .where(F.size("stretches") > 1))
    opening = (rows.where("role = 'system'").join(spread, ["conv_id", "turn"])
               .groupBy("conv_id").agg(F.min(F.struct("written", "turn", "role", "head", "length", "tokens", "first", "stretches")).alias("system")))
    return (opening.select("conv_id", "system.*").withColumn("stretch", F.explode("stretches")).where("stretch > first")
            .select(*rows.columns, F.lit(True).alias("carried")))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, measure=count_tokens) -> DataFrame:
    """Training windows of all conversations, from rows of (conv_id, turn, role, text).

    Returns conv_id, stretch and window (which order a conversation's windows), text, n_repeated (turns at the
    start that earlier windows have too), targets (start from 0 and length of each text to learn), and n_tokens.

    Turns follow each other by number; without one they come first, and turns that share a number go by role and text.
    Null roles and texts are empty. Repeated rows are turns of their own. A turn above the budget has a window to itself,
    whatever its length. The first window of a later stretch repeats the system turn but no history. `measure` makes a
    text's number of tokens from its column.
    """
    rows = _written(turns, measure)
    rows = rows.withColumn("carried", F.lit(False)).unionByName(_opening_system_turns(rows))
    group = Window.partitionBy("conv_id", "stretch")
    so_far = group.orderBy(F.desc("carried"), "turn", "role", "written").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "conv_id", "stretch", F.struct(
            F.count("*").over(so_far).alias("place"), F.sum("tokens").over(so_far).alias("end"),
            F.sum(F.length("written").cast("bigint")).over(so_far).alias("chars_end"), "written", "role", "head", "length", "tokens", "carried").alias("turn"))
    stretches = placed.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("turn")).alias("all"))

    first = F.col("all")[0]
    repeated = F.when((first["role"] == "system") & (first["tokens"] <= min(MAX_SYSTEM, budget // 4)), F.slice("all", 1, 1))
    stretches = stretches.select(
        "conv_id", "stretch", "all", F.coalesce(repeated, F.slice("all", 1, 0)).alias("system"), first["carried"].cast("int").alias("skipped"))
    reserve = F.coalesce(F.get("system", F.lit(0))["tokens"], F.lit(0)) + history

    def cut(spans: Column, turn: Column) -> Column:
        """Start a new span where the turn no longer fits beside what its window repeats."""
        last = F.element_at(spans, -1)
        room = F.lit(budget) - F.when(last["place"] > F.col("skipped") + 1, reserve).otherwise(F.when(F.col("skipped") == 1, reserve - history).otherwise(0))
        full = (turn["end"] - last["before"] > room) & (turn["place"] > last["place"])
        return F.when(full, F.concat(spans, F.array(F.struct(turn["place"].alias("place"), (turn["end"] - turn["tokens"]).alias("before"))))).otherwise(spans)

    own = F.filter("all", lambda turn: ~turn["carried"])
    start = F.get(own, F.lit(0))
    spans = F.aggregate(own, F.array(F.struct(start["place"].alias("place"), (start["end"] - start["tokens"]).alias("before"))), cut)
    windows = stretches.withColumn("spans", spans).select(
        "conv_id", "stretch", "all", "system", "skipped", "spans", F.posexplode("spans").alias("window", "span"))

    place, before = F.col("span.place"), F.col("span.before")
    after = F.coalesce(F.get("spans", F.col("window") + 1)["place"], F.size("all") + 1)
    recent = F.filter(F.slice("all", F.lit(1), (place - 1).cast("int")), lambda turn: ~turn["carried"]
                      & (before - turn["end"] + turn["tokens"] <= history) & ((F.size("system") == 0) | (turn["place"] > 1)))
    system = F.when(place > 1, F.col("system")).otherwise(F.slice("system", 1, 0))
    parts = windows.select(
        "conv_id", "stretch", "window", F.concat(system, recent).alias("repeated"),
        F.slice("all", place.cast("int"), (after - place).cast("int")).alias("new"))

    def joined(turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda turn: turn["written"]), "")

    def tokens(turns: Column) -> Column:
        return F.aggregate(turns, F.lit(0).cast("bigint"), lambda total, turn: total + turn["tokens"])

    whole = parts.withColumn("again", joined(F.col("repeated")))
    new, opening = F.col("new"), F.col("new")[0]
    skipped = opening["chars_end"] - F.length(opening["written"]) - F.length("again")
    targets = F.transform(F.filter(new, lambda turn: turn["role"] == TARGET_ROLE), lambda turn: F.struct(
        (turn["chars_end"] - F.length(turn["written"]) - skipped + turn["head"]).cast("int").alias("start"), turn["length"].alias("length")))
    return whole.select(
        "conv_id", "stretch", "window", F.concat("again", joined(new)).alias("text"), F.size("repeated").alias("n_repeated"),
        targets.alias("targets"), (tokens(F.col("repeated")) + tokens(new)).alias("n_tokens"))


def read_turns(text: Column, n_repeated: Column) -> Column:
    """The turns that a window adds, as an array of (role, text), from its text."""
    written = F.split(text, r"<\|im_end\|>\n", -1)
    added = F.slice(written, n_repeated + 1, F.size(written) - n_repeated - 1)

    def turn(piece: Column) -> Column:
        line_end = F.locate("\n", piece)
        role = F.substring(piece, F.lit(len(START) + 1), line_end - len(START) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring(piece, line_end + 1, F.length(piece))).alias("text"))

    return F.transform(added, turn)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under a window's loss mask."""
    return F.transform(targets, lambda target: unescape(F.substring(text, target["start"] + 1, target["length"])))
