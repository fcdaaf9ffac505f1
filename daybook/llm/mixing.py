"""Drawing documents so that sources reach target weights.

Sources form a tree (by default domain, language, source). A token budget goes down the tree: every
node's budget is split among its children by weight, but none gets more than its documents can
give within the allowed epochs. What a child cannot use goes to its siblings; only what the whole
family cannot use is left to the family's own siblings. Each leaf then takes whole epochs, and of one
more epoch the first documents, in that epoch's seeded order, that fit the rest of its budget.

Where an epoch stops is found from token sums of hash ranges, and only the range in which
it stops is sorted. So a leaf with a third of all documents is never sorted in one task. The
choice is a predicate on each document, so texts are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("domain", "lang", "source")
RANGE_DOCUMENTS = 500  # per hash range, on average

Weights = dict[tuple[str, ...], float]


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _weight(weights: Weights, levels: list[str]) -> Column:
    """The weight of a node among its siblings: 1 unless given by its path."""
    def is_path(path: tuple[str, ...]) -> Column:
        return reduce(lambda a, b: a & b, (F.col(level) == value for level, value in zip(levels, path, strict=True)))

    given = [(path, weight) for path, weight in weights.items() if len(path) == len(levels)]
    return reduce(lambda rest, item: F.when(is_path(item[0]), float(item[1])).otherwise(rest), given, F.lit(1.0))


def split_budget(leaves: DataFrame, weights: Weights, levels: tuple[str, ...], tokens: float, epochs: int) -> DataFrame:
    """leaves (levels, tokens) with the budget of each.

    Siblings are ordered by capacity per weight: those below the common level are filled, the others share the rest by weight.
    What lies below a node of weight 0 is no capacity of its ancestors.
    """
    taking = reduce(lambda a, b: a & b, (_weight(weights, list(levels[:k])) > 0 for k in range(1, len(levels) + 1)))
    nodes = leaves.select(*levels, "tokens", F.when(taking, F.col("tokens")).otherwise(0).alias("usable"), F.lit(float(tokens)).alias("budget"))
    for k in range(1, len(levels) + 1):
        path, parent = list(levels[:k]), list(levels[: k - 1])
        family = nodes.groupBy(*path).agg((F.sum("usable") * epochs).cast("double").alias("capacity"), F.first("budget").alias("parent_budget"))
        family = family.withColumn("weight", _weight(weights, path)).withColumn("fill", F.try_divide("capacity", "weight"))
        everyone = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        ordered = everyone.orderBy(F.col("fill").asc_nulls_last(), *path)
        before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        family = family.withColumn("level", F.try_divide(F.col("parent_budget") - before, still))
        full = F.col("fill") <= F.col("level")
        common = F.max(F.when(~full, F.col("level"))).over(everyone)
        shares = family.select(*path, F.when(full, F.col("capacity")).otherwise(F.coalesce(F.col("weight") * common, F.lit(0.0))).alias("budget"))
        nodes = nodes.drop("budget").join(shares, path)
    return nodes.drop("usable")


def _order(id_column: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(id_column, epoch, F.lit(seed))


def _range(order: Column, ranges: Column) -> Column:
    """Which of equal hash ranges a position falls in."""
    return F.floor((order / 2.0**64 + 0.5) * ranges)


def mix(docs: DataFrame, work_dir: str, weights: Weights, share: float = 1.0, epochs: int = 1, seed: int = 0,
        levels: tuple[str, ...] = LEVELS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The drawn rows of docs, once for each epoch that takes them, with their `epoch` (from 1).

    weights gives a node's weight among its siblings by its path; others weigh 1, and 0 leaves a node out. The
    budget is `share` of all words. Null levels count as the empty name. Texts without words are never drawn. Rows
    that repeat an id are drawn together. docs must hold the levels as columns; an `epoch` column is replaced.
    """
    spark = docs.sparkSession
    named = {f"_{level}": F.coalesce(F.col(level).cast("string"), F.lit("")) for level in levels}
    docs = docs.drop("epoch").withColumns(named)
    (docs.select(*(F.col(f"_{level}").alias(level) for level in levels), F.col(id_column).alias("id"), count_words(F.col(text_column)).alias("tokens"))
     .where("tokens > 0").write.parquet(f"{work_dir}/measured"))
    measured = spark.read.parquet(f"{work_dir}/measured")
    leaves = measured.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    whole = F.floor((F.col("budget") + 0.001) / F.col("tokens"))
    budgets = split_budget(leaves, weights, levels, share * total, epochs).join(leaves.drop("tokens"), list(levels)).select(
        *levels, whole.alias("whole_epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest"),
        F.ceil(F.col("documents") / RANGE_DOCUMENTS).alias("ranges"))
    budgets.write.parquet(f"{work_dir}/budgets")
    budgets = spark.read.parquet(f"{work_dir}/budgets")

    order = _order(F.col("id"), F.col("whole_epochs") + 1, seed)
    placed = (measured.join(budgets, list(levels)).withColumn("order", order)
              .withColumn("range", _range(F.col("order"), F.col("ranges"))))
    sums = placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("range_tokens"), F.first("rest").alias("rest"))
    through = F.sum("range_tokens").over(Window.partitionBy(*levels).orderBy("range"))
    stops = (sums.withColumn("before", through - F.col("range_tokens")).where("before <= rest AND before + range_tokens > rest")
             .select(*levels, "range", "before"))
    within = Window.partitionBy(*levels).orderBy("order", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(stops, [*levels, "range"]).withColumn("through", F.col("before") + F.sum("tokens").over(within))
            .where("through <= rest").groupBy(*levels).agg(F.max(F.struct("order", "id")).alias("last")))
    (budgets.join(stops.withColumnRenamed("range", "stop_range").drop("before"), list(levels), "left").join(last, list(levels), "left")
     .write.parquet(f"{work_dir}/draws"))

    draws = spark.read.parquet(f"{work_dir}/draws").select(
        *(F.col(level).alias(f"_{level}") for level in levels), *(F.col(name).alias(f"_{name}") for name in ("whole_epochs", "ranges", "stop_range", "last")))
    order = _order(F.col(id_column), F.col("_whole_epochs") + 1, seed)
    position = _range(order, F.col("_ranges"))
    also = F.coalesce((position < F.col("_stop_range")) | ((position == F.col("_stop_range")) & (
        F.struct(order.alias("order"), F.col(id_column).alias("id")) <= F.col("_last"))), F.lit(False))
    taken = F.col("_whole_epochs") + also.cast("bigint")
    has_words = F.col(text_column).rlike(r"[^\x20\x09-\x0D]")
    drawn = docs.where(has_words).join(draws, list(named)).withColumn("_taken", taken).where("_taken > 0")
    return drawn.select(*(name for name in docs.columns if name not in named), F.explode(F.sequence(F.lit(1), F.col("_taken").cast("int"))).alias("epoch"))
