"""Quiz topics: seeded per-owner picks with optional overrides."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.text import WS, strip

MIN_SIMILARITY = 0.6


def pick_topic(topics: DataFrame, seed: int = 0, overrides: DataFrame | None = None) -> DataFrame:
    """One topic per owner: the override if given, else a uniformly random topic row.

    Each row gets a pseudo-random key from (seed, doc_id, line_no); the row
    with the smallest key wins. Every row, repeats included, is equally
    likely, the same seed gives the same picks, and owners are independent.
    The pick is an aggregation (min_by), so no owner's topics are gathered
    in one place.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("line_no"))
    picks = topics.groupBy("owner_id").agg(F.min_by("topic", F.struct(key, "doc_id", "line_no")).alias("topic"))
    if overrides is None:
        return picks
    o = overrides.select("owner_id", F.col("topic").alias("override"))
    return picks.join(o, "owner_id", "left").select("owner_id", F.coalesce("override", "topic").alias("topic"))


def draw_quiz(topics: DataFrame, questions: int = 5, seed: int = 0) -> DataFrame:
    """(owner_id, question, topic): up to `questions` different topics of each owner, drawn by their weight.

    topics has owner_id, topic and weight; a topic that occurs several times has its greatest weight, and one without a
    weight above 0 is never drawn. Each topic waits for a random time, shorter the more it weighs, and the first ones are asked: this
    equals drawing one after the other without putting back. The same seed gives the same quiz, and owners are independent.
    """
    weighed = topics.groupBy("owner_id", "topic").agg(F.max("weight").alias("weight")).where("weight > 0")
    chance = (F.xxhash64(F.lit(seed), "owner_id", "topic") / 2.0**64 + 0.5) * (1 - 2.0**-50) + 2.0**-52
    asked = F.row_number().over(Window.partitionBy("owner_id").orderBy("wait", "topic"))
    return (weighed.withColumn("wait", -F.log(chance) / F.col("weight")).withColumn("question", asked)
            .where(F.col("question") <= questions).select("owner_id", "question", "topic"))


def common_form(topic: Column) -> Column:
    """Lower case, composed letters, and single spaces."""
    @F.pandas_udf("string")
    def composed(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if value is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).lower()))

    return F.regexp_replace(strip(composed(topic)), f"{WS}+", " ")


def similar_topics(topics: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of an owner's different topics (in their common form) that share most of their words.

    similarity is the number of words in both topics by that in either, each word counted once. Words are runs of letters, marks and
    digits; topics without any are in no pair. Two topics can only be that similar if their rarest words have one in common, so
    pairs are looked up by those words instead of comparing all topics.
    """
    words = F.array_distinct(F.regexp_extract_all("topic", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    each = topics.select("owner_id", common_form(F.col("topic")).alias("topic")).distinct().select("owner_id", "topic", F.explode(words).alias("word"))
    uses = each.groupBy("owner_id", "word").agg(F.count("*").alias("uses"))
    ranked = each.join(uses, ["owner_id", "word"]).groupBy("owner_id", "topic").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    size = F.size("words")
    rare = F.slice("words", 1, (size - F.ceil(size * min_similarity - 1e-9) + 1).cast("int"))
    index = ranked.select("owner_id", "topic", F.col("ranked.word").alias("words")).select("*", F.explode(rare).alias("word"))
    a, b = index.alias("a"), index.alias("b")
    shared = F.array_intersect("a.words", "b.words")
    close = F.least(F.size("a.words"), F.size("b.words")) >= F.greatest(F.size("a.words"), F.size("b.words")) * min_similarity - 1e-9
    # Both lists have the same order, so a pair is taken up at its first shared word only.
    pairs = a.join(b, (F.col("a.owner_id") == F.col("b.owner_id")) & (F.col("a.word") == F.col("b.word")) & (F.col("a.topic") < F.col("b.topic"))
                   & close & (F.get(shared, F.lit(0)) == F.col("a.word")))
    similarity = F.size(shared) / (F.size("a.words") + F.size("b.words") - F.size(shared))
    return pairs.select(F.col("a.owner_id").alias("owner_id"), F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b"),
                        similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def repeated_topics(topics: DataFrame, notes: DataFrame) -> DataFrame:
    """Topics that occur in two or more of an owner's notes, told apart by path."""
    paths = notes.select("doc_id", "path")
    return (topics.join(paths, "doc_id").groupBy("owner_id", "topic", "path").agg(F.count("*").alias("n"))
            .withColumn("topic", common_form(F.col("topic")))
            .groupBy("owner_id", "topic").agg(F.array_sort(F.collect_set("path")).alias("notes"), F.sum("n").alias("occurrences"))
            .where(F.size("notes") >= 2))
