"""Clusters of near-identical exercise names, without a vocabulary.

Nodes are distinct normalised names; two nodes are linked when their
score (see ``daybook.operators.names``) is at least 90; clusters are the
connected components.

No step compares all pairs of names. Candidate links come from three
exact filters, each a join on a derived key, and every candidate is then
scored:

- containment (score 90): a name is compared only with names that hold
  its rarest run of four characters;
- edit similarity (sim >= 90 needs edit distance <= L // 10): the longer
  name is cut into d + 1 segments; by the pigeonhole principle at least
  one segment survives the edits unchanged and sits within d positions of
  its place in the shorter name, so joining segments with the shorter
  name's substrings at those positions finds every such pair (the
  partition-based similarity join of Li, Deng and Feng, PVLDB 2011);
- the same on names with their words sorted (95 * tsim // 100 >= 90), and
  names whose sorted words are identical are linked to one representative
  of their group (a star, not all pairs).

Clusters are the components of the link table, see ``daybook.operators.components``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import normalize_name
from daybook.operators.components import connected_components
from daybook.operators.names import score, sorted_words

LINK_SCORE = 90
RUN = 4  # characters by which contained names are looked up


def _segments(length: Column):
    """Number of segments, base length and count of short segments for a string of `length`."""
    k = F.floor(length / 10).cast("int")
    parts = k + 1
    base = F.floor(length / parts).cast("int")
    longer = F.pmod(length, parts)
    return k, parts, base, parts - longer


def _seg_len(i: Column, base: Column, short: Column) -> Column:
    return base + F.when(i >= short, 1).otherwise(0)


def _seg_start(i: Column, base: Column, short: Column) -> Column:
    return i * base + F.greatest(i - short, F.lit(0))


def _long_side(nodes: DataFrame, col: str) -> DataFrame:
    """(length, segment index, segment text) of every node of length >= 10."""
    length = F.length(F.col(col))
    k, parts, base, short = _segments(length)
    return (
        nodes.where(length >= 10)
        .select("node", col, length.alias("L"), base.alias("base"), short.alias("short"),
                F.explode(F.sequence(F.lit(0), k)).alias("i"))
        .select(F.col("node").alias("long_node"), "L", "i",
                F.substring(F.col(col), _seg_start(F.col("i"), F.col("base"), F.col("short")) + 1,
                            _seg_len(F.col("i"), F.col("base"), F.col("short"))).alias("seg"))
    )


def _short_side(nodes: DataFrame, col: str) -> DataFrame:
    """Substrings of each node placed where a segment of a possible longer partner could land."""
    m = F.length(F.col(col))
    with_l = nodes.where(m >= 9).select(
        "node", col, m.alias("m"),
        F.explode(F.sequence(F.greatest(m, F.lit(10)), F.floor(m * 10 / 9).cast("int"))).alias("L"))
    k, parts, base, short = _segments(F.col("L"))
    with_i = with_l.select("node", col, "m", "L", k.alias("k"), base.alias("base"), short.alias("short"),
                           F.explode(F.sequence(F.lit(0), k)).alias("i"))
    seg_len = _seg_len(F.col("i"), F.col("base"), F.col("short"))
    start = _seg_start(F.col("i"), F.col("base"), F.col("short"))
    lo = F.greatest(start - F.col("k"), F.lit(0))
    hi = F.least(start + F.col("k"), F.col("m") - seg_len)
    return (
        with_i.where(hi >= lo)
        .select("node", col, "L", "i", seg_len.alias("len"), F.explode(F.sequence(lo, hi)).alias("q"))
        .select(F.col("node").alias("short_node"), "L", "i",
                F.substring(F.col(col), F.col("q") + 1, F.col("len")).alias("seg"))
    )


def _segment_pairs(nodes: DataFrame, col: str) -> DataFrame:
    return (
        _long_side(nodes, col).join(_short_side(nodes, col), ["L", "i", "seg"])
        .where(F.col("long_node") != F.col("short_node"))
        .select(F.col("long_node").alias("a"), F.col("short_node").alias("b"))
    )


def _runs(name: Column) -> Column:
    """All runs of one to RUN characters of a name."""
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(RUN), F.length(name) - i + 1)), lambda n: F.substring(name, i, n)))))


def _containment_pairs(nodes: DataFrame) -> DataFrame:
    """Names that contain another: each name is looked for only where its rarest run of characters occurs."""
    runs = nodes.where(F.length("n") > 0).select("node", "n", F.explode(_runs(F.col("n"))).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("uses"))
    longest = F.length("run") == F.least(F.lit(RUN), F.length("n"))
    rarest = (runs.where(longest).join(counts, "run").groupBy("node", "n").agg(F.min(F.struct("uses", "run")).alias("key"))
              .select(F.col("node").alias("b"), F.col("n").alias("inner"), F.col("key.run").alias("run")))
    return runs.join(rarest, "run").where((F.col("node") != F.col("b")) & F.contains("n", "inner")).select(F.col("node").alias("a"), "b")


def _same_words_pairs(nodes: DataFrame) -> DataFrame:
    rep = nodes.groupBy("s").agg(F.min("node").alias("rep"))
    return nodes.join(rep, "s").where(F.col("node") != F.col("rep")).select(
        F.col("node").alias("a"), F.col("rep").alias("b"))


def name_links(nodes: DataFrame, threshold: int = LINK_SCORE) -> DataFrame:
    """Undirected links (both directions) between nodes (node, n, s) scoring at least `threshold`."""
    cands = (
        _containment_pairs(nodes)
        .unionByName(_segment_pairs(nodes, "n"))
        .unionByName(_segment_pairs(nodes.withColumn("n", F.col("s")), "n"))
        .unionByName(_same_words_pairs(nodes))
    )
    pairs = cands.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = nodes.select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("s").alias("sa"))
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("nb"), F.col("s").alias("sb"))
    scored = pairs.join(left, "a").join(right, "b").where(
        score(F.col("na"), F.col("sa"), F.col("nb"), F.col("sb")) >= threshold)
    one = scored.select("a", "b")
    return one.unionByName(one.select(F.col("b").alias("a"), F.col("a").alias("b")))


def name_clusters(sets: DataFrame) -> DataFrame:
    """One row per distinct raw exercise_name: its cluster (smallest normalised name) and cluster size."""
    raw = sets.select("exercise_name").distinct().withColumn("node", normalize_name(F.col("exercise_name")))
    nodes = raw.select("node").distinct().select("node", F.col("node").alias("n"), sorted_words(F.col("node")).alias("s"))
    found = connected_components(name_links(nodes))
    labels = nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return raw.join(labels, "node").join(sizes, "label").select(
        "exercise_name", F.col("label").alias("cluster"), "cluster_size")
