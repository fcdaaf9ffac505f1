"""Exercise-name matching: a similarity score and canonical names from a vocabulary.

norm(s): lower-case, runs of characters that are not letters or digits
become one space, trimmed. For two normalised names a and b with L the
longer length:

- sim = 100 * (L - edit distance) div L (0 when L is 0);
- tsim = sim of both with their words sorted;
- score = max(sim, 95 * tsim div 100, 90 if one non-empty name contains the other).

Scale: scoring runs once per distinct raw name, never per set row; the
vocabulary (a dimension table of fixed size) is compiled into a
literal array, so matching is a projection with no join or shuffle. The
result is joined back to sets by name (broadcast when small, else a
sort-merge join that adaptive execution splits on skewed names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import normalize_name


def sorted_words(n: Column) -> Column:
    return F.array_join(F.array_sort(F.split(n, " ")), " ")


def _ratio(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0)).otherwise(
        F.floor(F.lit(100) * (longest - F.levenshtein(a, b)) / longest)
    ).cast("int")


def score(a: Column, sa: Column, b: Column, sb: Column) -> Column:
    """Similarity of normalised names a and b (sa, sb: the same with words sorted)."""
    contained = (F.length(a) > 0) & (F.length(b) > 0) & (F.contains(a, b) | F.contains(b, a))
    return F.greatest(
        _ratio(a, b),
        F.floor(F.lit(95) * _ratio(sa, sb) / 100).cast("int"),
        F.when(contained, F.lit(90)).otherwise(F.lit(0)),
    )


def load_vocabulary(vocab: DataFrame):
    """(ordinal, name, norm, sorted norm) of every standard name."""
    n = normalize_name(F.col("name"))
    rows = (
        vocab.select("ordinal", "name", n.alias("n"))
        .select("ordinal", "name", "n", sorted_words(F.col("n")).alias("s"))
        .collect()
    )
    return sorted((int(r.ordinal), r.name, r.n, r.s) for r in rows)


def canonical_names(names: DataFrame, vocabulary, column: str = "exercise_name", uses: str = "uses") -> DataFrame:
    """For each row of `names`, the best vocabulary name (ties: lowest ordinal) and its score.

    `names` holds one row per distinct name with its count in `uses`. The
    vocabulary column is tied to that aggregate, so a later filter on the
    score cannot be pushed below the aggregation and rerun the scoring for
    every raw row.
    """
    entries = F.array(*[
        F.struct(F.lit(o).alias("ordinal"), F.lit(name).alias("name"), F.lit(n).alias("n"), F.lit(s).alias("s"))
        for o, name, n, s in vocabulary
    ])
    a = normalize_name(F.col(column))
    scored = F.transform(
        F.col("vocab"),
        lambda v: F.struct(
            score(F.col("a"), F.col("sa"), v["n"], v["s"]).alias("score"),
            (-v["ordinal"]).alias("neg_ordinal"),
            v["name"].alias("name"),
        ),
    )
    best = F.array_max(scored)
    return (
        names.select(column, uses, a.alias("a"))
        .select(column, uses, "a", sorted_words(F.col("a")).alias("sa"),
                F.when(F.col(uses) > 0, entries).alias("vocab"))
        .select(column, uses, best.alias("best"))
        .select(column, F.col("best.name").alias("canonical"), F.col("best.score").alias("score"), uses)
    )


def canonicalize(sets: DataFrame, vocabulary) -> DataFrame:
    """One row per distinct exercise_name of `sets`: canonical name, score and number of rows (uses)."""
    return canonical_names(sets.groupBy("exercise_name").agg(F.count("*").alias("uses")), vocabulary)
