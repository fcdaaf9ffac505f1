"""Near-duplicate documents by MinHash, one permutation, and stars of candidates.

A document's set holds the hashes of its five-word shingles. One pass sorts them into bins
and keeps the smallest of each; an empty bin copies the first filled one in a random order
of its own (optimal densification), so short texts get full signatures too. Bins are read in
bands, and documents that agree in a band share a bucket.

Documents with equal sets are one class, and classes take part once. In each bucket
only a star is checked: the member that meets most others, against the rest. Classes joined
by then need no more checks, so later rounds check stars around other members only between
components. The last round checks all that is left between components of a bucket and may be
similar by an estimate from a thousand bins.
Every link is confirmed on full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.workers import in_pieces
from daybook.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_BINS = 32, 5
STAR_ROUNDS = 2
TAG_BINS = 1024  # of four bits each, for estimates
GLANCE = 12  # numbers of a first look, with sixteen bins each
DEVIATIONS = 5  # Pairs are not similar when their differing bins exceed the expected number by so many standard deviations.
_BINS = BANDS * BAND_BINS
_numbers = np.random.default_rng(5)
# For each bin, the place of every bin in the order in which it looks for a filled one.
_PLACES = np.argsort(np.argsort(_numbers.random((_BINS, _BINS)), axis=1), axis=1).astype(np.int16)
_FACTORS = _numbers.integers(1, 1 << 63, SHINGLE_WORDS + BAND_BINS, dtype=np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _FACTORS[k]
    return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature of a set that is not empty."""
    bins = ((shingles >> np.uint64(20)) % np.uint64(_BINS)).astype(np.int64)
    signature = np.zeros(_BINS, np.uint64)
    signature[bins[::-1]] = shingles[::-1]  # ascending hashes, so the smallest is written last
    filled = np.zeros(_BINS, bool)
    filled[bins] = True
    if not filled.all():
        empty, sources = np.flatnonzero(~filled), np.flatnonzero(filled)
        signature[empty] = signature[sources[_PLACES[np.ix_(empty, sources)].argmin(1)]]
    rows = _mixed(signature).reshape(BANDS, BAND_BINS) * _FACTORS[SHINGLE_WORDS:]
    return _mixed(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def tags(shingles: np.ndarray) -> np.ndarray:
    """Four bits of the smallest hash in each of many bins, 0 for an empty bin, packed in 64 numbers."""
    found = np.zeros(TAG_BINS, np.uint64)
    found[((shingles >> np.uint64(8)) % np.uint64(TAG_BINS)).astype(np.int64)[::-1]] = (np.uint64(1) + (shingles >> np.uint64(24)) % np.uint64(15))[::-1]
    return (found.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(1, dtype=np.uint64).view(np.int64)


def _filled(tag: Column) -> Column:
    """How many of a number's sixteen groups of four bits are not 0."""
    tag = tag.bitwiseOR(F.shiftrightunsigned(tag, 1))
    return F.bit_count(tag.bitwiseOR(F.shiftrightunsigned(tag, 2)).bitwiseAND(F.lit(0x1111111111111111)))


def _may_be_similar(one: str, other: str, shingles: Column) -> Column:
    """Whether two sets with so many shingles together may be similar, by their tags.

    A differing bin holds a shingle that only one set has, and similar sets have few of those for their sizes; over all
    bins this bound is exact, and it is sharp for short texts. In long texts many shingles share a bin, so there the share
    of differing bins, among those that either set fills, is compared with the limit. A look at the first few numbers
    settles most pairs.
    """
    share = 1 - MIN_PERCENT / 100
    single = share / (2 - share) * shingles  # the most shingles that only one of two similar sets has

    def by_size(part: float) -> Column:
        return part * single + DEVIATIONS * F.sqrt(part * (1 - part) * single) + 1e-6

    def by_share(bins: int) -> tuple[float, float]:
        """Slope and start of a line over the filled bins, never below the deviations that it stands for."""
        deviation = DEVIATIONS * math.sqrt(share * (1 - share) * bins) / 2
        return share + deviation / bins, deviation

    def first(both: Callable[[Column, Column], Column]) -> Column:
        return reduce(add, (_filled(both(F.col(one)[k], F.col(other)[k])) for k in range(GLANCE)))

    def whole(count: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(F.zip_with(one, other, count), F.lit(0.0), lambda total, x: total + x)

    slope, start = by_share(16 * GLANCE)
    glance = first(Column.bitwiseXOR) <= F.least(by_size(16 * GLANCE / TAG_BINS), slope * first(Column.bitwiseOR) + start)
    slope, start = by_share(TAG_BINS)
    return (glance & (whole(lambda a, b: _filled(a.bitwiseXOR(b))) <= by_size(1))
            & (whole(lambda a, b: _filled(a.bitwiseXOR(b)) - slope * _filled(a.bitwiseOR(b))) <= start))


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) of (doc_id, text) rows; set_id and bands are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py() or b"")
                rows.append((len(found), hashlib.blake2b(found, digest_size=16).digest(), band_keys(found))
                            if len(found) else (0, None, None))
            sizes, ids, bands = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def full_sets(docs: DataFrame) -> DataFrame:
    """(node, shingles, tags) of (doc_id, text) rows: packed sorted shingle hashes, and bits for estimates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            found = [shingle_set(text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([shingles.tobytes() for shingles in found], pa.binary()),
                pa.array([tags(shingles) for shingles in found], pa.list_(pa.int64()))], ["node", "shingles", "tags"])

    return docs.mapInArrow(run, "node bigint, shingles binary, tags array<bigint>")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            similar = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = (np.frombuffer(packed.as_buffer(), np.uint64) for packed in (one, other))
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # merges two sorted runs
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    def side(node: str, shingles: str) -> DataFrame:
        return sets.select(F.col("node").alias(node), F.col("shingles").alias(shingles))

    with_sets = pairs.join(side("b", "other"), "b").join(side("a", "one"), "a").select("a", "b", "one", "other")
    return with_sets.mapInArrow(run, "a bigint, b bigint")


def _similar_sizes(one: Column, other: Column) -> Column:
    """Sets of too different sizes cannot be similar."""
    return 100 * F.least(one, other) >= MIN_PERCENT * F.greatest(one, other)


def _star(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each bucket's hub with its members in other components.

    The hub is the member that meets most others at first, and a random one later.
    """
    rank = F.struct(F.col("meets") if turn == 0 else F.xxhash64("node", "bucket", F.lit(turn)), "node", "component", "size")
    hubs = members.groupBy("bucket").agg(F.max(rank).alias("hub"))
    return (members.join(hubs, "bucket")
            .where((F.col("component") != F.col("hub.component")) & _similar_sizes(F.col("size"), F.col("hub.size")))
            .select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())


def _rest(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs between the components of each bucket that may be similar by their tags."""
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = members.join(mixed.select("bucket"), "bucket", "left_semi").join(sets.select("node", "tags"), "node").select(
        "bucket", "node", "component", "size", "tags")
    other = left.select("bucket", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "size", "tags")))
    return (left.join(other, "bucket")
            .where((F.col("component") < F.col("other_component")) & _similar_sizes(F.col("size"), F.col("other_size"))
                   & _may_be_similar("tags", "other_tags", F.col("size") + F.col("other_size")))
            .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, work_dir: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when their sets of five-word shingles (A-Z in lower case) have a similarity of
    0.75 or more; component_id is the smallest doc_id reachable over links, and kept is true for that document.
    Null, empty and blank texts are linked with nothing. Rows that repeat a doc_id share that document's links;
    a row without doc_id has a null component and is kept. Intermediate tables go to work_dir.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr(f"CAST(`{id_column}` AS BIGINT) AS doc_id", f"CAST(`{text_column}` AS BINARY) AS text")
    sketches(texts).write.parquet(f"{work_dir}/sketches")
    sketched = spark.read.parquet(f"{work_dir}/sketches")

    classes = sketched.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    firsts = classes.select("set_id", F.col("node").alias("doc_id"))
    banded = (sketched.join(firsts, ["set_id", "doc_id"], "left_semi")
              .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("others"), F.min("node").alias("low"), F.max("node").alias("high"))
    (banded.join(shared.where("low <> high").select("bucket", "others"), "bucket")
     .write.parquet(f"{work_dir}/members"))
    members = spark.read.parquet(f"{work_dir}/members")
    nodes = members.groupBy("node").agg(F.sum("others").alias("meets"))
    members = members.join(nodes, "node").select("node", "size", "bucket", "meets").distinct()
    full_sets(texts.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")).write.parquet(f"{work_dir}/sets")
    sets = spark.read.parquet(f"{work_dir}/sets")

    links = spark.range(0).selectExpr("id AS a", "id AS b")
    components = links.toDF("node", "component")
    for turn in range(STAR_ROUNDS + 1):
        placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = _star(placed, turn) if turn < STAR_ROUNDS else _rest(placed, sets)
        confirm(pairs, sets).write.parquet(f"{work_dir}/links/turn={turn}")
        links = spark.read.parquet(f"{work_dir}/links/turn={turn}").unionByName(components.toDF("a", "b"))
        components = connected_components(links)

    labels = (classes.join(components, "node", "left").where("copies > 1 OR component IS NOT NULL")
              .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
