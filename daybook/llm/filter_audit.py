"""How text filters interact: what each removes, in every order they could run in.

Every document gets a mask of the filters it fails. Four filters look at one text alone. The fifth
finds exact copies: texts are dealt out by ranges of their beginnings, and each range inserts its
whole texts into a compressed trie whose terminals hold the smallest id. Counts of masks then
answer for all orders at once.

The bounds between ranges adapt to the texts: they are as long as it takes to tell a bounded sample of
beginnings apart, and where many sampled texts begin alike, their range is split further by a
checksum of the whole text. Copies that meet in one Arrow batch are settled there, so a text with very many
copies reaches its range once per batch.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # few words, repeated words, capitals, symbols, copies; bit k of a mask stands for letter k
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

RANGE_BYTES = 32 << 20  # of text in one range
SAMPLED_PER_RANGE = 16
MAX_SAMPLED = 100_000
SAMPLED_CHARS = 256
ROWS_AT_ONCE = 10_000

FAILED = pa.schema({"doc_id": pa.int64(), "source": pa.string(), "failed": pa.int32()})


def failed_alone(text: bytes) -> int:
    """The mask of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITAL_PERCENT * len(text.decode("utf-8", "replace")),
        len(text) > len(text.translate(None, SYMBOLS)),
    )
    return sum(failed << k for k, failed in enumerate(fails))


def _common(a: bytes, b: bytes) -> int:
    """How many bytes a and b have in common from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("below", "smallest")

    def __init__(self) -> None:
        self.below: dict[int, tuple[bytes, _Node]] = {}  # by the first byte of the label
        self.smallest: int | None = None


class TextTrie:
    """A compressed trie of whole texts whose terminals hold the smallest id inserted there."""

    def __init__(self) -> None:
        self._root = _Node()

    def insert(self, text: bytes, number: int) -> _Node:
        node, at = self._root, 0
        while at < len(text):
            if text[at] not in node.below:
                node.below[text[at]] = (text[at:], _Node())
            label, child = node.below[text[at]]
            if not text.startswith(label, at):
                shared = _common(label, text[at : at + len(label)])
                fork = _Node()
                fork.below[label[shared]] = (label[shared:], child)
                node.below[text[at]] = (label[:shared], fork)
                label, child = label[:shared], fork
            node, at = child, at + len(label)
        if node.smallest is None or number < node.smallest:
            node.smallest = number
        return node


class TextRanges:
    """Numbered ranges of texts between adaptive prefixes."""

    def __init__(self, sample: list[bytes], n_ranges: int):
        ordered = sorted(sample)
        self._bounds: list[bytes] = []
        self._first = [0]  # the first number of each range between bounds; a range has several where texts begin alike
        for k in range(1, n_ranges):
            i = k * len(ordered) // n_ranges
            if i and ordered[i] != ordered[i - 1]:
                bound = ordered[i][: _common(ordered[i - 1], ordered[i]) + 1]
                self._bounds.append(bound)
                self._first.append(k)
        self._first.append(n_ranges)

    def number(self, text: bytes) -> int:
        i = bisect_right(self._bounds, text)
        first, after = self._first[i], self._first[i + 1]
        return first if after - first == 1 else first + zlib.crc32(text) % (after - first)


def adaptive_ranges(texts: DataFrame) -> tuple[TextRanges, int]:
    """Ranges for a table of (doc_id, text), about RANGE_BYTES each, and their number.

    The bounds come from about SAMPLED_PER_RANGE beginnings for each range (MAX_SAMPLED at most in all), SAMPLED_CHARS
    characters each; every text falls into some range.
    """
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    n_ranges = max(1, math.ceil(size / RANGE_BYTES))
    sample: list[bytes] = []
    if n_ranges > 1:
        wanted = min(MAX_SAMPLED, SAMPLED_PER_RANGE * n_ranges)
        beginnings = texts.select(F.substring("text", 1, SAMPLED_CHARS).cast("binary")).sample(min(1.0, wanted / rows), seed=0)
        sample = [bytes(row[0]) for row in beginnings.collect()]
    return TextRanges(sample, n_ranges if sample else 1), n_ranges


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, source, failed): for every row of docs the mask of the filters that its whole text fails.

    A null text counts as empty; words are runs of characters other than ASCII white space. E fails if a row with a
    smaller doc_id has the same text. Rows that share both stay alike; a row without doc_id is no copy and makes none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source")
    ranges, n_ranges = adaptive_ranges(texts)

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, whole = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            smallest: dict[bytes, int] = {}
            for number, text in zip(numbers, whole):
                if number is not None and number <= smallest.get(text, number):
                    smallest[text] = number
            failed, kept, place = [], [], []
            for number, text in zip(numbers, whole):
                first = number is not None and smallest[text] == number
                failed.append(failed_alone(text) | (COPY if number is not None and not first else 0))
                kept.append(text if first else None)
                place.append(ranges.number(text) if first else len(place) % n_ranges)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(failed, pa.int32()), pa.array(kept, pa.binary()), pa.array(place, pa.int32())],
                ["doc_id", "source", "failed", "text", "place"])

    def find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = TextTrie(), []
        for batch in batches:
            for number, source, failed, text in zip(*(column.to_pylist() for column in batch.columns[:4])):
                rows.append((number, source, failed, None if text is None else trie.insert(text, number)))
        found = [(number, source, failed | (COPY if terminal and terminal.smallest < number else 0))
                 for number, source, failed, terminal in rows]
        for at in range(0, len(found), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found[at : at + ROWS_AT_ONCE]), FAILED.types)], schema=FAILED)

    examined = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        examine, "doc_id bigint, source string, failed int, text binary, place int")
    return examined.repartitionById(n_ranges, "place").mapInArrow(find_copies, "doc_id bigint, source string, failed int")


def _steps() -> Column:
    """Every step of every order as rows: filter_order, step, the filter's bit, and the mask of the filters before it."""
    steps = [{"filter_order": "".join(order), "step": k + 1, "filter": 1 << FILTERS.index(order[k]),
              "before": sum(1 << FILTERS.index(letter) for letter in order[:k])}
             for order in permutations(FILTERS) for k in range(len(order))]
    return F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, before: int>>"))


def audit_orders(documents: DataFrame) -> DataFrame:
    """What every step of every filter order does to each part of a corpus.

    `documents` has a row per document: part, failed (a mask), good and toxic (0 or 1, null: 0). Returns part,
    filter_order, step, and counts: kept after the step, removed by it, redundant (failing its filter, removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost among the removed, and shapley, the
    filter's removed documents summed over all orders. Steps that remove nothing are listed with zeros.
    """
    masks = (documents.groupBy("part", "failed")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks")))
    mine, before = F.col("filter"), F.col("before")

    def total(where, value=lambda mask: mask["n"]) -> Column:
        return F.aggregate(F.filter("masks", where), F.lit(0).cast("bigint"), lambda so_far, mask: so_far + value(mask).cast("bigint"))

    def fails(mask: Column) -> Column:
        return mask["failed"].bitwiseAND(mine) != 0

    def reached(mask: Column) -> Column:
        return mask["failed"].bitwiseAND(before) == 0

    orders = math.factorial(len(FILTERS))
    return masks.select("part", "masks", _steps()).select(
        "part", "filter_order", "step",
        total(lambda mask: reached(mask) & ~fails(mask)).alias("kept"),
        total(lambda mask: reached(mask) & fails(mask)).alias("removed"),
        total(lambda mask: ~reached(mask) & fails(mask)).alias("redundant"),
        total(lambda mask: mask["failed"] == mine).alias("unique_fails"),
        total(lambda mask: reached(mask) & fails(mask), lambda mask: mask["good"]).alias("good_lost"),
        total(lambda mask: reached(mask) & fails(mask), lambda mask: mask["toxic"]).alias("toxic_lost"),
        # Of all orders, an equal share has each of a document's failed filters first.
        total(fails, lambda mask: mask["n"] * F.lit(orders) / F.bit_count(mask["failed"])).alias("shapley"))
