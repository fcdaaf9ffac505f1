"""Repetition inside documents, from suffix arrays over their words.

Suffixes are sorted by doubling: words first, then pairs, then runs of four, and so on,
each time only among suffixes that are still equal. The classes kept from each
doubling give the longest common prefix of neighbours in the suffix array.
Neighbours with long common prefixes form the intervals of maximal repeated
substrings; the union of their spans is the repeated part of a text. Many short
documents are sorted together, each with words of its own, so that nothing
matches across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from daybook.llm.workers import in_pieces

SYMBOLS = b"#*$%&|<>"
BLANKS = b"\t\n\x0b\x0c\r "
WINDOW = 8  # words of a repeated window
SORTED_TOGETHER = 400_000  # words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LONG_REPEAT = 2 * WINDOW
MAX_LONG_REPEATED_FRACTION = 0.1
MAX_REPEAT = 50

_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _starts(changed: np.ndarray) -> np.ndarray:
    """For each place, the place where its run began; changed marks the first of each run."""
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def suffix_classes(keys: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; in the last array all ranks differ.

    Suffixes with equal prefixes share a rank, which is their first place in the suffix array.
    """
    n = len(keys)
    order = np.argsort(keys)
    ordered = keys[order]
    changed = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(n, np.int64)
    rank[order] = _starts(changed)
    classes, length = [rank.astype(np.int32)], 1
    equal = order[~(changed & np.append(changed[1:], True))]
    while len(equal):
        after = np.where(equal + length < n, rank[np.minimum(equal + length, n - 1)] + 1, 0)
        key = rank[equal] * (n + 1) + after
        order = np.argsort(key)
        equal, key = equal[order], key[order]
        group = key // (n + 1)
        changed = np.append(True, key[1:] != key[:-1])
        rank[equal] = group + _starts(changed) - _starts(np.append(True, group[1:] != group[:-1]))
        classes.append(rank.astype(np.int32))
        equal, length = equal[~(changed & np.append(changed[1:], True))], 2 * length
    return classes


def repeat_lengths(keys: np.ndarray, shortest: int = WINDOW) -> np.ndarray:
    """For each word, how many words from it on occur elsewhere in the same order (0 if fewer than `shortest`)."""
    reach = np.zeros(len(keys), np.int64)
    if len(keys) < 2:
        return reach
    classes = suffix_classes(keys)
    suffixes = np.empty(len(keys), np.int64)
    suffixes[classes[-1]] = np.arange(len(keys))
    a, b = suffixes[:-1], suffixes[1:]
    level = shortest.bit_length() - 1
    if level >= len(classes):
        return reach
    near = classes[level][a] == classes[level][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for level in range(len(classes) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < len(keys)
        same = classes[level][np.where(inside, i, 0)] == classes[level][np.where(inside, j, 0)]
        common += (same & inside) << level
    common[common < shortest] = 0
    np.maximum.at(reach, a, common)
    np.maximum.at(reach, b, common)
    return reach


def _spans(reach: np.ndarray) -> np.ndarray:
    """True for words inside any repeated span."""
    return np.maximum.accumulate(np.arange(len(reach)) + reach) > np.arange(len(reach))


def _repeats(documents: list[list[bytes]]) -> np.ndarray:
    """Words in repeats, words in long repeats, and the longest repeat, with a row for each document."""
    sizes = np.array([len(words) for words in documents])
    number = _Numbers()
    words = np.concatenate([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in documents])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    reach = repeat_lengths((owner << 32) | words)
    longest = np.zeros(len(sizes), np.int64)
    np.maximum.at(longest, owner[reach > 0], reach[reach > 0])
    covered = (np.bincount(owner[_spans(np.where(reach >= shortest, reach, 0))], minlength=len(sizes)) for shortest in (WINDOW, LONG_REPEAT))
    return np.stack([*covered, longest], axis=1)


def _line_copies(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _measure(texts: list[bytes]) -> np.ndarray:
    rows = np.zeros((len(texts), len(_FIELDS)), np.int64)
    held: list[list[bytes]] = []
    first = size = 0
    for i, text in enumerate(texts):
        words = text.split()
        joined = text.translate(None, BLANKS)
        rows[i, :4] = (len(words), len(joined.decode("utf-8", "replace")),
                       len(joined) - len(joined.translate(None, SYMBOLS)), _line_copies(text))
        held.append(words)
        size += len(words)
        if size >= SORTED_TOGETHER or i == len(texts) - 1:
            rows[first : i + 1, 4:] = _repeats(held)
            held, first, size = [], i + 1, 0
    return rows


def repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: bool = False) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_long_repeat_words, longest_repeat) of every whole text.

    Words are runs of characters other than ASCII white space. word_chars counts their characters,
    n_symbols those of ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line,
    n_repeat_words the words inside any run of 8 words or more that occurs twice (overlaps count),
    n_long_repeat_words those inside such a run of 16 words or more, longest_repeat the words of the longest such run. A null or empty text has 0 everywhere.
    Rows are taken one by one, so repeated rows and null ids stay. With `carry`, the whole input row is
    added as a struct named document, which saves a join where rows are filtered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            ids, texts = batch.columns[:2] if not carry else map(batch.column(0).field, (id_column, text_column))
            rows = _measure([text or b"" for text in texts.cast(pa.binary()).to_pylist()])
            carried = [batch.column(0)] if carry else []
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rows.T), *carried], schema.names)

    # With the whole row carried along, its text is taken from there instead of being sent twice.
    sent = docs.select(F.struct(*docs.columns).alias("document") if carry else F.col(id_column), *([] if carry else [F.col(text_column)]))
    schema = StructType([StructField("doc_id", docs.schema[id_column].dataType), *(StructField(name, LongType()) for name in _FIELDS),
                         *(sent.schema.fields if carry else [])])
    return sent.mapInArrow(run, schema)


def fails_base_rules() -> Column:
    """True for texts that are too short or repeat more than 30 % of their words in windows of 8."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def repeats_little() -> Column:
    """True where long repeats cover a limited part of the words and none of them is very long.

    Short repeats are left to the base rules: phrases and a headline return in many good texts, longer passages seldom do.
    """
    return ((F.col("n_long_repeat_words") <= MAX_LONG_REPEATED_FRACTION * F.col("n_words"))
            & (F.col("longest_repeat") <= MAX_REPEAT))
