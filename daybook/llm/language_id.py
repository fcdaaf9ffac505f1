"""Language identification by partial matching: one byte context tree per language.

A tree holds how often each byte followed each context of up to three bytes. A
byte's probability comes from the longest context seen before: its share there,
or else the context's escape probability times the probability under the context
that is one byte shorter. Training ends before any text is scored, so the code
length of a byte depends on four bytes only; the trees are laid out as one table
of code lengths, and a text's code length in every language is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.workers import once_per_worker

TRAINING_DOCUMENTS = 1000  # at most, per language; up to this number Spark ranks within tasks before it shuffles
SLICES = 64  # of each language, when training documents are chosen
BLOCK = 1 << 20
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_START = b"   "


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, each after three blanks, and where each text's blanks begin."""
    parts = [_START + text.lower().encode("utf-8", "replace") for text in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])[:-1]


def _inside(first: np.ndarray, n: int) -> np.ndarray:
    """Places of bytes to score: all but each text's leading blanks."""
    keep = np.ones(n, bool)
    for k in range(len(_START)):
        keep[first + k] = False
    return np.flatnonzero(keep)


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four bytes, packed in a long, occurs in (lang, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array([text or "" for text in batch.column(1).to_pylist()], object)
            for lang in set(langs):
                data, first = _symbols(list(texts[langs == lang]))
                at = _inside(first, len(data))
                wide = data.astype(np.int64)
                gram, n = np.unique(wide[at - 3] << 24 | wide[at - 2] << 16 | wide[at - 1] << 8 | wide[at],
                                    return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 ["lang", "gram", "n"])

    return (labelled.select("lang", "text").mapInArrow(run, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


@dataclass
class ByteTrees:
    """Frozen context trees of all languages, as one table of code lengths in bits."""

    langs: list[str]
    symbol: np.ndarray  # of each byte
    context: np.ndarray  # row of the longest known context, by the symbols of three bytes
    bits: np.ndarray  # by row and symbol: a code length per language

    @staticmethod
    def grow(langs: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray) -> ByteTrees:
        """Build the table from counts of four-byte runs; lang holds indices into langs."""
        known = np.unique(gram & 255)
        symbol = np.full(256, len(known))
        symbol[known] = np.arange(len(known))
        size = len(known) + 1  # the last one stands for bytes never seen
        runs = [symbol[gram >> shift & 255] for shift in (24, 16, 8, 0)]
        bits = np.full((1, size, len(langs)), np.log2(size), np.float32)
        context = np.zeros(1, np.int32)
        for order in range(4):
            key = np.zeros(len(gram), np.int64)
            for symbols in runs[3 - order : 3]:
                key = key * size + symbols
            seen, row = np.unique(key, return_inverse=True)
            shorter = bits[context[seen % len(context)]]
            counts = np.zeros(shorter.shape, np.float32)
            np.add.at(counts, (row, runs[3], lang), count)
            total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
                rows = np.where(counts > 0, -np.log2(counts / (total + distinct)), escape + shorter)
            context = np.tile(context, size) if order else context
            context[seen] = len(bits) + np.arange(len(seen))
            bits = np.concatenate([bits, rows.astype(np.float32)])
        return ByteTrees(langs, symbol, context, bits)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text in each language."""
        data, first = _symbols(texts)
        size, flat = self.bits.shape[1], self.bits.reshape(-1, len(self.langs))
        sums = np.zeros((len(texts), len(self.langs)))
        places, owner = _inside(first, len(data)), None
        for start in range(0, len(places), BLOCK):
            at = places[start : start + BLOCK]
            a, b, c, d = (self.symbol[data[at - k]] for k in (3, 2, 1, 0))
            bits = flat[self.context[(a * size + b) * size + c].astype(np.int64) * size + d]
            owner = np.searchsorted(first, at, "right") - 1 if len(texts) > 1 else np.zeros(len(at), np.int64)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sums[owner[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.float64)
        return sums

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language with the shortest code for each text, and its share of the probability."""
        with_letters = np.array([bool(text and _LETTER.search(text)) for text in texts], bool)
        if not self.langs or not with_letters.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths([text or "" for text in texts])
        share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        names = np.where(with_letters, np.array(self.langs, object)[bits.argmin(1)], UNKNOWN)
        return names.tolist(), np.where(with_letters, share, 0.0)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> ByteTrees:
    """Context trees from up to `documents` whole texts of each language, chosen by a hash of their ids.

    Rows with a null text or language are left out; without any row left, every text is of unknown language. Every other
    language is learnt, however short its texts. The driver holds the counts of these documents' runs of four bytes.
    """
    known = labelled.selectExpr(f"`{id_column}` AS doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("drawn"))
    # First within slices of each language, so that a frequent one is not ordered by a single task.
    for group in (["lang", F.pmod("drawn", F.lit(SLICES))], ["lang"]):
        first = Window.partitionBy(*group).orderBy("drawn", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= documents)
    # Ids are chosen without their texts, and there are few of them, so texts are not shuffled.
    counts = count_grams(known.join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"], "left_semi")).toPandas()
    langs = sorted(counts["lang"].unique())
    index = counts["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(np.int64)
    if not langs:
        return ByteTrees([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    return ByteTrees.grow(langs, index, counts["gram"].to_numpy(), counts["n"].to_numpy())


def identify(docs: DataFrame, trees: ByteTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    A null text, or one without any letter, is `und` with score 0. Of languages with equal code lengths the
    first by name wins. Rows are taken one by one, so repeated rows and null ids stay.
    """
    shared = once_per_worker(docs.sparkSession, lambda: trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [trees.best(texts[at : at + 500]) for at in range(0, len(texts), 500)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([name for names, _ in found for name in names], pa.string()),
                pa.array(np.concatenate([np.zeros(0), *(share for _, share in found)])),
            ], ["doc_id", "lang_pred", "score"])

    texts = docs.selectExpr(f"`{id_column}` AS doc_id", f"`{text_column}` AS text")
    return texts.mapInArrow(run, f"doc_id {dict(docs.dtypes)[id_column]}, lang_pred string, score double")
