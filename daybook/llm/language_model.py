"""A hierarchical Pitman-Yor language model over words, the words before them, and their spelling.

The word restaurant serves words. Its customers are the tables of the restaurants for what follows each word (see
word_contexts), or, without those, all words of the training text. Whenever a table opens there, the word's letters become customers of letter
restaurants, one for each pair of letters before; those share parents with one letter
before, and these the restaurant without context. So a rare word also has the
probability that its spelling gives it. All words that the training text lacks
count as one unknown word, whose probability is what the spellings of known words leave.

Seating is sampled by Gibbs sweeps. In a sweep every restaurant seats the customers of each
dish again, given its parent's probabilities and its number of tables from the sweep before,
so words can be seated by many tasks at once. Probabilities are averaged over the sweeps
after the first few.

Words that make up at least a millionth of the training text, a million at most, are sent to
every task; the other words of a text meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.workers import once_per_worker

if TYPE_CHECKING:
    from daybook.llm.word_contexts import Contexts

SWEEPS, SETTLING = 5, 2
WORD_STRENGTH, LETTER_STRENGTH, LETTER_DISCOUNT = 1.0, 1.0, 0.5
FREQUENT_SHARE = 1e-6
PAIR_SHARE = 1e-7  # for a pair of words whose probability is sent to every task
COUNTED_AT_ONCE = 500_000
END = b""  # the token after a text's last word
PAIR_MARK = 10  # begins the key of a pair of words; no word has a line feed
STOP = 32  # stands around a word's letters; no word has a blank


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): the tokens of all texts, with one END for each text; a null text counts as empty."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py()))
                counts[END] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (docs.selectExpr(f"CAST(`{text_column}` AS BINARY) AS text").mapInArrow(run, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take; fresh weighs a new table (strength times the parent's probability).

    Beyond 32 customers they come in groups of a sixteenth of those seated, with one probability for each group.
    """
    tables = np.minimum(customers, 1)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = np.minimum(max(1, seated // 16), customers[left] - seated)
        weight = fresh[left]
        tables[left] += rng.binomial(group, weight / (weight + seated - discount * tables[left]))
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words as packed triples (two before, one served), and where each word's triples begin."""
    joined = np.frombuffer(b"  " + b"   ".join(words) + b" ", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(words) + 1), sizes)
    return joined[at - 2] << 16 | joined[at - 1] << 8 | joined[at], first


def _seat_rows(counts: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of letter restaurants, one to a row; a dish had one table at least in the sweep before."""
    fresh = (LETTER_STRENGTH + LETTER_DISCOUNT * (counts > 0).sum(1, keepdims=True)) * parent
    return seat(counts.ravel(), fresh.ravel(), LETTER_DISCOUNT, rng).reshape(counts.shape)


def _serve(counts: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probabilities of the next dish in each row's restaurant."""
    shared = LETTER_STRENGTH + LETTER_DISCOUNT * tables.sum(1, keepdims=True)
    return (counts - LETTER_DISCOUNT * tables + shared * parent) / (LETTER_STRENGTH + counts.sum(1, keepdims=True))


def sample_letters(triples: np.ndarray, customers: np.ndarray, before: list[np.ndarray],
                   rng: np.random.Generator) -> list[np.ndarray]:
    """One sweep over the letter restaurants: probabilities without context, after one letter, and after each known pair.

    Each triple is given once. Only the result has a place for every letter after every known pair.
    """
    pairs, row = np.unique(triples >> 8, return_inverse=True)
    last, dish, uniform = pairs & 255, triples & 255, np.full((1, 256), 1 / 256)
    fresh = (LETTER_STRENGTH + LETTER_DISCOUNT * np.bincount(row)[row]) * before[1][last[row], dish]
    tables_two = seat(customers, fresh, LETTER_DISCOUNT, rng)
    after_one = np.zeros((256, 256), np.int64)
    np.add.at(after_one, (last[row], dish), tables_two)
    tables_one = _seat_rows(after_one, np.repeat(before[0], 256, 0), rng)
    alone = tables_one.sum(0, keepdims=True)
    any_letter = _serve(alone, _seat_rows(alone, uniform, rng), uniform)
    letter = _serve(after_one, tables_one, any_letter)
    after_two = letter[last]
    after_two *= (LETTER_STRENGTH + LETTER_DISCOUNT * np.bincount(row, tables_two))[:, None]
    after_two[row, dish] += customers - LETTER_DISCOUNT * tables_two
    after_two /= (LETTER_STRENGTH + np.bincount(row, customers))[:, None]
    return [any_letter, letter, after_two]


class Spelling:
    """Log probabilities of letters after two others: rows for known pairs, then one for each last letter alone."""

    def __init__(self, row: np.ndarray, logs: np.ndarray):
        self.row, self.logs = row, logs

    @classmethod
    def of(cls, pairs: np.ndarray, after_one: np.ndarray, after_two: np.ndarray) -> Spelling:
        row = len(pairs) + (np.arange(1 << 16) & 255)
        row[pairs] = np.arange(len(pairs))
        logs = np.empty((len(pairs) + 256, 256), np.float32)
        np.log(after_two, out=logs[:len(pairs)])
        np.log(after_one, out=logs[len(pairs):])
        return cls(row, logs)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        triples, first = spelling(words)
        return np.add.reduceat(self.logs[self.row[triples >> 8], triples & 255], first, dtype=np.float64)


@dataclass
class Trained:
    """What scoring needs besides the word table: sizes of the training text, and the spelling model."""

    tokens: int
    words: int
    customers: int  # of the word restaurant
    discount: float
    tables: float  # open in the word restaurant, averaged over sweeps
    spelling: Spelling

    def tables_of(self, words: list[bytes], counts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Sampled tables of each word, and the log probability of its spelling."""
        spelled = self.spelling.log_probability(words)
        fresh = (WORD_STRENGTH + self.discount * self.tables) * np.exp(spelled)
        return seat(counts, fresh, self.discount, rng), spelled


def _generator(seed: int, words: list[bytes]) -> np.random.Generator:
    """The same numbers for the same batch of words, also when a task is repeated."""
    return np.random.default_rng([seed, len(words), zlib.crc32(b" ".join(words[:100]))])


def _with_customers(counts: DataFrame) -> DataFrame:
    """(word, n, customers): without a column of that name, every occurrence is a customer of the word restaurant."""
    return counts.select("word", "n", F.col("customers" if "customers" in counts.columns else "n").alias("customers"))


def _letters_of_tables(counts: DataFrame, model: Trained, seed: int) -> DataFrame:
    """(triple, n): letters of the words at all tables of one sampled seating."""
    trained = once_per_worker(counts.sparkSession, lambda: model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            if not words:
                continue
            tables, _ = trained().tables_of(words, n, _generator(seed, words))
            triples, first = spelling(words)
            found, place = np.unique(triples, return_inverse=True)
            weights = np.bincount(place, np.repeat(tables, np.diff(np.append(first, len(triples)))))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(weights.astype(np.int64))], ["triple", "n"])

    return (counts.select("word", "customers").mapInArrow(run, "triple bigint, n bigint")
            .groupBy("triple").agg(F.sum("n").alias("n")))


def train(counts: DataFrame, seed: int = 0, sweeps: int = SWEEPS, settling: int = SETTLING) -> Trained:
    """Sample seatings for the word counts of a training text and average what they predict.

    The driver holds letter triples, 2^24 at most whatever the size of the text.
    The discount follows from the words that have one and two customers.
    """
    counts = _with_customers(counts)
    *sizes, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("customers"), F.lit(0)),
                                     F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    levels = [np.full((1, 256), 1 / 256), np.full((256, 256), 1 / 256)]
    model = Trained(*sizes, discount, sizes[1], Spelling.of(np.zeros(0, np.int64), levels[1], np.zeros((0, 256))))
    open_tables, rng = [], np.random.default_rng(seed)
    sum_one = sum_two = 0.0  # running sums, as each sweep's table after two letters can be large
    for sweep in range(sweeps if sizes[1] else 0):
        letters = _letters_of_tables(counts, model, seed + sweep).orderBy("triple").toArrow()
        triples, n = letters["triple"].to_numpy(), letters["n"].to_numpy()
        *levels, after_two = sample_letters(triples, n, levels, rng)
        pairs, tables = np.unique(triples >> 8), int(n[triples & 255 == STOP].sum())
        if sweep >= settling:
            open_tables.append(tables)
            sum_one += levels[1]
            sum_two += after_two
        model = replace(model, tables=tables, spelling=Spelling.of(pairs, levels[1], after_two))
    if open_tables:
        model = replace(model, tables=float(np.mean(open_tables)),
                        spelling=Spelling.of(pairs, sum_one / len(open_tables), sum_two / len(open_tables)))
    return model


def word_table(counts: DataFrame, model: Trained, seed: int = 0, seatings: int = 4) -> DataFrame:
    """(word, n, customers, tables, spelled): each training word's count and customers, its tables averaged over seatings, and the probability of its spelling."""
    trained = once_per_worker(counts.sparkSession, lambda: model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained()
        for batch in batches:
            words, customers = batch.column(0).to_pylist(), batch.column(2).to_numpy()
            rng = _generator(seed, words)
            sampled = [model.tables_of(words, customers, rng) for _ in range(seatings)]
            tables = np.mean([tables for tables, _ in sampled], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables), pa.array(np.exp(sampled[0][1]))], ["word", "n", "customers", "tables", "spelled"])

    return _with_customers(counts).mapInArrow(run, "word binary, n bigint, customers bigint, tables double, spelled double")


def predictive(words: DataFrame, model: Trained) -> tuple[DataFrame, float]:
    """(word, n, log_p) of the known words in the word restaurant, and log10 of what it leaves for the unknown word; together they sum to 1."""
    tables, spelled = words.agg(F.coalesce(F.sum("tables"), F.lit(0.0)), F.coalesce(F.sum("spelled"), F.lit(0.0))).first()
    customers = WORD_STRENGTH + model.customers
    fresh = (WORD_STRENGTH + model.discount * tables) / customers
    own = (F.col("customers") - model.discount * F.col("tables")) / customers
    return (words.select("word", "n", F.log10(own + fresh * F.col("spelled")).alias("log_p")),
            float(np.log10(fresh * max(1e-9, 1 - spelled))))


def pair_keys(pairs: np.ndarray) -> pa.Array:
    """Pairs of words as keys that are no word."""
    keys = np.empty((len(pairs), 9), np.uint8)
    keys[:, 0], keys[:, 1:] = PAIR_MARK, pairs.astype(">i8").view(np.uint8).reshape(-1, 8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(9), len(pairs), [None, pa.py_buffer(keys)]).cast(pa.binary())


def score_texts(docs: DataFrame, words: DataFrame, model: Trained, contexts: Contexts | None = None,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text, END included.

    score is the model's log10 probability of the text, each token after the one before it; without contexts tokens are
    independent. base_score is that of independent words with half a count added to each. n_known counts tokens that
    occur in the training text. A null or empty text is one END. Repeated rows and null ids stay rows of their own.
    """
    floor = model.tokens + 0.5 * (model.words + 1)
    words, unknown = predictive(words, model)
    frequent = words.where(F.col("n") >= max(1.0, FREQUENT_SHARE * model.tokens)).toArrow()
    known = frequent["word"].to_pylist()
    table = words.select("word", F.col("n").alias("count"), F.col("log_p").alias("word_log_p"))
    after_any, rarer, pairs, gains, numbers = np.zeros((2, 1)), 0.0, np.zeros(0, np.int64), np.zeros(1), {}
    if contexts is not None:
        # A pair that never met has the probability of a new table; others gain on that.
        after_any = np.log10([contexts.unmet(), contexts.shares])
        rarer, numbers = after_any[1, 0], {word: i for i, word in enumerate(contexts.words, 1)}
        met = contexts.gains()
        often = F.col("n") >= max(2.0, PAIR_SHARE * model.tokens)
        sent = met.where(often).select("pair", "gain").toArrow()
        order = np.argsort(sent["pair"].to_numpy())
        pairs, gains = sent["pair"].to_numpy()[order], np.append(sent["gain"].to_numpy()[order], 0)
        del sent, order
        table = table.unionByName(met.where(~often).select(
            "word", F.lit(None).cast("bigint").alias("count"), F.col("gain").alias("word_log_p")))
    number = np.array([*(numbers.get(word, 0) for word in known), 0])
    lists = (
        {word: i for i, word in enumerate(known)},
        # The contexts give numbered words their probability, and that of all rarer words together.
        np.where(number > 0, 0, np.append(frequent["log_p"].to_numpy() - rarer, 0)),
        np.append(np.log10((frequent["n"].to_numpy() + 0.5) / floor), 0),
        number, numbers.get(END, 0), after_any, pairs, gains,
    )
    shared = once_per_worker(docs.sparkSession, lambda: lists)
    fields = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
                        ("known", pa.int64()), ("log_p", pa.float64()), ("base", pa.float64())])

    def followed(places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What contexts add to each text's score, and the other pairs: their texts, keys and counts."""
        _, _, _, number, end, after_any, pairs, gains = shared()
        size, after = after_any.shape[1], number[np.concatenate(places)]
        before = np.append(end, after[:-1])
        owner = np.repeat(np.arange(len(places)), list(map(len, places)))
        sums = np.bincount(owner, after_any[0, before] + after_any[1, after])
        if size == 1:
            return sums, *np.zeros((3, 0), np.int64)
        # Sorted by pair, so that neighbours are looked up in the same place.
        found, n = np.unique((before * size + after) * len(places) + owner, return_counts=True)
        pair, owner = np.divmod(found, len(places))
        at = np.searchsorted(pairs, pair)
        left = np.append(pairs, -1)[at] != pair
        sums += np.bincount(owner, np.where(left, 0, gains[at] * n), len(places))
        return sums, owner[left], pair[left], n[left]

    def sums(rows: list[int], ids: list[int | None], texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        """A row of sums over frequent words and pairs for each text, and a row for each other word and pair in it."""
        place, log_p, base, *_ = shared()
        split = [[*split_words(text), END] for text in texts]
        places = [np.fromiter(map(place.get, tokens, repeat(-1)), np.int64, len(tokens)) for tokens in split]
        gained, owner, pair, n_pairs = followed(places)
        found, owners, others = [], [], []
        for row, doc_id, tokens, at, gain in zip(rows, ids, split, places, gained, strict=True):
            rare = Counter(tokens[i] for i in np.flatnonzero(at < 0))
            # The blank keeps this row from meeting any word in the join and spreads such rows over all tasks.
            found.append((row, doc_id, b" %d" % row, len(tokens), len(tokens) - rare.total(), log_p[at].sum() + gain, base[at].sum()))
            owners.extend(repeat(row, len(rare)))
            others.append(rare)
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*found, strict=True), fields, strict=True)], schema=fields)
        nothing = pa.nulls(len(owners), pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.array(owners, pa.int64()), nothing, pa.array([word for rare in others for word in rare], pa.binary()),
            pa.array([n for rare in others for n in rare.values()], pa.int64()), nothing,
            nothing.cast(pa.float64()), nothing.cast(pa.float64())], schema=fields)
        nothing = pa.nulls(len(pair), pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.array(np.array(rows, np.int64)[owner]), nothing, pair_keys(pair), pa.array(n_pairs.astype(np.int64)), nothing, nothing.cast(pa.float64()), pa.array(np.zeros(len(pair)))], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                yield from sums(*(column.to_pylist() for column in part.columns))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).cast("binary").alias("text"))
    parts = texts.mapInArrow(run, "row bigint, doc_id bigint, word binary, n bigint, known bigint, log_p double, base double")
    met = parts.join(table, "word", "left")
    whole, pair = F.col("known").isNotNull(), F.col("base").isNotNull()
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max(F.when(whole, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(whole, F.col("known")).when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce("base", F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 0.5) / floor))).alias("base_score"),
        F.sum(F.when(whole, F.col("log_p")).when(pair, F.col("n") * F.coalesce("word_log_p", F.lit(0.0)))
              .otherwise(F.col("n") * (F.coalesce("word_log_p", F.lit(unknown)) - rarer))).alias("score"),
    ).drop("row")
