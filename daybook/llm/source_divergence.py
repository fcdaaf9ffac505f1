"""How the vocabulary of each source differs from the other sources of its language.

The corpus is indexed in one pass. Every task adds up the postings of a block of documents in memory; when
the block is full, it leaves as a run sorted by term. Spark's shuffle keeps the runs by hash shard, and its
sorter merges those of a shard into term order, so that frequencies are summed from a stream, one term at a time.

Frequencies become smoothed shares in billionths, and the distance between two sources sums over all terms. Most terms
are missing from most sources, so it starts from the distance of two sources without any words and is corrected
for the terms that one of them has (by how often each count occurs), then for the terms that both have.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10  # of a language that a kept term occurs in
TOP_TERMS = 10
SCALE = 1_000_000_000
BLOCK_ENTRIES = 500_000
PAIRS_AT_ONCE = 1_000_000

# Lower-cases A-Z and turns every other ASCII character but a-z into a blank.
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32 for code in range(256))

_RUN = pa.schema({"lang": pa.string(), "term": pa.string(), "source": pa.string(), "count": pa.int64(), "docs": pa.int64()})
_INDEX = pa.schema({"lang": pa.string(), "term": pa.string(), "source": pa.string(), "count": pa.int64(), "lang_count": pa.int64(), "leads": pa.int64()})


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and other non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
    """A block's postings, sorted by language and term."""
    sizes = [len(counts) for counts, _ in block.values()]
    langs, sources = (pa.array(np.repeat(np.array(names, object), sizes), pa.string()) for names in zip(*block))
    words = pa.array([term for counts, _ in block.values() for term in counts], pa.binary()).cast(pa.string())
    counts = pa.array([n for counts, _ in block.values() for n in counts.values()], pa.int64())
    docs = pa.array([docs[term] for counts, docs in block.values() for term in counts], pa.int64())
    run = pa.RecordBatch.from_arrays([langs, words, sources, counts, docs], schema=_RUN)
    return run.take(pc.sort_indices(run, [("lang", "ascending"), ("term", "ascending")]))


def index_runs(docs: DataFrame) -> DataFrame:
    """(lang, term, source, count, docs): sorted runs of term counts, each from one block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if found := terms(text.as_py()):
                    counts, with_term = block[lang, source]
                    size -= len(counts)
                    counts.update(found)
                    with_term.update(set(found))
                    size += len(counts)
                if size > BLOCK_ENTRIES:
                    yield _run(block)
                    block.clear()
                    size = 0
        if size:
            yield _run(block)

    return docs.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(
        run, "lang string, term string, source string, count bigint, docs bigint")


def _changes(*columns: pa.ChunkedArray) -> np.ndarray:
    """True for rows that differ from the row before in any column, and for the first."""
    differs = np.zeros(len(columns[0]), bool)
    differs[0] = True
    for column in columns:
        differs[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return differs


def _frequencies(rows: pa.Table) -> pa.Table:
    """Sum the postings of whole terms in term order; only terms in enough documents stay."""
    new_term = _changes(rows["lang"], rows["term"])
    new_entry = new_term | _changes(rows["source"])
    first, entry = np.flatnonzero(new_term), np.flatnonzero(new_entry)
    term = np.cumsum(new_term[entry]) - 1
    count, docs = rows["count"].to_numpy(), rows["docs"].to_numpy()
    kept = (np.add.reduceat(docs, first) >= MIN_DOCUMENTS)[term]
    found = rows.select(["lang", "term", "source"]).take(entry[kept])
    return pa.Table.from_arrays(
        [*found.columns, pa.array(np.add.reduceat(count, entry)[kept]), pa.array(np.add.reduceat(count, first)[term][kept]),
         pa.array(new_term[entry][kept].astype(np.int64))], schema=_INDEX)


def merge_runs(runs: DataFrame) -> DataFrame:
    """(lang, term, source, count, lang_count, leads): frequencies of every term in at least MIN_DOCUMENTS of its language.

    lang_count is the term's count in its whole language; leads is 1 in one row of each term, else 0.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _RUN.empty_table()
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(_RUN)])
            if len(held):
                last = int(np.flatnonzero(_changes(held["lang"], held["term"]))[-1])
                if last:  # the last term may go on in the next batch
                    yield from _frequencies(held[:last]).to_batches()
                    held = held[last:]
        if len(held):
            yield from _frequencies(held).to_batches()

    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source").mapInArrow(
        merge, "lang string, term string, source string, count bigint, lang_count bigint, leads bigint")


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1 on; null without terms."""
    share = F.lit(SCALE).cast("decimal(10,0)") * (count + 2)
    return (F.floor(F.try_divide(share, F.nullif(total + 2 * n_terms, F.lit(0)))) + 1).cast("bigint")


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares, in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def group_sizes(docs: DataFrame, index: DataFrame) -> DataFrame:
    """(lang, source, total, lang_total, n_terms) of every source of every language, even one without kept terms."""
    counted = index.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.sum("leads").alias("leads"))
    groups = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("lang_total"), F.coalesce(F.sum("leads"), F.lit(0)).alias("n_terms"))
    return groups.join(langs, "lang").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "n_terms")


def typical_terms(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): the terms that set a source apart most by occurring more than in its language."""
    p, q = share(F.col("count"), F.col("total"), F.col("n_terms")), share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms"))
    rows = (index.join(sizes, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
            .where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value")))
    return _ranked(rows).where(F.col("rank") <= TOP_TERMS)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _np_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _both_have(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, summed over the terms met together."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("postings")).to_numpy())
        flat = batch.column("postings").flatten()
        term = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        later = ends[term] - np.arange(len(flat)) - 1  # postings of the same term after this one
        lang, source = batch.column("lang").dictionary_encode(), flat.field("source").dictionary_encode()
        lang_code, code, n = lang.indices.to_numpy(), source.indices.to_numpy().astype(np.int64), len(source.dictionary)
        p, absent = flat.field("p").to_numpy(), flat.field("absent").to_numpy()
        done = np.cumsum(later)
        start = 0
        while start < len(flat):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + PAIRS_AT_ONCE)))
            repeats = later[start:stop]
            a = np.repeat(np.arange(start, stop), repeats)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            start = stop
            if not len(a):
                continue
            value = (_np_distance(p[a], p[b]) - _np_distance(p[a], absent[b]) - _np_distance(absent[a], p[b])
                     + _np_distance(absent[a], absent[b]))
            pair = (lang_code[term[a]] * n + code[a]) * n + code[b]
            order = np.argsort(pair)
            first = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
            pairs = pair[order][first]
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(pairs // (n * n))), source.dictionary.take(pa.array(pairs // n % n)),
                 source.dictionary.take(pa.array(pairs % n)), pa.array(np.add.reduceat(value[order], first))],
                ["lang", "source", "item", "value"])


def source_distances(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): the distance of every source to every other one (item) of its language."""
    absent = share(F.lit(0), F.col("total"), F.col("n_terms"))
    sized = sizes.withColumn("absent", absent)
    present = index.join(sized, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("total"), F.col("n_terms")))

    shares = (present.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
              .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "n")).alias("shares")))
    other = sized.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = sized.join(shares, ["lang", "source"], "left").join(other, "lang").where("source != item")
    neither = distance(F.col("absent"), F.col("other_absent"))
    one_has = F.aggregate(
        F.coalesce("shares", F.array().cast("array<struct<p: bigint, n: bigint>>")), F.lit(0).cast("bigint"),
        lambda total, share: total + share["n"] * (distance(share["p"], F.col("other_absent")) - neither))
    one_sided = pairs.select("lang", "source", "item", F.coalesce(one_has, F.lit(0)).alias("one"),
                             F.coalesce(F.col("n_terms") * neither, F.lit(0)).alias("none"))

    postings = present.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("postings"))
    both = postings.where(F.size("postings") > 1).select("lang", "postings").mapInArrow(
        _both_have, "lang string, source string, item string, value bigint")

    def both_ways(rows: DataFrame) -> DataFrame:
        mirrored = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
        return rows.select("lang", F.inline(mirrored), "value")

    parts = (one_sided.select("lang", "source", "item", F.col("none").alias("value"))
             .unionByName(both_ways(one_sided.withColumnRenamed("one", "value"))).unionByName(both_ways(both)))
    return _ranked(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, run_dir: str) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    In part 'pair' item is another source and value the distance to it; in part 'term' item is a term that the source has
    more often than its language. Null text, lang and source count as empty. Whole texts are read, and terms that occur
    in fewer than MIN_DOCUMENTS documents of a language are left out. The index is written under run_dir.
    """
    spark = docs.sparkSession
    filled = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    merge_runs(index_runs(filled)).write.parquet(f"{run_dir}/index")
    index = spark.read.parquet(f"{run_dir}/index")
    group_sizes(filled, index).write.parquet(f"{run_dir}/sizes")
    sizes = spark.read.parquet(f"{run_dir}/sizes")
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (source_distances(index, sizes).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(typical_terms(index, sizes).withColumn("part", F.lit("term")).select(*columns)))
