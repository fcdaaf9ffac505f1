"""Distances and typical terms equal a plain count over all kept terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from daybook.llm import source_divergence
from daybook.tables import new_run_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string, term string"


def plain_divergence(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [term.translate(LOWER) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[term] for term in kept)
            return [1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept]

        groups = {source: count for (of, source), count in counts.items() if of == lang}
        all_shares, whole = {source: shares(count) for source, count in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, mine in all_shares.items():
            pairs = [(-sum(map(distance, mine, all_shares[other])), other.encode()) for other in groups if other != source]
            terms = [(-distance(p, q), term.encode()) for term, p, q in zip(kept, mine, whole) if groups[source][term] and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("at_once", [50, 500_000])
def test_equals_a_plain_count(spark, monkeypatch, at_once):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", at_once)  # many runs, or one for each task
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", at_once)
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ["The", "é", "x", " y"] for b in "abcdefghij"]
    rows = [(pick.choice([" ", "-1", "\n"]).join(pick.choices(words, range(1, 41), k=pick.randrange(40))), pick.choice(["en", "en", "fr", None]),
             pick.choice(["s1", "s1", "s1", "s2", "s3", "é", None])) for _ in range(400)]
    rows += [(None, "en", "no text"), ("", "alone", "s1"), ("", "alone", "s2"), ("rare words", "once", "s1"), ("the " * 50_000, "en", "s2")] + [rows[0]] * 30
    found = source_divergence.divergence(spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA), new_run_dir(spark, "divergence"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_divergence(rows))


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "divergence")).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    count = 3 * 10**12
    row = spark.sql(f"SELECT {count}L AS count, {7 * count}L AS total, 11L AS terms").select(source_divergence.share(*map(source_divergence.F.col, ("count", "total", "terms"))))
    assert row.first()[0] == 1 + 10**9 * (count + 2) // (7 * count + 22)
