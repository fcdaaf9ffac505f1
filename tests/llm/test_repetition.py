"""Repetition figures equal a brute-force count over all runs of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from daybook.llm import repetition


def brute(words, window=8):
    runs = Counter(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    inside = [False] * len(words)
    for i in range(len(words) - window + 1):
        if runs[tuple(words[i : i + window])] > 1:
            inside[i : i + window] = [True] * window
    longest = 0
    for n in range(window, len(words)):
        found = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        if len(set(found)) == len(found):
            break
        longest = n
    return sum(inside), longest


def long_repeats(words):
    """Words inside any run of 16 or more that occurs twice."""
    return brute(words, 16)[0]


def made_up_documents(n):
    pick = random.Random(4)
    for _ in range(n):
        words = pick.choices(["a", "b", "c", "é*"], k=pick.randint(0, 60))
        yield words + words[: pick.randint(0, len(words))]


def test_equals_brute_force(spark):
    documents = list(made_up_documents(300))
    docs = spark.createDataFrame([(i, " ".join(words), "clash") for i, words in enumerate(documents)], "doc_id int, text string, n_words string")
    found = {row.doc_id: row for row in repetition.repetition(docs, carry=True).collect()}
    for i, words in enumerate(documents):
        row = found[i]
        assert (row.n_repeat_words, row.longest_repeat, row.n_long_repeat_words) == (*brute(words), long_repeats(words))
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.document.n_words == "clash"


def test_lines_symbols_and_empty_texts(spark):
    text = "one two\n\n \none two\n#tag a|b\tx\x0by\u00a0z\none two"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (None, "\n \n"), (1, text)], "doc_id bigint, text string")
    rows = repetition.repetition(docs).withColumns(
        {"failed": repetition.fails_base_rules(), "little": repetition.repeats_little()}).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert [tuple(row) for row in rows[:2]] == [(1, 10, 29, 2, 2, 0, 0, 0, True, True)] * 2
    assert all(tuple(row)[1:] == (0, 0, 0, 0, 0, 0, 0, True, True) for row in rows[2:])
    assert repetition.repetition(docs.limit(0)).count() == 0


def test_long_repeats_are_judged_apart_from_the_base_rules(spark):
    """A sentence of 20 words said twice among 210 passes the base rules, as do many repeated phrases of 8."""
    other = [f"w{i}" for i in range(170)]
    sentence, phrases = [f"s{i}" for i in range(20)], [f"p{i}" for i in range(8)]
    texts = [sentence + other + sentence, phrases + other + phrases + other[50:56], other, other + [f"x{i}" for i in range(51)] * 2 + [f"y{i}" for i in range(600)]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id int, text string")
    rows = repetition.repetition(docs).select("doc_id", repetition.fails_base_rules(), repetition.repeats_little()).orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == [(0, False, False), (1, False, True), (2, False, True), (3, False, False)]
