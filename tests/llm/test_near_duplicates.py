"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import numpy as np

from daybook.llm import near_duplicates as nd


def brute(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and label[a] != label[b] and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def made_up_rows():
    """Chains of edited copies, exact copies, short texts, and texts that share a passage only."""
    pick = random.Random(7)

    def word():
        return "".join(pick.choices("abcdefgh", k=4))

    passage, texts = [word() for _ in range(40)], []
    for _ in range(12):
        text = [word() for _ in range(pick.randint(30, 200))]
        for _ in range(6):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[pick.randrange(len(text))] = word()
        texts += [texts[-1].upper(), " ".join(passage + [word() for _ in range(60)])]
    texts += ["one", "ONE", "one two", "one two three four five", "one two three four five six", "", " \n", None]
    pick.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark, tmp_path):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, component_id string")
    found = nd.near_duplicates(docs, f"{tmp_path}/work").collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute(rows)
    assert len(found) == len(rows) and all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_odd_rows(spark, tmp_path):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text), (5, text), (2, text), (None, text), (7, None)], "doc_id bigint, text string")
    found = sorted(map(tuple, nd.near_duplicates(docs, f"{tmp_path}/work").collect()), key=str)
    assert found == sorted([(2, 4, 2, True), (5, 4, 2, False), (5, 4, 2, False), (None, 4, None, True), (7, 0, 7, True)], key=str)
    assert nd.near_duplicates(docs.limit(0), f"{tmp_path}/none").count() == 0


def test_short_copies_in_one_bucket(spark):
    """Pairs of short texts around one passage all reach the comparison of full sets, and few others do."""
    pick = random.Random(11)

    def words(n):
        return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]

    passage, found = words(12), []
    for _ in range(200):
        text = passage + words(24)
        found += [nd.shingle_set(" ".join(text + words(5)).encode()) for _ in range(2)]
    members = spark.createDataFrame([(1, i, i, len(x)) for i, x in enumerate(found)], "bucket bigint, node bigint, component bigint, size bigint")
    sets = spark.createDataFrame([(i, nd.tags(x).tolist()) for i, x in enumerate(found)], "node bigint, tags array<bigint>")
    left = {tuple(sorted(row)) for row in nd._rest(members, sets).collect()}
    similar = {(i, i + 1) for i in range(0, 400, 2)}
    assert all(100 * len(np.intersect1d(found[a], found[b])) >= 75 * len(np.union1d(found[a], found[b])) for a, b in similar)
    assert similar <= left and len(left) < 220
