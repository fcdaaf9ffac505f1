"""Quality rules on held-out rows, budgets by hand, and the pipeline from end to end."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook import tables
from daybook.llm import jobs, mixing, quality


def made_up_documents(n, seed=0):
    """Good texts of varied words; bad ones shout, repeat a word or hold symbols. (doc_id, text, label)."""
    pick = random.Random(seed)
    for i in range(n):
        words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(pick.randint(30, 80))]
        kind = pick.randrange(6)
        bad = [" ".join(words).upper() + "!!", " ".join(words[:1] * 40), " ".join(f"{word}###" for word in words)]
        yield i, bad[kind] if kind < 3 else " ".join(words) + ".", int(kind >= 3)


def test_quality_on_held_out_rows(spark):
    rows = list(made_up_documents(400))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + [(None, None, "x"), (999, "", "x")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 5] + [(1000, 1), (3, None)], "doc_id bigint, label int")
    rules = quality.learn_rules(docs, labels)
    found = quality.score_quality(docs, rules)
    assert found.columns == ["doc_id", "text", "score", "predicted"]
    by_id = {row.doc_id: row for row in found.collect()}
    assert len(by_id) == 402 and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in by_id.values())
    held_out = [(by_id[i].predicted, label) for i, _, label in rows if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id bigint, text string")
    rules = quality.learn_rules(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert [tuple(row) for row in quality.score_quality(docs, rules).collect()] == [(1, "text", 0.5, 1)]


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 1000), ("b", "z", 1000), ("c", "x", 5)], "top string, leaf string, tokens bigint")
    weights = {("c",): 0.0, ("b", "z"): 3.0}
    found = mixing.split_budget(leaves, weights, ("top", "leaf"), 800, 1).collect()
    budgets = {(row.top, row.leaf): round(row.budget, 6) for row in found}
    # a/x has only 10 of its 200, which a/y takes over; b splits 400 as 1 to 3; c weighs nothing.
    assert budgets == {("a", "x"): 10, ("a", "y"): 390, ("b", "x"): 100, ("b", "z"): 300, ("c", "x"): 0}
    found = mixing.split_budget(leaves, weights, ("top", "leaf"), 2000, 1).groupBy("top").agg(F.sum("budget")).collect()
    assert {row[0]: round(row[1], 6) for row in found} == {"a": 510, "b": 1490, "c": 0}


def plain_budgets(node, budget, epochs):
    """Budgets of a tree {name: (weight, tokens or subtree)} by filling the siblings that run short one at a time."""
    def capacity(weight, below):
        return 0 if not weight else below * epochs if isinstance(below, int) else sum(capacity(*child) for child in below.values())

    shares, open_names, left = dict.fromkeys(node, 0.0), {name for name, child in node.items() if capacity(*child)}, budget
    while open_names:
        level = left / sum(node[name][0] for name in open_names)
        short = {name for name in open_names if capacity(*node[name]) <= level * node[name][0]}
        shares |= {name: capacity(*node[name]) if short else level * node[name][0] for name in short or open_names}
        left -= sum(shares[name] for name in short or open_names)
        open_names = open_names - short if short else set()
    for name, (_, below) in node.items():
        yield from [((name,), shares[name])] if isinstance(below, int) else (((name, *path), share) for path, share in plain_budgets(below, shares[name], epochs))


def test_left_out_leaves_are_no_capacity(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 900), ("b", "x", 1000)], "top string, leaf string, tokens bigint")
    found = mixing.split_budget(leaves, {("a", "y"): 0.0}, ("top", "leaf"), 1000, 1).collect()
    assert {(row.top, row.leaf): round(row.budget, 6) for row in found} == {("a", "x"): 100, ("a", "y"): 0, ("b", "x"): 900}


def test_budgets_equal_a_plain_recursion(spark):
    pick = random.Random(13)
    for _ in range(4):
        tree = {top: (pick.choice([0, 1, 1, 2.5]), {lang: (pick.choice([0, 1, 3]), {leaf: (pick.choice([0, 1, 1, 2]), pick.choice([1, 50, 3000]))
                for leaf in "xyz"[: pick.randint(1, 3)]}) for lang in "mn"}) for top in "abcd"}
        rows = [(top, lang, leaf, tokens) for top, (_, langs) in tree.items() for lang, (_, below) in langs.items() for leaf, (_, tokens) in below.items()]
        weights = {(top,): weight for top, (weight, _) in tree.items()}
        weights |= {(top, lang): weight for top, (_, langs) in tree.items() for lang, (weight, _) in langs.items()}
        weights |= {(top, lang, leaf): weight for top, (_, langs) in tree.items() for lang, (_, below) in langs.items() for leaf, (weight, _) in below.items()}
        budget = pick.choice([100, 5000, 10**6])
        found = mixing.split_budget(spark.createDataFrame(rows, "a string, b string, c string, tokens bigint"), weights, ("a", "b", "c"), budget, 2).collect()
        assert {(row.a, row.b, row.c): row.budget for row in found} == pytest.approx(dict(plain_budgets(tree, budget, 2)))


@pytest.mark.parametrize(("share", "epochs"), [(0.5, 1), (2.3, 3)])
def test_mix_takes_seeded_prefixes(spark, tmp_path, share, epochs):
    rows = [(i, "w " * (i % 7), "x" if i % 3 else None, f"s{i % 2}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn("epoch", F.lit("clash"))
    drawn = [mixing.mix(docs, f"{tmp_path}/{k}", {}, share=share, epochs=epochs, levels=("lang", "source")).collect() for k in range(2)]
    assert sorted(drawn[0], key=str) == sorted(drawn[1], key=str)
    times, words = Counter(row.doc_id for row in drawn[0]), {row[0]: row[0] % 7 for row in rows}
    assert all(words[doc_id] for doc_id in times)
    leaves = {}
    for doc_id, _, lang, source in rows:
        leaves.setdefault((lang, source), []).append(doc_id)
    total = sum(words.values())
    taken = {leaf: sum(times[i] * words[i] for i in ids) for leaf, ids in leaves.items()}
    assert share * total - 6 * len(leaves) <= sum(taken.values()) <= share * total
    for ids in leaves.values():  # whole epochs first, so counts differ by one at most
        counts = {times[i] for i in ids if words[i]}
        assert max(counts) - min(counts) <= 1 and max(counts) <= epochs


def test_mix_of_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, "x", "s"), (2, " ", "x", "s")], "doc_id bigint, text string, lang string, source string")
    for k, rows in enumerate((docs, docs.limit(0))):
        assert mixing.mix(jobs.with_domain(rows), f"{tmp_path}/{k}", {}).count() == 0


def test_pipeline(spark, tmp_path):
    rows = [(i, text, "en", f"src{i % 3}", len(text)) for i, text, _ in made_up_documents(150, 2)]
    good = {i: label for i, _, label in made_up_documents(150, 2)}
    copies = [(1000 + i, text, *rest) for i, text, *rest in rows[:40]]
    odd = [(2000, None, None, None, None), (2001, "", "en", "src1", 0)]
    spark.createDataFrame(rows + copies + odd, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        tables.table_path(str(tmp_path), "documents"))
    spark.createDataFrame([(i, label) for i, label in good.items()], "doc_id bigint, quality int").write.parquet(
        tables.table_path(str(tmp_path), "labels"))
    docs = tables.read(spark, str(tmp_path), "documents")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        left.append({row.doc_id for row in docs.select("doc_id").collect()})
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    clean = {i for i, label in good.items() if label}
    assert left[2] == clean  # without bad texts and copies, and no clean one lost
    assert left[3] == left[4] < clean
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[4]


def test_stages_take_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = jobs.document_quality(spark, folder).join(tables.read(spark, folder, "labels"), "doc_id").where("held_out AND quality IS NOT NULL")
    assert found.where("predicted = quality").count() >= 0.9 * found.count()
