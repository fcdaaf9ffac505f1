"""Name clusters against a brute-force all-pairs computation on small inputs."""

import os
import re

from daybook import tables
from daybook.operators.clusters import name_clusters


def _norm(s):
    return re.sub(r"[^\w]+|_+", " ", s.lower()).strip()


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _ratio(a, b):
    n = max(len(a), len(b))
    return 0 if n == 0 else 100 * (n - _lev(a, b)) // n


def _score(a, b):
    sa, sb = " ".join(sorted(a.split(" "))), " ".join(sorted(b.split(" ")))
    contained = a and b and (a in b or b in a)
    return max(_ratio(a, b), 95 * _ratio(sa, sb) // 100, 90 if contained else 0)


def _brute(names):
    nodes = sorted({_norm(n) for n in names})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if _score(a, b) >= 90:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {n: (comp[_norm(n)], sizes[comp[_norm(n)]]) for n in set(names)}


def test_small_names(spark):
    names = ["Bench press", "bench  press!", "Barbell bench press", "Bench prss", "Press bench", "Incline bench press",
             "Lat pulldown", "Lat pulldwon", "Lat pull down", "Romanian deadlift", "Romanian deadlifts extra",
             "Deadlift", "Shrug", "Skull crusher", "Skull crushers", "Triceps pushdown", "", "a"]
    df = spark.createDataFrame([(n,) for n in names], "exercise_name string")
    got = {r.exercise_name: (r.cluster, r.cluster_size) for r in name_clusters(df).collect()}
    assert got == _brute(names)


def test_stored_names_match_brute_force(spark):
    sets = tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "workout_sets")
    names = [r.exercise_name for r in sets.select("exercise_name").distinct().collect()]
    got = {r.exercise_name: (r.cluster, r.cluster_size) for r in name_clusters(sets).collect()}
    assert got == _brute(names)
