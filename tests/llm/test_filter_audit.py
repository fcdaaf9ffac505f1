"""Filter masks and order counts equal a plain loop over documents and orders."""

import random
import re
from collections import defaultdict
from itertools import permutations

from daybook.llm import filter_audit
from daybook.llm.filter_audit import FILTERS, TextRanges, TextTrie

SCHEMA = "doc_id bigint, text string, source string, failed string"


def made_up_texts(pick, n):
    """Long and short texts with few letters, so that many are equal or begin alike."""
    for _ in range(n):
        words = pick.choices(["a", "b", "Ab", "é", "c|", "long" * 20], [9, 9, 1, 3, 0.01, 3], k=pick.choice([0, 1, 2, 3, 250]))
        yield pick.choice(["", "the same start of many texts " * 12]) + pick.choice(" \n").join(words)


def plain_masks(rows):
    smallest = {}
    for number, text, _ in rows:
        if number is not None:
            smallest[text or ""] = min(number, smallest.get(text or "", number))
    for number, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, number is not None and smallest[text] < number)
        yield number, source, sum(failed << k for k, failed in enumerate(fails))


def test_masks_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 20_000)  # several ranges
    pick = random.Random(1)
    rows = [(i, text, pick.choice(["x", "y", None])) for i, text in enumerate(made_up_texts(pick, 600))]
    rows += [(None, rows[5][1], "x"), (7, rows[7][1], "x"), (7, rows[3][1], "y"), (601, None, "x"), (602, "", None), (603, "z" * 500_000, "x"), (604, "z" * 500_000, "x")]
    pick.shuffle(rows)
    found = filter_audit.failed_filters(spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(7))
    order = lambda row: tuple((value is not None, value) for value in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_masks(rows), key=order)
    assert filter_audit.failed_filters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_order_and_step(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["", "x"]), pick.randrange(32), pick.choice([0, 1, None]), pick.choice([0, 1, None])) for _ in range(300)]
    want = defaultdict(lambda: [0] * 7)
    for order in permutations(range(5)):
        for step, k in enumerate(order, 1):
            for part, failed, good, toxic in rows:
                counts = want[part, "".join(FILTERS[i] for i in order), step]
                gone, fails = any(failed >> i & 1 for i in order[: step - 1]), failed >> k & 1
                removed = fails and not gone
                for i, count in enumerate([not gone and not fails, removed, fails and gone, failed == 1 << k, removed and good, removed and toxic]):
                    counts[i] += bool(count)
    for (part, order, step), counts in want.items():
        counts[6] = sum(other[1] for (where, letters, at), other in want.items() if where == part and letters[at - 1] == order[step - 1])
    found = filter_audit.audit_orders(spark.createDataFrame(rows, "part string, failed int, good int, toxic int")).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == want
    assert len(found) == 2 * 120 * 5


def test_ranges_split_texts_that_begin_alike():
    sample = [b"common start"] * 50 + [b"%d" % i for i in range(50)]
    ranges = TextRanges(sample, 10)
    numbers = {ranges.number(b"common start %d" % i) for i in range(1000)}
    assert len(numbers) >= 4 and max(numbers) == 9
    assert all(0 <= ranges.number(text) < 10 for text in [b"", b"\xff", *sample])


def test_trie_keeps_the_smallest_id_of_each_text():
    trie, pick, smallest = TextTrie(), random.Random(3), {}
    terminals = []
    for number in pick.sample(range(2000), 2000):
        text = bytes(pick.choices(b"ab", k=pick.randrange(12)))
        smallest[text] = min(number, smallest.get(text, number))
        terminals.append((text, trie.insert(text, number)))
    assert all(terminal.smallest == smallest[text] for text, terminal in terminals)
