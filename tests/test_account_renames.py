"""Groups of account spellings: by hand, and against comparing all pairs."""

import os
import random
import unicodedata
from collections import defaultdict
from decimal import Decimal

from daybook.operators import balances
from daybook.plans import spending

SCHEMA = "owner_id bigint, account string, amount decimal(28,2)"


def _found(spark, rows):
    table = spark.createDataFrame([(owner, account, Decimal(amount)) for owner, account, amount in rows], SCHEMA)
    return {(row.owner_id, row.account): tuple(row)[2:] for row in balances.renamed_accounts(table).collect()}


def test_by_hand(spark):
    found = _found(spark, [
        (1, "Assets:Bank", 5), (1, "assets: bank", 1), (1, "Assets:Bank", 5), (1, "Assets:Bnak", 7), (1, "Assets:Bak", 2), (1, "Food", 1),
        (2, "assets:bank", 9), (2, "Café", 1), (2, "CAFÉ", 2), (3, "a", 1), (3, "", 1)])
    assert found == {
        (1, "Assets:Bank"): ("Assets:Bank", 2, 10, 20), (1, "assets: bank"): ("Assets:Bank", 1, 1, 20),
        (1, "Assets:Bak"): ("Assets:Bank", 1, 2, 20), (1, "Assets:Bnak"): ("Assets:Bank", 1, 7, 20),
        (2, "Café"): ("CAFÉ", 1, 1, 3), (2, "CAFÉ"): ("CAFÉ", 1, 2, 3), (3, "a"): ("", 1, 1, 2), (3, ""): ("", 1, 1, 2)}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :] and len(b) - len(a) <= 1


def test_equals_all_pairs(spark):
    pick = random.Random(16)
    rows = [(pick.randrange(3), "".join(pick.choices("abcdefghijkl ", k=pick.randint(1, 5))), pick.randint(1, 9)) for _ in range(300)]
    forms = {(owner, account): unicodedata.normalize("NFC", account.lower()).replace(" ", "") for owner, account, _ in rows}
    group = {key: key for key in forms}
    for _ in range(len(forms)):
        before = dict(group)
        for one, a in forms.items():
            for other, b in forms.items():
                if one[0] == other[0] and (a == b or _one_edit(a, b)):
                    group[one] = min(group[one], group[other])
        if group == before:
            break
    members = defaultdict(set)
    for key, first in group.items():
        members[first].add(key)
    found = _found(spark, rows)
    assert found.keys() == {key for keys in members.values() if len(keys) > 1 for key in keys}
    for keys in members.values():
        if len(keys) > 1:
            assert {found[key][3] for key in keys} == {sum(amount for owner, account, amount in rows if (owner, account) in keys)}
            assert len({found[key][0] for key in keys}) == 1


def test_of_the_sample(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spending.ledger_account_renames(spark, folder).collect()
    accounts = {(row.owner_id, row.account) for row in rows}
    assert len(accounts) == len(rows) > 0 and all((row.owner_id, row.main_account) in accounts for row in rows)
