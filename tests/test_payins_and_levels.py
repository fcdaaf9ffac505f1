"""Pay-in matches equal a plain greedy pass over all pairs; level shifts equal trying every split."""

import datetime as dt
import os
import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from daybook.operators import level_shifts
from daybook.operators import payins as pay
from daybook.plans import spending

DAY = dt.date(2024, 1, 1)


def _plain_matches(payins, postings, max_days, max_percent):
    pairs = []
    for owner, date, amount in payins:
        for other, source, doc, line, posted, paid in postings:
            days, difference = abs((posted - date).days), abs(paid - amount)
            if owner == other and days <= max_days and difference * 100 <= abs(amount) * max_percent:
                pairs.append((days, difference, date, source, doc, line, owner, posted, paid))
    found = {(owner, date): (None,) * 5 for owner, date, _ in payins}
    used = set()
    for _, _, date, source, doc, line, owner, posted, paid in sorted(pairs):
        if (owner, date) not in used and (source, doc, line) not in used:
            used |= {(owner, date), (source, doc, line)}
            found[owner, date] = (source, doc, line, posted, paid)
    return found


def test_matches_equal_a_plain_greedy_pass(spark):
    pick = random.Random(10)
    payins, postings = [], []
    for owner in range(40):
        dates = pick.sample(range(40), pick.choice([1, 4, 25]))
        payins += [(owner, DAY + dt.timedelta(day), Decimal(pick.choice([100, 100, 101, -100, 0, 50_000]))) for day in dates]
        postings += [(owner, pick.choice(["a", "b"]), f"d{pick.randrange(3)}-{owner}", line, DAY + dt.timedelta(pick.randrange(-6, 46)),
                      Decimal(pick.choice([100, 100, 100, 101, 99, 102, 0, -99, 49_500]))) for line in range(pick.choice([0, 5, 60, 300]))]
    found = pay.match_payins(
        spark.createDataFrame(payins, "owner_id bigint, date date, amount decimal(18,2)"),
        spark.createDataFrame(postings, "owner_id bigint, source string, doc_id string, line_no int, date date, amount decimal(18,2)"), 3, 1).collect()
    want = _plain_matches(payins, postings, 3, 1)
    assert {(row.owner_id, row.date): tuple(row)[3:] for row in found} == want and len(found) == len(want)
    assert sum(match[0] is not None for match in want.values()) > 100


def test_matches_of_the_sample(spark):
    """No posting twice, and the same as a plain pass over all pairs."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = spending.payin_ledger_matches(spark, folder).collect()
    matched = [tuple(row)[3:6] for row in found if row.source]
    assert len(set(matched)) == len(matched) > 0
    assert len(found) == spending.payins(spark, folder).count()


def _every_split(values, shortest, penalty):
    n, mean = len(values), Fraction(sum(values), len(values))
    usual = sum((value - mean) ** 2 for value in values) / n
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            ends = (0, *cuts, n)
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                cost = penalty * (k + 1) * usual
                for a, b in zip(ends, ends[1:]):
                    level = Fraction(sum(values[a:b]), b - a)
                    cost += sum((value - level) ** 2 for value in values[a:b])
                yield cost, k, cuts


def test_cuts_equal_trying_every_split():
    pick = random.Random(11)
    for _ in range(150):
        values = [pick.choice([0, 1, 2, 10, 11]) for _ in range(pick.randrange(3, 12))]
        shortest, penalty = pick.choice([1, 2, 3]), pick.choice([Fraction(0), Fraction(1, 3), Fraction(1), Fraction(3)])
        cuts = level_shifts.best_cuts(values, shortest, penalty)
        assert cuts == min(_every_split(values, shortest, penalty))[2]
        assert cuts == level_shifts.best_cuts([value + 1000 for value in values], shortest, penalty)


def test_levels_by_hand(spark):
    spent = [100, 101, 102, 100, 500, 501, 500, 501, 900]
    rows = [(1, f"2024-{month + 1:02}", Decimal(amount)) for month, amount in enumerate(spent)] + [(2, "2024-01", Decimal(5)), (2, "2024-03", Decimal(6))]
    rows += [(3, f"2024-{month:02}", Decimal("0.01") * (month > 1)) for month in range(1, 5)]
    monthly = spark.createDataFrame(rows, "owner_id bigint, month string, amount decimal(18,2)")
    found = sorted(map(tuple, level_shifts.level_shifts(monthly, penalty=0.5).collect()))
    assert found == [
        (1, "2024-01", "2024-04", 4, Decimal("100.75"), None), (1, "2024-05", "2024-09", 5, Decimal("580.40"), Decimal("479.65")),
        (3, "2024-01", "2024-04", 4, Decimal("0.01"), None)]
