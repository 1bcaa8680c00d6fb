"""What is dispensed together or again, on small random sales with many ties, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from rxspark.plans.dispensing import drugs_bought_together, repeat_dispensing
from rxspark.schema import PRESCRIPTION, PURCHASE, PURCHASE_ITEM


@pytest.fixture(scope="module")
def sales():
    """One patient has most of the purchases, at three pharmacies and often at the same moment."""
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    purchases = [(i, start + timedelta(hours=240 * rng.randrange(12)), Decimal(1), rng.choice([1, 2, 2, 2, 3, None]), start)
                 for i in range(260)]
    patients = [(i, rng.choice(["8001011234", "800101/1234", "800101/1234", "905505/999", "wrong"])) for i in range(240)]
    patients += [(i, "8001011234") for i in range(0, 40, 3)]
    lines = [(n, rng.randrange(270), rng.choice([1, 2, 3, 4, None]), rng.choice([0, 1, 1, -1, None])) for n in range(900)]
    return purchases, patients, lines + lines[:50]


def contained(lines) -> set[tuple[int, int]]:
    return {(p, d) for _, p, d, q in lines if d is not None and q is not None and q > 0}


def test_repeat_dispensing(spark, sales):
    purchases, patients, lines = sales
    numbers = {}
    for key, number in patients:
        numbers.setdefault(key, set()).add(number.replace("/", "") if number != "wrong" else None)
    who = {key: n.pop() for key, n in numbers.items() if len(n) == 1 and None not in n}
    got = [(p[1], p[0], p[3], d, who[p[0]]) for p in purchases for d in range(1, 5)
           if p[3] is not None and p[0] in who and (p[0], d) in contained(lines)]
    expected = set()
    for at, key, pharmacy, drug, person in got:
        earlier = [(t, k) for t, k, other, d, n in got if (d, n) == (drug, person) and other != pharmacy
                   and timedelta(0) < at - t <= timedelta(hours=720)]
        if earlier:
            expected.add((key, drug, person, max(earlier)[1]))
    made = [spark.createDataFrame(rows, spec.schema) for rows, spec in
            ((purchases, PURCHASE), (patients, PRESCRIPTION), (lines, PURCHASE_ITEM))]
    rows = [tuple(r) for r in repeat_dispensing(*made).collect()]
    assert len(rows) == len(expected) > 100
    assert set(rows) == expected


@pytest.mark.parametrize("at_once", [1, 200])
def test_drugs_bought_together(spark, sales, at_once):
    """Also with purchases dealt into as many slices as they have drugs."""
    held = contained(sales[2])
    baskets = {}
    for key, drug in held:
        baskets.setdefault(key, set()).add(drug)
    alone = Counter(d for _, d in held)
    pairs = Counter(pair for drugs in baskets.values() for pair in combinations(sorted(drugs), 2))
    rows = drugs_bought_together(spark.createDataFrame(sales[2], PURCHASE_ITEM.schema), at_once).collect()
    assert {(r.drug_a, r.drug_b): r.purchases for r in rows} == pairs
    for r in rows:
        assert r.lift == pytest.approx(r.purchases * len(baskets) / (alone[r.drug_a] * alone[r.drug_b]))
