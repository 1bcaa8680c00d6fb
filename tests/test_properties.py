"""Random small batches against brute-force Python versions of the same rules."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rxspark.operators import guards
from rxspark.operators.loads import load_drugs
from rxspark.schema import DRUG, PURCHASE, PURCHASE_ITEM, STOCK
from rxspark.sources.store import Store

small = st.integers(min_value=1, max_value=4)


def maybe(strategy):
    """A value of `strategy`, or null."""
    return st.one_of(st.none(), strategy)


purchases = st.lists(st.tuples(small, maybe(st.integers(1, 3))), max_size=6)
stock_rows = st.lists(st.tuples(st.integers(1, 3), small, maybe(st.integers(0, 50))), max_size=8)
lines = st.lists(st.tuples(maybe(small), maybe(small), maybe(st.integers(-2, 60))), max_size=10)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_force_guard(purchase_rows, stock_list, line_list):
    pharmacy_of = {}
    for pid, ph in purchase_rows:
        pharmacy_of.setdefault(pid, set()).add(ph)
    out = []
    for item_id, (pid, did, qty) in enumerate(line_list):
        ph = max((p for p in pharmacy_of.get(pid, set()) if p is not None), default=None)
        rows = [q for (sp, sd, q) in stock_list if sp == ph and sd == did]
        if pid is None or did is None or ph is None or not rows:
            status, code = "not_stocked", -20002
        elif len(rows) > 1:
            status, code = "ambiguous_stock", None
        elif qty is not None and rows[0] is not None and qty > rows[0]:
            status, code = "insufficient_stock", -20001
        else:
            status, code = "ok", None
        out.append((item_id, pid, did, qty, status, code))
    return Counter(out)


@SETTINGS
@given(purchases, stock_rows, lines)
def test_stock_guard_matches_brute_force(spark, purchase_rows, stock_list, line_list):
    # Purchases get a fixed sale time and total: the guard reads only their pharmacy.
    when, total = datetime(2024, 1, 1), Decimal("1.00")
    purchase_df = spark.createDataFrame(
        [(pid, when, total, ph, when) for pid, ph in purchase_rows], PURCHASE.schema
    )
    stock_df = spark.createDataFrame(
        [(i, ph, d, q) for i, (ph, d, q) in enumerate(stock_list)], STOCK.schema
    )
    line_df = spark.createDataFrame(
        [(i, pid, did, q) for i, (pid, did, q) in enumerate(line_list)], PURCHASE_ITEM.schema
    ).repartition(3)
    got = Counter(tuple(r) for r in guards.stock_guard(line_df, purchase_df, stock_df).collect())
    assert got == brute_force_guard(purchase_rows, stock_list, line_list)


names = st.sampled_from(["Paralen", "", "x" * 51, "Aspirin", "č" * 26])
drug_rows = st.lists(
    st.tuples(st.integers(1, 4), maybe(names), maybe(st.sampled_from([Decimal("1.00"), Decimal("0.00")])),
              maybe(st.integers(0, 2))),
    max_size=10,
)


def brute_force_drug_load(rows):
    outcomes = []
    passing = []
    for row in rows:
        drug_id, name, price, flag = row
        if name is not None and len(name.encode("utf-8")) > 50:
            outcomes.append((drug_id, "too_long"))
        elif name is None or name == "" or price is None or flag is None:
            outcomes.append((drug_id, "missing_value"))
        elif flag not in (0, 1):
            outcomes.append((drug_id, "bad_flag"))
        else:
            passing.append(row)
    copies = Counter(passing)
    versions = Counter(row[0] for row in copies)
    for row, n in copies.items():
        outcomes.append((row[0], "conflicting_key" if versions[row[0]] > 1 else "accepted"))
        outcomes.extend([(row[0], "duplicate_row")] * (n - 1))
    return Counter(outcomes)


@SETTINGS
@given(drug_rows)
def test_drug_load_matches_brute_force(spark, rows):
    store = Store.for_run(spark, "test_drug_load_property")
    df = spark.createDataFrame(rows, DRUG.schema).repartition(2)
    result = load_drugs(store, df)
    got = Counter((r["drug_id"], r["outcome"]) for r in result.report.collect())
    assert got == brute_force_drug_load(rows)
    assert result.accepted.count() + result.rejected.count() == len(rows)


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), unique=True, max_size=40), st.integers(1, 6), st.integers(0, 10**6))
def test_assign_ids_is_dense_ordered_and_independent_of_partitioning(spark, values, partitions, start):
    from rxspark.operators.keys import assign_ids

    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions)
    got = sorted((r["v"], r["id"]) for r in assign_ids(df, "id", ["v"], start, num_partitions=partitions).collect())
    assert got == [(v, start + i + 1) for i, v in enumerate(sorted(values))]
