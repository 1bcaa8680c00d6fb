"""Patient keys, lines compared before they are loaded, forecasts and whole billing runs.

All names and birth numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from conftest import rows_of
from rxspark.operators.pseudonyms import pseudonymise
from rxspark.operators.reconcile import reconcile_intake
from rxspark.plans import billing, billing_run
from rxspark.plans.ordering import sales_forecast
from rxspark.schema import DRUG, PURCHASE, PURCHASE_ITEM
from rxspark.sources.store import Store
from rxspark.sources.tables import Tables


def test_patient_keys_are_keyed_digests_and_stay(spark, tmp_path):
    numbers = ["800101/1234", "8001011234", "905505/999", "wrong", "", "/"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "purchase_id int, birth_number string")
    vault = Store(spark, f"file://{tmp_path}/vault")
    first, again = (pseudonymise(Store.for_run(spark, "keys"), vault, {"prescription": rows})["prescription"] for _ in "ab")
    keys = [r.patient_key for r in first.orderBy("purchase_id").collect()]
    assert first.columns == ["purchase_id", "patient_key"]
    assert keys == [r.patient_key for r in again.orderBy("purchase_id").collect()]
    secret = bytes(b ^ 0x36 for b in vault.read("patient_secret").first().inside)
    assert keys == [hmac.new(secret, n.replace("/", "").encode(), hashlib.sha256).hexdigest() for n in numbers]
    other = pseudonymise(Store.for_run(spark, "keys"), Store(spark, f"file://{tmp_path}/other"), {"prescription": rows})
    assert not {r.patient_key for r in other["prescription"].collect()} & set(keys)


def test_incoming_lines_pair_off_with_stored_ones(spark):
    """Two purchases, two drugs and a few quantities, so that nearly every line has several partners."""
    rng = random.Random(9)
    at = datetime(2024, 3, 1, 10)
    sales = [(1, at, D("5.00"), 1, at), (1, at, D("5.00"), 1, at), (2, at, D("6.00"), 1, at), (3, at, D("7.00"), 1, at),
             (4, at, D("7.00"), 1, at)]
    drugs = [(1, "A", D(1), 0), (2, "B", D(1), 0), (3, "C", D(1), 0), (4, "C", D(1), 0)]
    stored = [(i, rng.choice([1, 2]), rng.choice([1, 2]), rng.choice([1, 2, 3, None])) for i in range(60)]
    stored += stored[:10] + [(0, *stored[0][1:3], 9)]
    intake = [(i, "1.3.2024", rng.choice(["5.00", "6.00", "7.00"]), rng.choice(["A", "B", "C", None]),
               rng.choice([1, 2, 3, 4, None]), at) for i in range(200)]
    held = defaultdict(list)
    for _, purchase, drug, quantity in set(stored):
        held[purchase, drug].append(quantity)
    found = {n: ({"5.00": 1, "6.00": 2}.get(total), {"A": 1, "B": 2}.get(name)) for n, _, total, name, *_ in intake}
    expected = {}
    for n, *_, quantity, _ in intake:
        if None in found[n]:
            expected[n] = "unresolved"
        elif quantity in held[found[n]]:
            held[found[n]].remove(quantity)
            expected[n] = "already_stored"
    for n, *_ in intake:
        if n not in expected:
            expected[n] = "other_quantity" if held[found[n]] else "new"
            del held[found[n]][:1]
    rows = reconcile_intake(
        spark.createDataFrame(intake, "intake_id bigint, purchase_date string, purchase_total string, drug_name string, "
                                      "quantity int, arrived_at timestamp_ntz"),
        *(spark.createDataFrame(r, s.schema) for r, s in ((sales, PURCHASE), (drugs, DRUG), (stored, PURCHASE_ITEM)))).collect()
    assert {r.intake_id: r.status for r in rows} == expected and len(rows) == len(intake)
    assert {r.intake_id: (r.purchase_id, r.drug_id) for r in rows} == found
    assert set(expected.values()) == {"unresolved", "already_stored", "other_quantity", "new"}


def test_forecast_ignores_later_sales(spark):
    start = datetime(2024, 1, 1, 23, 59)
    sales = [(i, start + timedelta(days=i), D(1), 7, start) for i in range(12)]
    lines = [(i, i, 5, 2) for i in range(12)] + [(20, 3, 5, -1), (20, 3, 5, -1), (21, 3, 6, None), (22, 3, None, 4)]
    rows = sales_forecast(spark.createDataFrame(sales, PURCHASE.schema), spark.createDataFrame(lines, PURCHASE_ITEM.schema),
                          "2024-01-01", "2024-01-10").collect()
    assert [tuple(r) for r in rows] == [(7, 5, pytest.approx(19 * 30 / 10))]


def test_billing_run_bills_accepted_rows_and_stays_in_force(spark, sf0001, monkeypatch):
    store, raw = Store.for_run(spark, "billing"), Tables(spark, sf0001)
    bills = rows_of(billing_run.load_and_bill(store, raw))
    run = billing_run.last_run(store)
    accepted = [run.read(name) for name in ("purchase", "prescription", "purchase_item", "drug", "coverage")]
    assert bills and bills == rows_of(billing.insurer_statements(billing.claimable_lines(*accepted, raw.membership)))
    assert run.read("purchase_item").count() < raw.purchase_item.count()

    def fail(*_):
        raise OSError("the export fails")

    monkeypatch.setattr(billing_run, "export_statements", fail)
    with pytest.raises(OSError):
        billing_run.load_and_bill(store, raw)
    assert billing_run.last_run(store).root == run.root
    assert rows_of(run.read("insurer_statements", fmt="csv", header="true", schema=billing.STATEMENT_SCHEMA).select(
        "insurer_id", "month", "drug_id", "units", "claimed")) == bills
