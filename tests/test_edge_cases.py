"""Hand-built rows for the rules that the generated tables rarely or never break."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxspark.functions import birth_number_ok, number_text, parse_amount, parse_day_month_year
from rxspark.operators import checks, guards
from rxspark.plans import procedures
from rxspark.schema import COVERAGE, DRUG, PHARMACY, PURCHASE, PURCHASE_ITEM, STOCK


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


@pytest.fixture()
def seed(spark):
    """A small pharmacy world: two pharmacies, five drugs, three purchases.

    Names, owners and addresses are made up for the tests.
    """
    d = Decimal
    drug = frame(spark, DRUG, [
        (1, "Paralen", d("29.90"), 0), (2, "Aspirin", d("39.90"), 0), (3, "Strepsils", d("69.90"), 0),
        (4, "Ibuprofen", d("49.90"), 1), (5, "Xanax", d("159.90"), 1),
    ])
    pharmacy = frame(spark, PHARMACY, [
        (1, "Vaše lékárna", "Owner 1", "Kolejní 2", 61200, "Brno", "Česká republika"),
        (2, "Nejlepší lékárna", "Owner 2", "Božetěchova 2", 61200, "Brno", "Česká republika"),
    ])
    purchase = frame(spark, PURCHASE, [
        (1, datetime(2023, 2, 17), d("59.80"), 1, datetime(2023, 2, 17)),
        (2, datetime(2023, 2, 17), d("159.60"), 2, datetime(2023, 2, 17)),
        (3, datetime(2023, 2, 19), d("369.60"), 2, datetime(2023, 2, 19)),
    ])
    stock = frame(spark, STOCK, [(1, 1, 1, 50), (2, 1, 2, 30), (3, 1, 4, 10), (4, 2, 3, 20), (5, 2, 1, 30),
                                 (6, 2, 4, 100)])
    coverage = frame(spark, COVERAGE, [(1, 2, 1, d("15.00")), (2, 2, 2, d("20.00")), (3, 2, 3, d("20.00")),
                                       (4, 1, 5, d("15.00")), (5, 1, 1, d("10.00"))])
    items = frame(spark, PURCHASE_ITEM, [(1, 1, 1, 2), (2, 2, 1, 1), (3, 2, 4, 1), (4, 3, 3, 3)])
    return dict(drug=drug, pharmacy=pharmacy, purchase=purchase, stock=stock, coverage=coverage,
                purchase_item=items)


def test_stock_guard_statuses(spark, seed):
    lines = frame(spark, PURCHASE_ITEM, [
        (10, 1, 1, 50), (11, 1, 1, 0), (12, 1, 1, -1), (13, 1, 1, 51), (14, 1, 1, None),
        (15, 1, 5, 1), (16, 99, 1, 1), (17, 1, 99, 1), (18, None, 1, 1), (19, 1, 1, 50),
    ])
    got = {r["item_id"]: (r["status"], r["error_code"])
           for r in guards.stock_guard(lines, seed["purchase"], seed["stock"]).collect()}
    assert got[10] == ("ok", None) and got[11] == ("ok", None) and got[12] == ("ok", None)
    assert got[19] == ("ok", None), "stock is not decremented by earlier lines"
    assert got[13] == ("insufficient_stock", -20001)
    assert got[14] == ("ok", None)
    for item in (15, 16, 17, 18):
        assert got[item] == ("not_stocked", -20002)


def test_ambiguous_stock(spark, seed):
    stock = seed["stock"].unionByName(frame(spark, STOCK, [(7, 1, 1, 5)]))
    line = frame(spark, PURCHASE_ITEM, [(10, 1, 1, 1)])
    row = guards.stock_guard(line, seed["purchase"], stock).first()
    assert (row["status"], row["error_code"]) == ("ambiguous_stock", None)


def test_coverage_guard(spark, seed):
    rows = frame(spark, COVERAGE, [(10, 2, 99, Decimal("1")), (11, 2, None, Decimal("1")),
                                   (12, 99, 1, Decimal("1"))])
    got = {r[0]: (r[1], r[2]) for r in guards.coverage_guard(rows, seed["drug"]).collect()}
    assert got == {10: ("unknown_drug", -20000), 11: ("unknown_drug", -20000), 12: ("ok", None)}


def test_receipts_and_not_found(spark, seed):
    s = seed
    ids = spark.createDataFrame([(1,), (99,)], "purchase_id bigint")
    text = {(r[0], r[1]): r[2] for r in procedures.purchase_receipts(
        s["purchase"], s["purchase_item"], s["drug"], ids).collect()}
    assert text == {
        (1, 0): "Purchase with ID 1 has a total amount of 59.8",
        (1, 1): "  Paralen: 2",
        (99, 0): "Purchase with ID 99 not found",
    }


def test_city_average_counts_distinct_pairs(spark, seed):
    s = seed
    got = {r["city"]: r for r in procedures.city_avg_price(s["pharmacy"], s["stock"], s["drug"], ["Praha"]).collect()}
    assert got["Brno"]["drug_count"] == 4
    assert got["Brno"]["message"] == "Průměrná cena za lék: 47.4"
    assert got["Praha"]["drug_count"] == 0 and got["Praha"]["avg_price"] is None
    assert got["Praha"]["message"] == "Neexistují žádné léky ve městě Praha."
    repriced = s["drug"].withColumn("price", F.when(F.col("drug_id") == 2, Decimal("29.90")).otherwise(F.col("price")))
    brno = [r for r in procedures.city_avg_price(s["pharmacy"], s["stock"], repriced).collect() if r["city"] == "Brno"]
    assert brno[0]["message"] == "Průměrná cena za lék: 44.9"


def test_expressions(spark):
    # Birth numbers made up for the test: only their shape matters.
    df = spark.createDataFrame(
        [("123456789",), ("1234567890",), ("123456/789",), ("123456/7890",), ("12345/6789",),
         ("123456/78",), ("123456-7890",), ("12345678901",), ("123456789\n",)],
        "bn string",
    )
    ok = {r[0]: r[1] for r in df.select("bn", birth_number_ok("bn")).collect()}
    assert [ok[k] for k in ["123456789", "1234567890", "123456/789", "123456/7890"]] == [True] * 4
    assert not any(ok[k] for k in ["12345/6789", "123456/78", "123456-7890", "12345678901", "123456789\n"])
    dates = spark.createDataFrame([("5.3.2021",), ("31.02.2021",), ("2021-03-05",), (" 5.3.2021",)], "t string")
    parsed = [r[0] for r in dates.select(parse_day_month_year("t")).collect()]
    assert str(parsed[0]) == "2021-03-05" and parsed[1:] == [None, None, None]
    amounts = spark.createDataFrame([("159.6",), ("159,60",), ("-3",), ("1.005",)], "t string")
    assert [r[0] for r in amounts.select(parse_amount("t")).collect()] == [Decimal("159.60"), None,
                                                                          Decimal("-3.00"), None]
    money = spark.createDataFrame([(Decimal("59.80"),), (Decimal("100.00"),), (Decimal("-0.50"),), (None,)],
                                  "m decimal(10,2)")
    assert [r[0] for r in money.select(number_text("m")).collect()] == ["59.8", "100", "-0.5", None]


def test_check_bounds_counts_bytes(spark):
    drugs = frame(spark, DRUG, [(1, "č" * 26, Decimal("1"), 0), (2, "č" * 25, Decimal("1"), 12)])
    t = {"drug": drugs}
    for name in ("insurer", "pharmacy", "prescription", "purchase_item", "stock"):
        from rxspark.schema import SPECS

        t[name] = spark.createDataFrame([], SPECS[name].schema)
    got = sorted(tuple(r) for r in checks.check_bounds(t).collect())
    assert got == [("drug", 1, "drug_name"), ("drug", 2, "rx_only")]
    assert [tuple(r) for r in checks.check_rx_flag(drugs).collect()] == [(2, 12)]


def test_first_version_seed_rejects_two_lines(spark, seed):
    """Without the second pharmacy's Paralen stock, two of five lines are not stocked."""
    from rxspark.operators.loads import load_purchase_items
    from rxspark.sources.store import Store

    stock = seed["stock"].where(F.col("stock_id") != 5)
    items = seed["purchase_item"].unionByName(frame(spark, PURCHASE_ITEM, [(5, 2, 2, 2)]))
    result = load_purchase_items(Store.for_run(spark, "test_first_seed"), items, seed["purchase"], stock,
                                 seed["drug"])
    got = {r["item_id"]: (r["outcome"], r["error_code"]) for r in result.report.collect()}
    assert got == {1: ("accepted", None), 2: ("not_stocked", -20002), 3: ("accepted", None),
                   4: ("accepted", None), 5: ("not_stocked", -20002)}
    assert result.accepted.count() == 3


def test_snapshot_is_stale_until_refreshed(spark, seed):
    from rxspark.operators.updates import rename_pharmacy
    from rxspark.sources.maintenance import Snapshot, city_pharmacies
    from rxspark.sources.store import Store

    store = Store.for_run(spark, "test_snapshot")
    store.write("pharmacy", seed["pharmacy"])
    snapshot = Snapshot(store, "brno", lambda: city_pharmacies(store.read("pharmacy"), "Brno"))
    assert sorted(r[0] for r in snapshot.create().collect()) == ["Nejlepší lékárna", "Vaše lékárna"]
    rename_pharmacy(store, store.read("pharmacy"), "Vaše lékárna", "Přírodní lékárna")
    assert sorted(r[0] for r in snapshot.read().collect()) == ["Nejlepší lékárna", "Vaše lékárna"]
    assert sorted(r[0] for r in snapshot.refresh().collect()) == ["Nejlepší lékárna", "Přírodní lékárna"]


def test_guarded_update_fires_only_on_watched_columns(spark, seed):
    from rxspark.operators.updates import guarded_item_update
    from rxspark.sources.store import Store

    s = seed
    store = Store.for_run(spark, "test_guarded_update")
    too_many = guarded_item_update(store, s["purchase_item"], s["purchase"], s["stock"], s["drug"],
                                   F.col("item_id") == 1, {"quantity": F.lit(51)}).collect()
    assert [(r["outcome"], r["applied"]) for r in too_many] == [("insufficient_stock", False)]
    assert not store.exists("purchase_item")
    other_drug = guarded_item_update(store, s["purchase_item"], s["purchase"], s["stock"], s["drug"],
                                     F.col("item_id") == 1, {"drug_id": F.lit(5)}).collect()
    assert [(r["outcome"], r["applied"]) for r in other_drug] == [("ok", True)]
    assert store.read("purchase_item").where("item_id = 1").first()["drug_id"] == 5


def test_strict_load_writes_nothing_when_a_row_fails(spark, seed):
    from rxspark.operators.loads import load_drugs
    from rxspark.sources.store import Store

    store = Store.for_run(spark, "test_strict_load")
    bad = seed["drug"].unionByName(frame(spark, DRUG, [(9, "", Decimal("1.00"), 0)]))
    result = load_drugs(store, bad, strict=True)
    assert not store.exists("drug") and not store.exists("drug_rejected")
    assert {r["drug_id"]: r["outcome"] for r in result.report.collect()}[9] == "missing_value"
    assert result.accepted.count() == 0
    assert load_drugs(store, seed["drug"], strict=True).accepted.count() == 5


def test_session_sizing():
    from rxspark.session import CLUSTER_CONF, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 2**40) == 40960
    assert shuffle_partitions_for(1) == 1
    assert CLUSTER_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
