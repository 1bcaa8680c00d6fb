"""Batches added to stored tables, rows with named parents, guarded chains of updates: expected rows written by hand.

All names and birth numbers are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rxspark.operators import cities, named_loads
from rxspark.operators.sales_batches import add_sales
from rxspark.operators.updates import guarded_coverage_updates
from rxspark.schema import COVERAGE, DRUG, INSURER, PHARMACY, PRESCRIPTION, PURCHASE, PURCHASE_ITEM, STOCK
from rxspark.sources.store import Store

DAY = datetime(2024, 1, 5, 9, 30)


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def purchase(key, total="10.00", pharmacy=1, at=DAY):
    return key, at, D(total), pharmacy, at


@pytest.fixture()
def catalog(spark):
    """Pharmacies 2 and 3 share a name, as do drugs 12 and 13, and insurers 22 and 23."""
    return {
        "pharmacy": frame(spark, PHARMACY, [(i, n, "O", "S 1", 61200, "Brno", "CZ")
                                            for i, n in ((1, "Slunce"), (2, "Zdraví"), (3, "Zdraví"))]),
        "drug": frame(spark, DRUG, [(i, n, D("5.00"), 0) for i, n in ((11, "Aspirin"), (12, "Ibuprofen"), (13, "Ibuprofen"))]),
        "stock": frame(spark, STOCK, [(1, 1, 11, 5), (2, 1, 12, 9)]),
        "insurer": frame(spark, INSURER, [(21, "První", "Brno"), (22, "Druhá", "Brno"), (23, "Druhá", "Praha")]),
    }


@pytest.fixture()
def add(spark, catalog):
    """Adds a batch to one store and returns its outcomes; `add.store` is the store."""
    store = Store.for_run(spark, "sales")

    def run(purchases, prescriptions=(), items=()):
        counts = add_sales(store, {
            "purchase": frame(spark, PURCHASE, purchases), "prescription": frame(spark, PRESCRIPTION, prescriptions),
            "purchase_item": frame(spark, PURCHASE_ITEM, items)}, catalog["pharmacy"], catalog["drug"], catalog["stock"])
        return {(r.table_name, r.outcome): r.rows for r in counts.collect()}

    run.store = store
    return run


def stored(store, name):
    return sorted(tuple(r)[0] for r in store.read(name).collect())


def test_batches_add_only_new_accepted_rows(add):
    first = [purchase(1), purchase(1), purchase(2), purchase(3, pharmacy=9), purchase(4), purchase(4, "11.00")]
    assert add(first, [(1, "800101/1234"), (3, "800101/1234"), (2, "x")], [(1, 1, 11, 5), (2, 1, 11, 6), (3, 3, 11, 1)]) == {
        ("purchase", "accepted"): 2, ("purchase", "duplicate_row"): 1, ("purchase", "unknown_parent"): 1,
        ("purchase", "conflicting_key"): 2,
        ("prescription", "accepted"): 1, ("prescription", "unknown_parent"): 1, ("prescription", "bad_pattern"): 1,
        ("purchase_item", "accepted"): 1, ("purchase_item", "insufficient_stock"): 1, ("purchase_item", "not_stocked"): 1}
    # The second batch sends purchase 1 again, changed, and its line; a new line refers to the stored purchase 2.
    assert add([purchase(1, "99.00"), purchase(5)], [(5, "800101/1234")], [(1, 1, 11, 5), (7, 2, 12, 1), (8, 5, 11, 1)]) == {
        ("purchase", "already_stored"): 1, ("purchase", "accepted"): 1, ("prescription", "accepted"): 1,
        ("purchase_item", "already_stored"): 1, ("purchase_item", "accepted"): 2}
    assert stored(add.store, "purchase") == [1, 2, 5]
    assert {r.purchase_id: r.total for r in add.store.read("purchase").collect()}[1] == D("10.00")
    assert stored(add.store, "purchase_item") == [1, 7, 8]


def test_adding_a_batch_again_changes_nothing(add):
    batch = [purchase(1), purchase(2)], [(1, "800101/1234")], [(1, 1, 11, 1)]
    add(*batch)
    before = {name: add.store.read(name).collect() for name in ("purchase", "prescription", "purchase_item")}
    assert set(add(*batch)) == {(name, "already_stored") for name in before}
    assert {name: add.store.read(name).collect() for name in before} == before


def test_failed_batch_leaves_stored_tables_as_they_were(spark, add, monkeypatch):
    add([purchase(1)], [], [(1, 1, 11, 1)])
    write_text = type(add.store._fs).write_text

    def fail(self, uri, text):
        raise OSError("the last step fails")

    monkeypatch.setattr(type(add.store._fs), "write_text", fail)
    with pytest.raises(OSError):
        add([purchase(2)], [], [(2, 2, 11, 1)])
    assert stored(add.store, "purchase") == stored(add.store, "purchase_item") == [1]
    monkeypatch.setattr(type(add.store._fs), "write_text", write_text)
    assert add([purchase(2)], [], [(2, 2, 11, 1)]) == {("purchase", "accepted"): 1, ("purchase_item", "accepted"): 1}


def test_append_that_fails_while_writing_adds_nothing(spark):
    store = Store.for_run(spark, "append")
    for name in "ab":
        store.write(name, spark.range(3))
    bad = spark.range(100).repartition(4).select(F.when(F.col("id") == 77, F.raise_error(F.lit("broken row"))).otherwise(
        F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken row"):
        store.append_together({"a": spark.range(5), "b": bad})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)
    store.append_together({"a": spark.range(5), "b": spark.range(2)})
    store.append("a", spark.range(1))
    assert (store.read("a").count(), store.read("b").count()) == (9, 5)


def outcomes(result):
    return sorted((r.row_key, r.outcome) for r in result.report.collect())


def test_rows_with_named_parents(spark, catalog):
    store, c = Store.for_run(spark, "named"), catalog
    rows = spark.createDataFrame(
        [(1, DAY, D(1), DAY, "Slunce"), (1, DAY, D(1), DAY, "Slunce"), (2, DAY, D(1), DAY, "Zdraví"), (3, DAY, D(1), DAY, "slunce"),
         (4, DAY, None, DAY, "Slunce"), (5, DAY, D(1), DAY, None)],
        "purchase_id bigint, purchased_at timestamp_ntz, total decimal(10,2), recorded_at timestamp_ntz, pharmacy_name string"
    ).withColumn("row_key", F.col("purchase_id"))
    loaded = named_loads.load_purchases_by_name(store, rows, c["pharmacy"])
    assert outcomes(loaded) == [(1, "accepted"), (1, "duplicate_row"), (2, "ambiguous_name"), (3, "unknown_name"),
                                (4, "missing_value"), (5, "unknown_name")]
    assert [tuple(r) for r in store.read("purchase").select("purchase_id", "pharmacy_id").collect()] == [(1, 1)]

    rows = spark.createDataFrame(
        [(1, "Slunce", "Aspirin", 4), (2, "Slunce", "Ibuprofen", 4), (3, "?", "Ibuprofen", 4), (4, "?", "Aspirin", 4),
         (5, "Slunce", "Aspirin", None)], "stock_id bigint, pharmacy_name string, drug_name string, quantity bigint"
    ).withColumn("row_key", F.col("stock_id"))
    assert outcomes(named_loads.load_stock_by_name(store, rows, c["pharmacy"], c["drug"])) == [
        (1, "accepted"), (2, "ambiguous_name"), (3, "ambiguous_name"), (4, "unknown_name"), (5, "missing_value")]

    rows = spark.createDataFrame(
        [(1, "První", "Aspirin", D(4)), (2, "Druhá", "?", D(4)), (3, "?", "?", D(4)), (4, "?", "Aspirin", D(4)),
         (5, "První", None, D(4)), (6, "První", "Aspirin", None)],
        "coverage_id bigint, insurer_name string, drug_name string, amount decimal(10,2)"
    ).withColumn("row_key", F.col("coverage_id"))
    assert outcomes(named_loads.load_coverage_by_name(store, rows, c["insurer"], c["drug"])) == [
        (1, "accepted"), (2, "ambiguous_name"), (3, "unknown_drug"), (4, "unknown_name"), (5, "unknown_drug"),
        (6, "missing_value")]
    assert [tuple(r) for r in store.read("coverage").collect()] == [(1, 21, 11, D("4.00"))]


def test_prescriptions_named_by_date_and_total(spark):
    """Purchase 1 is stored twice and counts once; purchases 2 and 3 cannot be told apart."""
    sales = frame(spark, PURCHASE, [purchase(1), purchase(1), purchase(2, "7.00"), purchase(3, "7.00")])
    rows = spark.createDataFrame(
        [(1, "800101/1234", DAY.date(), D("10.00")), (2, "800101/1234", DAY.date(), D("7.00")),
         (5, "800101/1234", date(2024, 1, 6), D("10.00")), (6, "bad", DAY.date(), D("10.00")), (7, "800101/1234", None, None)],
        "row_key bigint, birth_number string, purchase_date date, purchase_total decimal(10,2)")
    result = named_loads.load_prescriptions_by_sale(Store.for_run(spark, "named"), rows, sales)
    assert outcomes(result) == [(1, "accepted"), (2, "ambiguous_name"), (5, "unknown_name"), (6, "bad_pattern"),
                                (7, "unknown_name")]
    assert [tuple(r) for r in result.accepted.collect()] == [(1, "800101/1234")]


def test_each_update_sees_the_last_one_that_took_effect(spark, catalog):
    store = Store.for_run(spark, "coverage")
    store.write("coverage", frame(spark, COVERAGE, [(1, 21, 11, D(5)), (2, 21, 77, D(6)), (3, 21, None, D(7))]))
    stray = F.col("_drug_known").isNull()
    rows = guarded_coverage_updates(store, catalog["drug"], [
        (stray, {"amount": F.col("amount") + 1}),
        (F.col("coverage_id") <= 2, {"drug_id": F.when(F.col("coverage_id") == 1, 12).otherwise(99)}),
        (stray, {"drug_id": F.lit(11), "amount": F.col("amount") + 1}),
        (stray, {"amount": F.lit(0)}),
    ]).orderBy("update_no", "coverage_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, 2, 77, D(7), "ok", None, True), (1, 3, None, D(8), "ok", None, True),
        (2, 1, 12, D(5), "ok", None, False), (2, 2, 99, D(7), "unknown_drug", -20000, False),
        (3, 2, 11, D(8), "ok", None, True), (3, 3, 11, D(9), "ok", None, True)]
    assert sorted(tuple(r) for r in store.read("coverage").collect()) == [
        (1, 21, 11, D(5)), (2, 21, 11, D(8)), (3, 21, 11, D(9))]


def test_one_spelling_per_city(spark):
    given = [" Třebíč", "Třebíč", "TREBIC", "Trebic", "Brno", "brno", "Br no", "Třebíč ", None]
    rows = [(i, "L", "O", "S 1", 61200, city, "CZ") for i, city in enumerate(given)]
    store = Store.for_run(spark, "cities")
    result = cities.unify_city_names(store, frame(spark, PHARMACY, rows)).orderBy("pharmacy_id").collect()
    assert [r.clean_city for r in result] == ["Třebíč"] * 4 + ["brno", "brno", "Br no", "Třebíč", None]
    assert [r.changed for r in result] == [True, False, True, True, True, False, False, True, False]
    again = cities.unify_city_names(store, store.read("pharmacy")).collect()
    assert not any(r.changed for r in again)
