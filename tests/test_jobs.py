"""Jobs whose results are open in part (new keys, estimates), checked by their laws."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, normalize, rows_of, sql_rows
from rxspark import jobs
from rxspark.operators import coverage_import
from rxspark.operators.keys import assign_ids, number_within_groups
from rxspark.operators.loads import full_reload
from rxspark.sources.store import Store
from rxspark.sources.tables import SchemaMismatch, Tables


def test_table_scan_refuses_other_types(spark, sf0001, tmp_path):
    raw = pd.read_parquet(os.path.join(sf0001, "purchase_item.parquet"))
    raw["quantity"] = raw["quantity"].astype("float64")
    folder = tmp_path / "tables"
    folder.mkdir()
    raw.to_parquet(folder / "purchase_item.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.table_scan(spark, str(folder))


def test_assign_ids_laws_and_partition_independence(spark, sf001):
    t = Tables(spark, sf001)
    start = t.purchase_item.agg(F.max("item_id")).first()[0]
    ids = t.line_intake.select("intake_id")
    a = assign_ids(ids, "item_id", ["intake_id"], start).toPandas().sort_values("intake_id")
    b = assign_ids(ids.repartition(5), "item_id", ["intake_id"], start, num_partitions=3).toPandas()
    b = b.sort_values("intake_id")
    assert len(a) == t.line_intake.count()
    assert a["item_id"].is_unique and (a["item_id"] > start).all()
    assert a["item_id"].is_monotonic_increasing
    assert list(a["item_id"]) == list(b["item_id"])


def test_numbering_within_groups_matches_a_window(spark, sf001):
    items = Tables(spark, sf001).purchase_item
    got = number_within_groups(items, ["purchase_id"], ["item_id", "quantity", "drug_id"], "n", num_partitions=7)
    from pyspark.sql import Window

    w = Window.partitionBy("purchase_id").orderBy("item_id", "quantity", "drug_id")
    expected = items.withColumn("n", F.row_number().over(w).cast("int"))
    assert_same_rows(rows_of(got), rows_of(expected))


def _coverage_rows(df, original_max):
    """Coverage rows with keys of added rows blanked, plus those keys."""
    rows, added = [], []
    for r in df.collect():
        key = r["coverage_id"]
        if key > original_max:
            added.append(key)
            key = None
        rows.append((key, r["insurer_id"], r["drug_id"], normalize(r["amount"])))
    return sorted(rows, key=repr), added


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_import_coverage_upserts_and_is_idempotent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    original_max = t.coverage.agg(F.max("coverage_id")).first()[0]
    store = Store.for_run(spark, "test_import_coverage")
    first = coverage_import.import_coverage(store, t.coverage_feed, t.coverage, t.drug, t.insurer)
    rows, added = _coverage_rows(first, original_max)
    assert len(added) == len(set(added))
    assert_same_rows(rows_of(first), sql_rows(data_dir, coverage_import.IMPORT_COVERAGE_SQL))
    again = coverage_import.import_coverage(store, t.coverage_feed, store.read("coverage"), t.drug, t.insurer)
    assert_same_rows(rows_of(again), rows_of(first))


def _split(source: str, out_dir, parts: int) -> list[str]:
    """Write a table as `parts` files in row order; returns the file paths."""
    raw = pq.read_table(source)
    paths = []
    size = math.ceil(raw.num_rows / parts)
    for i in range(parts):
        path = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(raw.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(source: str, folder, parts: int, first: int):
    """Split `source` into `parts` files and put the first `first` of them into `folder`."""
    staging = folder.parent / (folder.name + "-staging")
    staging.mkdir()
    folder.mkdir()
    files = _split(source, staging, parts)
    for f in files[:first]:
        os.link(f, folder / f.name)
    return files[first:]


def _release(files, folder) -> None:
    for f in files:
        os.link(f, folder / f.name)


def test_full_reload_counts(spark, odd):
    t = Tables(spark, odd)
    store = Store.for_run(spark, "test_full_reload")
    got = {(r[0], r[1]): r[2] for r in full_reload(store, t).collect()}
    for name in ("drug", "insurer", "pharmacy", "purchase", "prescription", "purchase_item", "stock", "coverage"):
        assert sum(v for (table, _), v in got.items() if table == name) == t[name].count()
    drugs = {}
    for r in jobs.load_drugs(spark, odd).groupBy("outcome").count().collect():
        drugs[r[0]] = r[1]
    assert {o: v for (table, o), v in got.items() if table == "drug"} == drugs
    stored_items = store.read("purchase_item")
    accepted_stock = store.read("stock")
    assert stored_items.count() == got[("purchase_item", "accepted")]
    assert accepted_stock.count() == got[("stock", "accepted")]


def test_approximations_within_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    est = {r[0]: r[1] for r in jobs.approx_distinct_patients(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in t.membership.groupBy("insurer_id").agg(
        F.countDistinct(F.translate("birth_number", "/", ""))).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    purchases = t.purchase.distinct().where(F.col("total").isNotNull() & F.col("pharmacy_id").isNotNull())
    totals = purchases.toPandas().groupby("pharmacy_id")["total"].apply(lambda s: sorted(s))
    for r in jobs.approx_total_quantiles(spark, sf001).collect():
        values = totals[r["pharmacy_id"]]
        n = len(values)
        assert r["purchases"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= slack
    shares = {r[0]: r[1] for r in jobs.approx_hot_drugs(spark, sf001).collect()}
    lines = t.purchase_item.count()
    exact_shares = {r[0]: r[1] / lines for r in t.purchase_item.groupBy("drug_id").count().collect()
                    if r[0] is not None}
    assert {k for k, v in exact_shares.items() if v >= 0.01} <= shares.keys()
    assert all(exact_shares[k] >= 0.009 and abs(v - exact_shares[k]) <= 0.05 * exact_shares[k]
               for k, v in shares.items())


def test_city_avg_price_against_python(spark, sf001):
    t = Tables(spark, sf001)
    ph = t.pharmacy.toPandas()
    st = t.stock.toPandas()
    dr = t.drug.toPandas()
    pairs = st.merge(ph[["pharmacy_id", "city"]], on="pharmacy_id").merge(dr[["drug_id", "price"]], on="drug_id")
    pairs = pairs[["city", "drug_id", "price"]].drop_duplicates()
    got = {r["city"]: r for r in jobs.city_avg_price(spark, sf001).collect()}
    assert set(got) == set(ph["city"]) | {jobs.EXTRA_CITY}
    for city, group in pairs.groupby("city"):
        prices = list(group["price"])
        assert got[city]["drug_count"] == len(prices)
        if any(p is None for p in prices):
            assert got[city]["avg_price"] is None
            continue
        mean = sum(prices, Decimal(0)) / len(prices)
        assert got[city]["avg_price"] == pytest.approx(float(mean))
        assert got[city]["message"].startswith("Průměrná cena za lék: ")
        assert Decimal(got[city]["message"].split(": ")[1]) == mean.quantize(Decimal("1e-20"))
    assert got[jobs.EXTRA_CITY]["drug_count"] == 0
    assert got[jobs.EXTRA_CITY]["message"] == f"Neexistují žádné léky ve městě {jobs.EXTRA_CITY}."


def test_coverage_feed_from_csv(spark, sf001, tmp_path):
    """A feed delivered as CSV with a header imports exactly like the Parquet one."""
    from rxspark.schema import COVERAGE_FEED
    from rxspark.sources.tables import CSV_TIMESTAMP_FORMAT, read_declared

    t = Tables(spark, sf001)
    csv_dir = str(tmp_path / "feed_csv")
    t.coverage_feed.write.option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(csv_dir)
    feed = read_declared(spark, csv_dir, COVERAGE_FEED.schema, fmt="csv")
    assert_same_rows(rows_of(feed), rows_of(t.coverage_feed))
    a = coverage_import.import_coverage(Store.for_run(spark, "test_csv_feed"), feed, t.coverage, t.drug, t.insurer)
    b = coverage_import.import_coverage(Store.for_run(spark, "test_parquet_feed"), t.coverage_feed, t.coverage,
                                        t.drug, t.insurer)
    assert_same_rows(rows_of(a), rows_of(b))


def test_numbering_splits_a_hot_group(spark):
    """One group with most of the rows is numbered across several range partitions."""
    from pyspark.sql import Window

    hot = spark.range(6000).select(F.lit(1).cast("bigint").alias("g"), F.col("id").alias("k"))
    rest = spark.range(600).select((F.col("id") % 30 + 2).alias("g"), F.col("id").alias("k"))
    rows = hot.unionByName(rest)
    from rxspark.operators import keys

    ranked = keys._ranked(rows, [F.col("g"), F.col("k")], 8)
    assert ranked.where("g = 1").select("_part").distinct().count() > 1
    got = number_within_groups(rows, ["g"], ["k"], "n", num_partitions=8)
    expected = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("int"))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from rxspark.__main__ import job_names, main

    assert "stock_by_drug" in job_names() and "full_reload" in job_names()
    out = str(tmp_path / "stocked")
    main(["drugs_stocked", sf0001, "--output", out])
    assert_same_rows(rows_of(spark.read.parquet(out)), rows_of(jobs.drugs_stocked(spark, sf0001)))


def test_as_of_join_against_brute_force(spark):
    """Latest right row at or before each left row, with one hot key spread over partitions."""
    import random
    from datetime import datetime, timedelta

    from rxspark.operators.keys import as_of_join

    rng = random.Random(7)
    base = datetime(2024, 1, 1)
    right_rows = [(1 if i < 300 else rng.randint(2, 6), base + timedelta(minutes=rng.randint(0, 5000)), i,
                   float(i)) for i in range(400)]
    left_rows = [(i, 1 if i < 2000 else rng.choice([2, 3, 4, 5, 6, 7, None]),
                  base + timedelta(minutes=rng.randint(0, 5000))) for i in range(2600)]
    right = spark.createDataFrame(right_rows, "k bigint, t timestamp_ntz, seq bigint, v double")
    left = spark.createDataFrame(left_rows, "id bigint, k bigint, at timestamp_ntz")
    got = {r["id"]: r["v"] for r in as_of_join(left, right, ["k"], "at", "t", ["v"], tie=["seq"],
                                                 num_partitions=8).collect()}
    assert len(got) == len(left_rows)
    for i, k, at in left_rows:
        candidates = [(t, seq, v) for kk, t, seq, v in right_rows if kk == k and k is not None and t <= at]
        assert got[i] == (max(candidates)[2] if candidates else None)
