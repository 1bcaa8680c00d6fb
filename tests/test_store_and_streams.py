"""Stores that live long, streams on stores with a history, late rows, and files that differ."""

from __future__ import annotations

import time
from datetime import datetime
from decimal import Decimal

import pytest

from rxspark.operators.coverage_import import coverage_history
from rxspark.parallel import in_parallel
from rxspark.schema import COVERAGE, COVERAGE_FEED, DRUG, INSURER
from rxspark.sources.store import Store
from rxspark.sources.tables import SchemaMismatch, read_declared


def test_versions_go_on_after_a_million(spark):
    store = Store.for_run(spark, "test_versions")
    store.write("t", spark.range(1), version=999_999)
    for n in (2, 3):
        store.write("t", spark.range(n))
        assert store.read("t").count() == n
    assert store.versions("t") == [999_999, 1_000_000, 1_000_001]


def test_strict_reads_check_every_file(spark, tmp_path):
    good = spark.createDataFrame([(1, "a")], "id bigint, name string")
    others = {"lacks": good.select("id"), "extra": good.selectExpr("*", "1 AS more"),
              "type": good.selectExpr("CAST(id AS int) AS id", "name"), "same": good}
    for name, other in others.items():
        for order in ("ab", "ba"):
            folder = f"{tmp_path}/{name}{order}"
            for part, rows in zip(order, (good, other)):
                rows.coalesce(1).write.mode("append").parquet(f"{folder}/{part}")
            path = f"{folder}/*"
            if name == "same":
                assert read_declared(spark, path, good.schema).count() == 2
            else:
                with pytest.raises(SchemaMismatch):
                    read_declared(spark, path, good.schema)


def _tables(spark):
    drug = spark.createDataFrame([(1, "a", Decimal(9), 0), (2, "b", Decimal(9), 0)], DRUG.schema)
    insurer = spark.createDataFrame([(7, "x", "y")], INSURER.schema)
    coverage = spark.createDataFrame([(1, 7, 1, Decimal(5))], COVERAGE.schema)
    return drug, insurer, coverage


def _day(day: int) -> datetime:
    return datetime(2024, 1, day)


def test_a_higher_seq_sent_earlier_stays_in_force(spark):
    drug, insurer, _ = _tables(spark)
    feed = [(5, 7, 1, Decimal(6), _day(1)), (9, 7, 1, Decimal(8), _day(2)), (7, 7, 1, Decimal(7), _day(3)),
            (11, 7, 1, Decimal(4), _day(4)), (10, 7, 1, Decimal(3), _day(4))]
    got = coverage_history(spark.createDataFrame(feed, COVERAGE_FEED.schema), drug, insurer)
    assert sorted((r["seq"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in got.collect()) == [
        (5, 1, 2), (9, 2, 4), (11, 4, None)]


def test_the_first_error_is_raised_at_once():
    def fail():
        raise KeyError("first")

    started = time.monotonic()
    with pytest.raises(KeyError):
        in_parallel(fail, lambda: time.sleep(3))
    assert time.monotonic() - started < 2
