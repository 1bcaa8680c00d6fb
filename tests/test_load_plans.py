"""Loads judge each row once and move no more rows between tasks than that takes."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from rxspark.operators import loads
from rxspark.operators.named_loads import load_purchases_by_name
from rxspark.schema import PURCHASE_ITEM
from rxspark.sources.store import Store
from test_plans import plan_text

# Made up: an equal row sent twice, two versions of key 2, of a missing key and of key 3, where one fails a rule.
LINES = [(1, 7, 5, 2), (1, 7, 5, 2), (2, 7, 5, 2), (2, 7, 5, 3), (None, 7, 5, 1), (None, 8, 5, 1), (3, 7, 5, 4), (3, 7, 5, None),
         (4, None, None, 1)]


def judged(spark):
    rows = spark.createDataFrame(LINES, PURCHASE_ITEM.schema)
    return loads.judge(PURCHASE_ITEM, rows, [("missing_value", F.col("quantity").isNull(), None)])


def test_shared_keys_are_found_also_where_missing(spark):
    found = {(r.item_id, r.purchase_id, r.quantity): (r.outcome, r.copies) for r in judged(spark).collect()}
    assert found == {
        (1, 7, 2): ("accepted", 2), (2, 7, 2): ("conflicting_key", 1), (2, 7, 3): ("conflicting_key", 1),
        (None, 7, 1): ("conflicting_key", 1), (None, 8, 1): ("conflicting_key", 1), (3, 7, 4): ("accepted", 1),
        (3, 7, None): ("missing_value", 1), (4, None, 1): ("accepted", 1)}


def test_few_shared_keys_do_not_shuffle_the_rows(spark):
    plan = plan_text(judged(spark))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_many_shared_keys_are_not_broadcast(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10")
    try:
        plan = plan_text(judged(spark))
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_report_reads_the_written_rows(spark):
    store = Store.for_run(spark, "test_report")
    lines = spark.createDataFrame(LINES, PURCHASE_ITEM.schema)
    rules = [("missing_value", F.col("quantity").isNull(), None)]
    report = loads.validated_load(store, PURCHASE_ITEM, lines, rules).report
    assert sorted((r.item_id or 0, r.outcome) for r in report.collect()) == [
        (0, "conflicting_key"), (0, "conflicting_key"), (1, "accepted"), (1, "duplicate_row"), (2, "conflicting_key"),
        (2, "conflicting_key"), (3, "accepted"), (3, "missing_value"), (4, "accepted")]
    assert "Join" not in plan_text(report) and "Existing" not in plan_text(report)


def test_report_names_accepted_rows_by_a_carried_column(spark):
    lines = spark.createDataFrame(LINES, PURCHASE_ITEM.schema).withColumn("row_key", F.col("item_id") + 100)
    result = loads.validated_load(Store.for_run(spark, "test_carried"), PURCHASE_ITEM, lines,
                                  [("missing_value", F.col("quantity").isNull(), None)], ("row_key",), carry=("row_key",))
    assert sorted(r.row_key for r in result.report.where("outcome = 'accepted'").collect()) == [101, 103, 104]
    assert "row_key" not in result.accepted.columns


def test_purchases_by_pharmacy_name_are_reported_without_another_shuffle(spark):
    day, total = datetime(2024, 1, 5), Decimal("1.00")
    named = [(1, day, total, day, "Lékárna", 11), (1, day, total, day, "Lékárna", 11), (2, day, total, day, "Lékárna", 12),
             (2, day, None, day, "Lékárna", 13), (3, day, total, day, None, 14), (4, day, total, day, "lékárna", 15)]
    rows = spark.createDataFrame(named, "purchase_id bigint, purchased_at timestamp_ntz, total decimal(10,2), "
                                        "recorded_at timestamp_ntz, pharmacy_name string, row_key bigint")
    pharmacy = spark.createDataFrame([(7, "Lékárna")], "pharmacy_id bigint, pharmacy_name string")
    report = load_purchases_by_name(Store.for_run(spark, "test_named"), rows, pharmacy).report
    assert sorted((r.row_key, r.outcome) for r in report.collect()) == [
        (11, "accepted"), (11, "duplicate_row"), (12, "accepted"), (13, "missing_value"), (14, "unknown_name"),
        (15, "unknown_name")]
    assert "hashpartitioning" not in plan_text(report)
