"""Joins by key keep the number of rows in a task, however well the rows compress."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rxspark.operators import checks, keys
from rxspark.plans import ordering
from rxspark.schema import SPECS
from test_plans import plan_text


@pytest.fixture
def sales(spark, monkeypatch):
    """1,000 purchases of two sale lines each, one task for every 200 rows."""
    monkeypatch.setattr(keys, "TASK_ROWS", 200, raising=False)
    day = datetime(2024, 1, 5)
    purchases = [(i, day, 1 + i % 2) for i in range(1000)]
    lines = [(i, i // 2, 7, 3) for i in range(2000)]
    return (spark.createDataFrame(purchases, "purchase_id bigint, purchased_at timestamp_ntz, pharmacy_id bigint"),
            spark.createDataFrame(lines, "item_id bigint, purchase_id bigint, drug_id bigint, quantity int"))


def test_forecast_joins_in_tasks_of_bounded_size(sales):
    forecast = ordering.sales_forecast(*sales, "2024-01-01", "2024-01-30")
    assert sorted(tuple(r) for r in forecast.collect()) == [(1, 7, 3000.0), (2, 7, 3000.0)]
    assert plan_text(forecast).count(", 10), REPARTITION_BY_NUM") >= 2


def test_references_are_checked_in_tasks_of_bounded_size(spark, sales):
    purchase, lines = sales
    tables = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    tables |= {"purchase": purchase, "purchase_item": lines.withColumn("purchase_id", F.col("purchase_id") + 500)}
    found = checks.check_foreign_keys(tables).where("table_name = 'purchase_item' AND column_name = 'purchase_id'")
    assert sorted(r["row_key"] for r in found.collect()) == list(range(1000, 2000))
    assert plan_text(found).count(", 15), REPARTITION_BY_NUM") >= 2
