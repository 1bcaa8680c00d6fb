"""Physical plans of the read-only jobs: no Python UDFs and no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rxspark import jobs

READ_ONLY_JOBS = [
    "check_required", "check_bounds", "check_primary_key", "check_foreign_keys", "check_subtype",
    "check_birth_number", "check_rx_flag", "check_unique_names", "namesake_report", "coverage_pair_conflicts",
    "membership_conflicts", "stock_guard", "coverage_guard", "stock_shortfall_by_pharmacy",
    "data_quality_summary", "resolve_drug_names", "resolve_purchase_keys", "pharmacies_stocking",
    "drugs_covered_by", "drugs_stocked", "purchases_containing", "stock_listing", "stock_by_drug",
    "insurer_avg_coverage", "drug_overview", "pharmacy_revenue", "purchase_details", "city_avg_price",
    "dispensing_log", "insurer_claim_totals", "unbillable_prescriptions", "stock_availability",
    "rx_only_audit", "monthly_pharmacy_revenue", "top_drugs_by_city", "uncovered_rx_drugs",
    "purchase_total_reconciliation", "approx_distinct_patients", "approx_total_quantiles", "approx_hot_drugs",
    "purchase_receipts", "patient_copayments", "uncovered_prescription_lines", "assign_ids", "coverage_history",
    "statements_at_sale_date",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _top_level_lists(arguments: str) -> int:
    depth, lists = 0, 0
    for ch in arguments:
        if ch in "([":
            if depth == 0 and ch == "[":
                lists += 1
            depth += 1
        elif ch in ")]":
            depth -= 1
    return lists


def windows_without_partitions(text: str) -> list[str]:
    """Window nodes of a formatted plan without a partition list: one task for all rows.

    A partitioned window lists its functions, partition keys and ordering; an
    unpartitioned one lists only its functions and ordering.
    """
    blocks = re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", text, flags=re.S)
    return [b for b in blocks if _top_level_lists(b) < 3]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_or_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in FORBIDDEN:
        assert marker not in text, f"{name} plans {marker}"
    assert not windows_without_partitions(text), f"{name} plans a window over all rows"


def test_unpartitioned_window_is_detected(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = jobs.stock_by_drug(spark, sf0001).withColumn("n", F.row_number().over(Window.orderBy("drug_name")))
    assert windows_without_partitions(plan_text(df))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.stock_by_drug(spark, sf0001))
    assert "ReadSchema: struct<drug_id:bigint,quantity:bigint>" in text
    assert "ReadSchema: struct<drug_id:bigint,drug_name:string>" in text
