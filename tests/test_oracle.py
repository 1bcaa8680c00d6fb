"""Each job against its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows_of, sql_rows
from rxspark import jobs
from rxspark.operators import checks, cities, coverage_import, guards, loads
from rxspark.operators import updates
from rxspark.plans import analytics, billing, dispensing, ordering, procedures
from rxspark.sources import maintenance

ORACLE = {
    "unify_city_names": cities.UNIFY_CITY_NAMES_SQL,
    "repeat_dispensing": dispensing.REPEAT_DISPENSING_SQL,
    "drugs_bought_together": dispensing.DRUGS_BOUGHT_TOGETHER_SQL,
    "reorder_list": ordering.REORDER_LIST_SQL,
    "stock_transfers": ordering.STOCK_TRANSFERS_SQL,
    "stock_alternatives": ordering.STOCK_ALTERNATIVES_SQL,
    "stock_request_by_name_audit": ordering.STOCK_REQUEST_BY_NAME_AUDIT_SQL,
    "stock_guard": guards.STOCK_GUARD_SQL,
    "coverage_guard": guards.COVERAGE_GUARD_SQL,
    "stock_shortfall_by_pharmacy": guards.STOCK_SHORTFALL_BY_PHARMACY_SQL,
    "check_required": checks.CHECK_REQUIRED_SQL,
    "check_bounds": checks.CHECK_BOUNDS_SQL,
    "check_primary_key": checks.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": checks.CHECK_FOREIGN_KEYS_SQL,
    "check_subtype": checks.CHECK_SUBTYPE_SQL,
    "check_birth_number": checks.CHECK_BIRTH_NUMBER_SQL,
    "check_rx_flag": checks.CHECK_RX_FLAG_SQL,
    "check_unique_names": checks.CHECK_UNIQUE_NAMES_SQL,
    "namesake_report": checks.NAMESAKE_REPORT_SQL,
    "coverage_pair_conflicts": checks.COVERAGE_PAIR_CONFLICTS_SQL,
    "membership_conflicts": checks.MEMBERSHIP_CONFLICTS_SQL,
    "purchase_details": procedures.PURCHASE_DETAILS_SQL,
    "purchase_receipts": procedures.PURCHASE_RECEIPTS_SQL,
    "city_avg_price": procedures.CITY_AVG_PRICE_SQL.format(extra_city=jobs.EXTRA_CITY),
    "dispensing_log": billing.DISPENSING_LOG_SQL,
    "insurer_statements": billing.INSURER_STATEMENTS_SQL,
    "insurer_claim_totals": billing.INSURER_CLAIM_TOTALS_SQL,
    "patient_copayments": billing.PATIENT_COPAYMENTS_SQL,
    "statements_at_sale_date": billing.STATEMENTS_AT_SALE_DATE_SQL,
    "uncovered_prescription_lines": billing.UNCOVERED_PRESCRIPTION_LINES_SQL,
    "unbillable_prescriptions": billing.UNBILLABLE_PRESCRIPTIONS_SQL,
    "rx_only_audit": billing.RX_ONLY_AUDIT_SQL,
    "stock_availability": billing.STOCK_AVAILABILITY_SQL,
    "monthly_pharmacy_revenue": analytics.MONTHLY_PHARMACY_REVENUE_SQL,
    "top_drugs_by_city": analytics.TOP_DRUGS_BY_CITY_SQL,
    "uncovered_rx_drugs": analytics.UNCOVERED_RX_DRUGS_SQL,
    "purchase_total_reconciliation": analytics.PURCHASE_TOTAL_RECONCILIATION_SQL,
    "late_purchase_quarantine": analytics.LATE_PURCHASE_QUARANTINE_SQL,
    "approx_hot_drugs": analytics.APPROX_HOT_DRUGS_SQL,
    "load_drugs": loads.LOAD_DRUGS_SQL,
    "load_insurers": loads.LOAD_INSURERS_SQL,
    "load_pharmacies": loads.LOAD_PHARMACIES_SQL,
    "load_purchases": loads.LOAD_PURCHASES_SQL,
    "load_prescriptions": loads.LOAD_PRESCRIPTIONS_SQL,
    "load_stock": loads.LOAD_STOCK_SQL,
    "load_purchase_items": loads.LOAD_PURCHASE_ITEMS_SQL,
    "load_coverage": loads.LOAD_COVERAGE_SQL,
    "full_reload": loads.FULL_RELOAD_SQL,
    "import_coverage": coverage_import.IMPORT_COVERAGE_SQL,
    "coverage_history": coverage_import.COVERAGE_HISTORY_SQL,
    "reset_tables": maintenance.RESET_TABLES_SQL,
    "append_rows": maintenance.APPEND_ROWS_SQL,
    "table_scan": maintenance.TABLE_SCAN_SQL,
    "city_snapshot_create": maintenance.CITY_SNAPSHOT_SQL.format(city=jobs.CITY),
    "rename_pharmacy": updates.RENAME_PHARMACY_SQL.format(old=jobs.RENAME_OLD, new=jobs.RENAME_NEW),
    "rename_sequence": updates.rename_sequence_sql(jobs.RENAMES),
    "rename_and_refresh": updates.RENAME_AND_REFRESH_SQL.format(city=jobs.CITY, old=jobs.RENAME_OLD,
                                                               new=jobs.RENAME_NEW),
    "guarded_item_update": updates.GUARDED_ITEM_UPDATE_SQL.format(drug_name=jobs.DRUG_NAME),
    "stream_coverage_import": coverage_import.IMPORT_COVERAGE_SQL,
    "data_quality_summary": checks.DATA_QUALITY_SUMMARY_SQL,
    "stream_item_guard": guards.STOCK_GUARD_SQL,
}


# Rules that the small tables happen not to break; hand-made rows test them elsewhere.
MAY_BE_EMPTY = {"check_rx_flag", "coverage_pair_conflicts"}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    actual = rows_of(getattr(jobs, name)(spark, data_dir))
    expected = sql_rows(data_dir, ORACLE[name])
    assert expected or name in MAY_BE_EMPTY, "the statement should find rows in these tables"
    assert_same_rows(actual, expected)
