"""Runnable jobs: each reads a table folder and returns its result as a DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` holds one Parquet dataset
per table (`drug.parquet`, `purchase_item.parquet`, ...). Jobs that write keep
their tables in a fresh versioned store inside the cluster's shared folder
(`spark.checkpoint.dir`) and return what they wrote, as read back.

Report parameters default to the standard questions asked of the data: the
common painkiller, one regional insurer, the hospital city and its hospital
dispensary. Pass other values as keyword arguments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.operators import checks, guards, lookup
from rxspark.operators.cities import unify_city_names as unify_cities
from rxspark.operators.coverage_import import coverage_history as feed_history
from rxspark.operators.coverage_import import import_coverage as upsert_feed
from rxspark.operators.keys import assign_ids as add_ids
from rxspark.operators.loads import (
    full_reload as reload_all,
    load_coverage as coverage_load,
    load_drugs as drug_load,
    load_insurers as insurer_load,
    load_pharmacies as pharmacy_load,
    load_prescriptions as prescription_load,
    load_purchase_items as item_load,
    load_purchases as purchase_load,
    load_stock as stock_load,
)
from rxspark.operators.pseudonyms import pseudonymise
from rxspark.operators.reconcile import reconcile_intake
from rxspark.operators.updates import guarded_coverage_updates, guarded_item_update as update_items
from rxspark.operators.updates import rename_pharmacy as rename, rename_sequence as renames
from rxspark.plans import analytics, billing, billing_run, dispensing, ordering, procedures, reports
from rxspark.schema import SPECS, STOCK
from rxspark.sources.maintenance import Snapshot, append_rows as append, city_pharmacies, reset_tables as reset
from rxspark.sources.store import Store, shared_dir
from rxspark.sources.tables import Tables, read_declared, table_path
from rxspark.streaming import runners as streams

# Standard parameters of the packaged reports.
DRUG_NAME = "Tepluvan 500 mg tbl. 20 ks"
INSURER_NAME = "Luční zdravotní pojišťovna"
CITY = "Hradov"
EXTRA_CITY = "Neznámov"
RENAME_OLD = "Nemocniční výdejna léčiv"
RENAME_NEW = "Farmacie Jitřenka"
REVENUE_THRESHOLD = Decimal("100")
# Pharmacy renames applied in this order, each to the names left by the previous ones.
RENAMES = (
    ("Zdravíčko", "Zdravíčko Plus"),
    ("Zdravíčko Plus", "Medika Plus"),
    ("Medika Plus", "Bylinka"),
    ("Nemocniční výdejna léčiv", "Farmacie Jitřenka"),
    ("Bylinka", "Apatyka Nova"),
)


def _t(spark: SparkSession, data_dir: str, strict: bool = False) -> Tables:
    return Tables(spark, data_dir, strict=strict)


# ---- scans and table maintenance -------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str, table: str = "purchase_item") -> DataFrame:
    """All rows of a table read with its declared schema; fails on a schema mismatch."""
    return read_declared(spark, table_path(data_dir, table), SPECS[table].schema, strict=True)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the eight tables in a fresh store, with their row counts."""
    return reset(Store.for_run(spark, "reset_tables"), _t(spark, data_dir, strict=True))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock appended to a stored copy of itself with columns in another order."""
    store = Store.for_run(spark, "append_rows")
    stock = _t(spark, data_dir, strict=True).stock
    store.write("stock", stock)
    batch = stock.select("quantity", "drug_id", "pharmacy_id", "stock_id")
    return append(store, "stock", batch).select(*STOCK.columns)


# ---- integrity checks and guards -------------------------------------------------


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or '' for text) in the required columns of the eight tables."""
    return checks.check_required(_t(spark, data_dir))


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text over its byte limit and integers with more digits than their column allows."""
    return checks.check_bounds(_t(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by several rows, and null keys, per table."""
    return checks.check_primary_key(_t(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key, on the eight references."""
    return checks.check_foreign_keys(_t(spark, data_dir))


def check_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions without their purchase, and purchases with several prescriptions."""
    t = _t(spark, data_dir)
    return checks.check_subtype(t.prescription, t.purchase)


def check_birth_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions whose birth number does not have the required shape."""
    return checks.check_birth_number(_t(spark, data_dir).prescription)


def check_rx_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs whose prescription flag is set but neither 0 nor 1."""
    return checks.check_rx_flag(_t(spark, data_dir).drug)


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pharmacies whose exact name another pharmacy row shares (an opt-in rule)."""
    return checks.check_unique_names(_t(spark, data_dir).pharmacy)


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug, pharmacy and insurer names held by several rows, which make lookups by name ambiguous."""
    t = _t(spark, data_dir)
    return checks.namesake_report(t.drug, t.pharmacy, t.insurer)


def coverage_pair_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(insurer, drug) pairs listed in several coverage rows, with their distinct amounts."""
    return checks.coverage_pair_conflicts(_t(spark, data_dir).coverage)


def membership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients listed with more than one insurer."""
    return checks.membership_conflicts(_t(spark, data_dir).membership)


def stock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line judged against the selling pharmacy's stock of the drug."""
    t = _t(spark, data_dir)
    return guards.stock_guard(t.purchase_item, t.purchase, t.stock)


def coverage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coverage row, rejected when its drug is null or unknown."""
    t = _t(spark, data_dir)
    return guards.coverage_guard(t.coverage, t.drug)


def stock_shortfall_by_pharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selling pharmacy, sale lines per stock guard status."""
    t = _t(spark, data_dir)
    return guards.stock_shortfall_by_pharmacy(guards.judge_lines(t.purchase_item, t.purchase, t.stock))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table and rule across every check and guard."""
    t = _t(spark, data_dir)
    return checks.data_quality_summary(
        t,
        guards.stock_guard(t.purchase_item, t.purchase, t.stock),
        guards.coverage_guard(t.coverage, t.drug),
    )


# ---- validated loads --------------------------------------------------------------


def load_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the drug catalog into a fresh store; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    return drug_load(Store.for_run(spark, "load_drugs"), t.drug).report.select("drug_id", "outcome")


def load_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of insurers into a fresh store; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    return insurer_load(Store.for_run(spark, "load_insurers"), t.insurer).report.select("insurer_id", "outcome")


def load_pharmacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of pharmacies into a fresh store; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = pharmacy_load(Store.for_run(spark, "load_pharmacies"), t.pharmacy)
    return result.report.select("pharmacy_id", "outcome")


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of purchases, checked against pharmacies; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = purchase_load(Store.for_run(spark, "load_purchases"), t.purchase, t.pharmacy)
    return result.report.select("purchase_id", "outcome")


def load_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of prescriptions, checked against purchases; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = prescription_load(Store.for_run(spark, "load_prescriptions"), t.prescription, t.purchase)
    return result.report.select("purchase_id", "birth_number", "outcome")


def load_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of stock rows, checked against pharmacies and drugs; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = stock_load(Store.for_run(spark, "load_stock"), t.stock, t.pharmacy, t.drug)
    return result.report.select("stock_id", "outcome")


def load_purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded load of sale lines against stock, with the row rules; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = item_load(Store.for_run(spark, "load_purchase_items"), t.purchase_item, t.purchase, t.stock, t.drug)
    return result.report.select("item_id", "outcome", "error_code")


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded load of insurer contributions, rejecting unknown drugs; one outcome per input row."""
    t = _t(spark, data_dir, strict=True)
    result = coverage_load(Store.for_run(spark, "load_coverage"), t.coverage, t.drug, t.insurer)
    return result.report.select("coverage_id", "outcome", "error_code")


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight validated loads into a fresh store, parents first; rows per outcome."""
    return reload_all(Store.for_run(spark, "full_reload"), _t(spark, data_dir, strict=True))


def load_lines_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-keyed sale lines resolved, guarded and keyed, appended to a stored copy of the lines."""
    t = _t(spark, data_dir, strict=True)
    store = Store.for_run(spark, "load_lines_by_name")
    store.write("purchase_item", t.purchase_item)
    return lookup.load_lines_by_name(store, t.line_intake, t.purchase, t.drug, t.stock,
                                     store.read("purchase_item"))


def resolve_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incoming drug name with its number of matches and its code when unique."""
    t = _t(spark, data_dir)
    return lookup.resolve_drug_names(t.line_intake, t.drug)


def resolve_purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming line's parsed date and total and the purchase they name."""
    t = _t(spark, data_dir)
    return lookup.resolve_purchase_keys(t.line_intake, t.purchase)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New item_ids for the incoming lines, above the stored ones, in intake order."""
    t = _t(spark, data_dir)
    start = t.purchase_item.agg(F.max("item_id")).first()[0] or 0
    return add_ids(t.line_intake.select("intake_id"), "item_id", ["intake_id"], start)


def import_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contribution feed upserted into coverage in a fresh store; returns the new coverage."""
    t = _t(spark, data_dir, strict=True)
    store = Store.for_run(spark, "import_coverage")
    return upsert_feed(store, t.coverage_feed, t.coverage, t.drug, t.insurer)


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each (insurer, drug) contribution of the feed held."""
    t = _t(spark, data_dir)
    return feed_history(t.coverage_feed, t.drug, t.insurer)


# ---- updates and snapshots ----------------------------------------------------------


def city_snapshot_create(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """A stored snapshot of the pharmacies of one city, as read back."""
    store = Store.for_run(spark, "city_snapshot_create")
    pharmacy = _t(spark, data_dir).pharmacy
    return Snapshot(store, "city_pharmacies", lambda: city_pharmacies(pharmacy, city)).create()


def rename_pharmacy(spark: SparkSession, data_dir: str, old: str = RENAME_OLD,
                    new: str = RENAME_NEW) -> DataFrame:
    """The pharmacy table with one name changed, written as a new version."""
    store = Store.for_run(spark, "rename_pharmacy")
    store.write("pharmacy", _t(spark, data_dir).pharmacy)
    return rename(store, store.read("pharmacy"), old, new)


def rename_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pharmacy names after an ordered list of renames, written as a new version."""
    store = Store.for_run(spark, "rename_sequence")
    store.write("pharmacy", _t(spark, data_dir).pharmacy)
    return renames(store, store.read("pharmacy"), RENAMES).select("pharmacy_id", "pharmacy_name")


def rename_and_refresh(spark: SparkSession, data_dir: str, city: str = CITY, old: str = RENAME_OLD,
                       new: str = RENAME_NEW) -> DataFrame:
    """Snapshot a city, rename a pharmacy, then read the snapshot before and after a refresh."""
    store = Store.for_run(spark, "rename_and_refresh")
    store.write("pharmacy", _t(spark, data_dir).pharmacy)
    snapshot = Snapshot(store, "city_pharmacies", lambda: city_pharmacies(store.read("pharmacy"), city))
    snapshot.create()
    rename(store, store.read("pharmacy"), old, new)
    stale = snapshot.read().withColumn("version", F.lit("stale"))
    fresh = snapshot.refresh().withColumn("version", F.lit("fresh"))
    cols = ["version", "pharmacy_name", "street", "postal_code", "city", "country"]
    return stale.select(*cols).unionByName(fresh.select(*cols))


def guarded_item_update(spark: SparkSession, data_dir: str, drug_name: str = DRUG_NAME) -> DataFrame:
    """Raise by one every line of the named drug, re-guarding the changed lines."""
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "guarded_item_update")
    store.write("purchase_item", t.purchase_item)
    items = store.read("purchase_item")
    target = t.drug.where(F.col("drug_name") == F.lit(drug_name)).select("drug_id").scalar()
    return update_items(
        store, items, t.purchase, t.stock, t.drug,
        F.col("drug_id") == target, {"quantity": F.col("quantity") + F.lit(1)},
    ).select("item_id", "quantity", "outcome", "applied")


def guarded_coverage_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three updates of contributions in a row, the unknown-drug guard re-applied to those that assign the drug.

    Contributions to unknown drugs are set to zero, one drug's contributions are moved to a code that no
    drug has, and the former are moved to that drug.
    """
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "guarded_coverage_update")
    store.write("coverage", t.coverage)
    first = t.coverage.join(t.drug, "drug_id", "left_semi").agg(F.min("drug_id")).first()[0]
    covered, stray = F.lit(first).cast("bigint"), F.col("_drug_known").isNull()
    return guarded_coverage_updates(store, t.drug, [
        (stray, {"amount": F.lit(0)}),
        (F.col("drug_id") == covered, {"drug_id": F.lit(1)}),
        (stray, {"drug_id": covered}),
    ])


def unify_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling per city, the most frequent one, written as a new version of the pharmacy table."""
    return unify_cities(Store.for_run(spark, "unify_city_names"), _t(spark, data_dir).pharmacy)


# ---- reports -------------------------------------------------------------------------


def pharmacies_stocking(spark: SparkSession, data_dir: str, drug_name: str = DRUG_NAME) -> DataFrame:
    """Pharmacies that stock the drug of an exact name, one row per stock row."""
    t = _t(spark, data_dir)
    return reports.pharmacies_stocking(t.drug, t.stock, t.pharmacy, drug_name)


def drugs_covered_by(spark: SparkSession, data_dir: str, insurer_name: str = INSURER_NAME) -> DataFrame:
    """Drugs an insurer of an exact name contributes to, one row per coverage row."""
    t = _t(spark, data_dir)
    return reports.drugs_covered_by(t.insurer, t.coverage, t.drug, insurer_name)


def drugs_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the drugs with at least one stock row."""
    t = _t(spark, data_dir)
    return reports.drugs_stocked(t.drug, t.stock)


def purchases_containing(spark: SparkSession, data_dir: str, drug_name: str = DRUG_NAME) -> DataFrame:
    """Date and total of each purchase with a line of a drug of an exact name."""
    t = _t(spark, data_dir)
    return reports.purchases_containing(t.purchase, t.purchase_item, t.drug, drug_name)


def stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock row with its drug and pharmacy names."""
    t = _t(spark, data_dir)
    return reports.stock_listing(t.stock, t.drug, t.pharmacy)


def stock_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock per exact drug name."""
    t = _t(spark, data_dir)
    return reports.stock_by_drug(t.stock, t.drug)


def insurer_avg_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed contribution per exact insurer name."""
    t = _t(spark, data_dir)
    return reports.insurer_avg_coverage(t.coverage, t.insurer)


def drug_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug with its label, sale-line count and total coverage, once per stock row."""
    t = _t(spark, data_dir)
    return reports.drug_overview(t.drug, t.purchase_item, t.stock, t.coverage)


def pharmacy_revenue(spark: SparkSession, data_dir: str,
                     threshold: Decimal = REVENUE_THRESHOLD) -> DataFrame:
    """Revenue per exact pharmacy name above a threshold."""
    t = _t(spark, data_dir)
    return reports.pharmacy_revenue(t.pharmacy, t.purchase, threshold)


def purchase_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored total and named lines of every purchase id, or a not-found row."""
    t = _t(spark, data_dir)
    return procedures.purchase_details(t.purchase, t.purchase_item, t.drug)


def purchase_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt text of every purchase id: a header and one line per item."""
    t = _t(spark, data_dir)
    return procedures.purchase_receipts(t.purchase, t.purchase_item, t.drug)


def city_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of the distinct (drug, price) pairs stocked per city, with its message."""
    t = _t(spark, data_dir)
    return procedures.city_avg_price(t.pharmacy, t.stock, t.drug, [EXTRA_CITY])


# ---- dispensing and billing ------------------------------------------------------------


def _claims(t: Tables) -> DataFrame:
    return billing.claimable_lines(t.purchase, t.prescription, t.purchase_item, t.drug, t.coverage, t.membership)


def dispensing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dispensed sale line, marked as sold on prescription or for cash."""
    t = _t(spark, data_dir)
    return billing.dispensing_log(t.purchase_item, t.purchase, t.pharmacy, t.drug, t.prescription)


def insurer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per insurer, month and drug, exported as CSV and read back."""
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "insurer_statements")
    return billing.export_statements(store, billing.insurer_statements(_claims(t)))


def insurer_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer and month: claimed amount, units and distinct patients."""
    return billing.insurer_claim_totals(_claims(_t(spark, data_dir)))


def statements_at_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer statements billed at the contribution in force on each sale date."""
    t = _t(spark, data_dir)
    return billing.statements_at_sale_date(t.purchase, t.prescription, t.purchase_item, t.drug, t.coverage,
                                           t.membership, t.coverage_feed, t.insurer)


def patient_copayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer's and patient's share of each claimable prescription line."""
    return billing.patient_copayments(_claims(_t(spark, data_dir)))


def uncovered_prescription_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription lines an insured patient's insurer lists no single amount for."""
    t = _t(spark, data_dir)
    return billing.uncovered_prescription_lines(t.purchase, t.prescription, t.purchase_item, t.coverage,
                                                t.membership)


def unbillable_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription purchases that cannot be billed, with the first failing reason."""
    t = _t(spark, data_dir)
    return billing.unbillable_prescriptions(t.prescription, t.purchase, t.membership)


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested pharmacy holds the wanted quantity of a drug."""
    t = _t(spark, data_dir)
    return billing.stock_availability(t.stock_request, t.drug, t.stock)


def drugs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of drugs sold in one purchase, how often, and how that compares with chance."""
    return dispensing.drugs_bought_together(_t(spark, data_dir).purchase_item)


def repeat_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs that a patient got on prescription within 30 days of getting them at another pharmacy."""
    t = _t(spark, data_dir)
    return dispensing.repeat_dispensing(t.purchase, t.prescription, t.purchase_item)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs of which a pharmacy sold more in the last 30 days than it has in stock."""
    t = _t(spark, data_dir)
    return ordering.reorder_list(t.purchase, t.purchase_item, t.stock, t.pharmacy, t.drug)


def stock_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request that the asked pharmacy cannot fill, where else in its city the drug is in stock."""
    t = _t(spark, data_dir)
    return ordering.stock_alternatives(t.stock_request, t.drug, t.stock, t.pharmacy)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare stock that pharmacies can hand to others of their city that run short."""
    t = _t(spark, data_dir)
    return ordering.stock_transfers(t.purchase, t.purchase_item, t.stock, t.pharmacy, t.drug)


def sales_forecast(spark: SparkSession, data_dir: str, first_day: str = "2023-01-01",
                   last_day: str = "2024-11-30") -> DataFrame:
    """Units of each drug that each pharmacy is expected to sell in the 30 days after the last day of the history."""
    t = _t(spark, data_dir)
    return ordering.sales_forecast(t.purchase, t.purchase_item, first_day, last_day)


def load_and_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer statements billed from what a full load of the raw tables accepts."""
    return billing_run.load_and_bill(Store.for_run(spark, "load_and_bill"), _t(spark, data_dir, strict=True))


def pseudonymise_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions and memberships with patient keys instead of birth numbers.

    The secret behind the keys stays in a folder of its own and serves all runs.
    """
    t, vault = _t(spark, data_dir), Store(spark, f"{shared_dir(spark)}/rxspark-secrets")
    written = pseudonymise(Store.for_run(spark, "pseudonymise_patients"), vault,
                           {"prescription": t.prescription, "membership": t.membership})
    return written["prescription"].select(F.lit("prescription").alias("table_name"), F.col("purchase_id").alias("ref_id"),
                                          "patient_key").unionByName(
        written["membership"].select(F.lit("membership").alias("table_name"), F.col("insurer_id").alias("ref_id"),
                                     "patient_key"))


def reconcile_line_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which incoming sale lines are stored already, with the same or another quantity."""
    t = _t(spark, data_dir)
    return reconcile_intake(t.line_intake, t.purchase, t.drug, t.purchase_item)


def stock_request_by_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by drug name that fit the catalog only without blanks around them or in other case."""
    t = _t(spark, data_dir)
    return ordering.stock_request_by_name_audit(t.stock_request, t.drug)


def rx_only_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines of prescription-only drugs whose purchase has no prescription."""
    t = _t(spark, data_dir)
    return billing.rx_only_audit(t.purchase_item, t.drug, t.prescription)


# ---- analytics -------------------------------------------------------------------------


def monthly_pharmacy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchases and revenue per pharmacy and month."""
    return analytics.monthly_pharmacy_revenue(_t(spark, data_dir).purchase)


def top_drugs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drugs with the most units sold per city."""
    t = _t(spark, data_dir)
    return analytics.top_drugs_by_city(t.purchase_item, t.purchase, t.pharmacy)


def uncovered_rx_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription-only drugs no insurer contributes to, with their sale-line counts."""
    t = _t(spark, data_dir)
    return analytics.uncovered_rx_drugs(t.drug, t.coverage, t.purchase_item)


def purchase_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's stored total against its lines at catalog prices."""
    t = _t(spark, data_dir)
    return analytics.purchase_total_reconciliation(t.purchase, t.purchase_item, t.drug)


def late_purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases split by recording lag; timely and late ones are written separately."""
    store = Store.for_run(spark, "late_purchase_quarantine")
    lags = analytics.purchase_lags(_t(spark, data_dir).purchase)
    cols = ["purchase_id", "purchased_at", "total", "pharmacy_id", "recorded_at", "lag_seconds"]
    store.write("purchase_timely", lags.where(F.col("decision") == "accepted").select(*cols))
    store.write("purchase_quarantined", lags.where(F.col("decision") == "quarantined").select(*cols))
    timely = store.read("purchase_timely").select("purchase_id", "lag_seconds",
                                                  F.lit("accepted").alias("decision"))
    late = store.read("purchase_quarantined").select("purchase_id", "lag_seconds",
                                                     F.lit("quarantined").alias("decision"))
    return timely.unionByName(late)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per insurer."""
    return analytics.approx_distinct_patients(_t(spark, data_dir).membership)


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of purchase totals per pharmacy."""
    return analytics.approx_total_quantiles(_t(spark, data_dir).purchase)


def approx_hot_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs with at least one percent of all sale lines, with their shares."""
    return analytics.approx_hot_drugs(_t(spark, data_dir).purchase_item)


# ---- streaming -------------------------------------------------------------------------
#
# Each streaming job replays its feed table as a stream into a fresh store,
# runs until everything present is processed, and returns its sinks as read back.


def stream_item_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines guarded as a stream into passing and failing sinks."""
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "stream_item_guard")
    return streams.stream_item_guard(store, table_path(data_dir, "purchase_item"), t.purchase, t.stock)


def stream_coverage_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contribution feed applied to coverage as a stream."""
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "stream_coverage_import")
    return streams.stream_coverage_import(store, table_path(data_dir, "coverage_feed"), t.coverage, t.drug,
                                          t.insurer)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchases and revenue per pharmacy and sale day, from a stream of purchases."""
    store = Store.for_run(spark, "stream_daily_revenue")
    return streams.stream_daily_revenue(store, table_path(data_dir, "purchase"))


def stream_purchase_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase passed on once from a stream with resent copies."""
    store = Store.for_run(spark, "stream_purchase_dedupe")
    return streams.stream_purchase_dedupe(store, table_path(data_dir, "purchase"))


def stream_line_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-keyed sale lines resolved and guarded as a stream."""
    t = _t(spark, data_dir)
    store = Store.for_run(spark, "stream_line_intake")
    return streams.stream_line_intake(store, table_path(data_dir, "line_intake"), t.purchase, t.drug,
                                      t.stock).select("intake_id", "purchase_id", "drug_id", "outcome")


def stream_windowed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per pharmacy from a stream of purchases, with a watermark."""
    store = Store.for_run(spark, "stream_windowed_sales")
    return streams.stream_windowed_sales(store, table_path(data_dir, "purchase"))
