"""Loading rows whose parents are given by name, or by date and total, instead of by key.

All lookups of a row are made first. They yield one outcome between them, before any rule of the
table's own load is asked: a name that fits several parents is ambiguous whatever the others
say, then one that fits none is unknown. With the keys found, the row is judged and stored
as if it had come with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.operators.guards import UNKNOWN_DRUG
from rxspark.operators.loads import (
    LoadResult,
    Rule,
    coverage_rules,
    prescription_rules,
    purchase_rules,
    stocked_drug_rules,
    validated_load,
)
from rxspark.operators.lookup import resolve_keys, resolve_purchase
from rxspark.schema import COVERAGE, PRESCRIPTION, PURCHASE, STOCK
from rxspark.sources.store import Store

ROW_KEY = ("row_key",)


def _with_key(rows: DataFrame, parent: DataFrame, kind: str) -> DataFrame:
    """Turn `<kind>_name` into `<kind>_id`; `_<kind>_matches` says how many parents have the name."""
    prefix = f"_{kind}"
    found = resolve_keys(rows, f"{kind}_name", parent, f"{kind}_name", f"{kind}_id", prefix)
    return found.withColumnRenamed(f"{prefix}_key", f"{kind}_id").drop(f"{kind}_name")


def _lookup_rules(*matches: str, before_unknown: list[Rule] | None = None) -> list[Rule]:
    def any_of(test) -> Column:
        return reduce(lambda a, b: a | b, [test(F.col(m)) for m in matches])

    return [("ambiguous_name", any_of(lambda m: m > 1), None), *(before_unknown or []),
            ("unknown_name", any_of(lambda m: m == 0), None)]


def load_purchases_by_name(store: Store, rows: DataFrame, pharmacy: DataFrame) -> LoadResult:
    """Load purchases with `pharmacy_name`. Each row's `row_key` names it in the report; likewise for the other tables."""
    keyed, rules = purchase_rules(_with_key(rows, pharmacy, "pharmacy"), pharmacy)
    return validated_load(store, PURCHASE, keyed, [*_lookup_rules("_pharmacy_matches"), *rules], ROW_KEY, carry=ROW_KEY)


def load_stock_by_name(store: Store, rows: DataFrame, pharmacy: DataFrame, drug: DataFrame) -> LoadResult:
    """Load stock rows with `pharmacy_name` and `drug_name`."""
    keyed, rules = stocked_drug_rules(_with_key(_with_key(rows, pharmacy, "pharmacy"), drug, "drug"), pharmacy, drug)
    lookups = _lookup_rules("_pharmacy_matches", "_drug_matches")
    return validated_load(store, STOCK, keyed, [*lookups, *rules], ROW_KEY, carry=ROW_KEY)


def load_coverage_by_name(store: Store, rows: DataFrame, insurer: DataFrame, drug: DataFrame) -> LoadResult:
    """Load contributions with `insurer_name` and `drug_name`; the guard against unknown drugs speaks before other unknown names."""
    keyed, rules = coverage_rules(_with_key(_with_key(rows, insurer, "insurer"), drug, "drug"), drug, insurer)
    guard: Rule = ("unknown_drug", F.col("_drug_matches") == 0, UNKNOWN_DRUG)
    lookups = _lookup_rules("_insurer_matches", "_drug_matches", before_unknown=[guard])
    return validated_load(store, COVERAGE, keyed, [*lookups, *rules], ROW_KEY, carry=ROW_KEY)


def load_prescriptions_by_sale(store: Store, rows: DataFrame, purchase: DataFrame) -> LoadResult:
    """Load prescriptions whose purchase is given by `purchase_date` and `purchase_total`."""
    found = resolve_purchase(rows, F.col("purchase_date"), F.col("purchase_total"), purchase)
    keyed, rules = prescription_rules(found.withColumnRenamed("_p_key", "purchase_id"), purchase)
    return validated_load(store, PRESCRIPTION, keyed, [*_lookup_rules("_p_matches"), *rules], ROW_KEY, carry=ROW_KEY)
