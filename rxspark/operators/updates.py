"""Updates as new table versions: renames and guarded quantity changes.

Parquet has no UPDATE. An update here is one projection of `when(condition,
new).otherwise(old)` over the whole table, written as a new version, so the
version being read is never touched and a failed write leaves it current.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.operators.guards import UNKNOWN_DRUG, first_failing, with_drug_known, with_stock_facts
from rxspark.operators.loads import purchase_item_rules
from rxspark.schema import COVERAGE
from rxspark.sources.store import Store, materialize


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set `assignments` on rows matching `condition`; other rows and columns are unchanged."""
    matched = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {name: F.when(matched, value).otherwise(F.col(name)).cast(df.schema[name].dataType)
         for name, value in assignments.items()}
    )


def rename_pharmacy(store: Store, pharmacy: DataFrame, old: str, new: str) -> DataFrame:
    """Rename every pharmacy named exactly `old`; write and return the new version."""
    renamed = update_where(pharmacy, F.col("pharmacy_name") == F.lit(old), {"pharmacy_name": F.lit(new)})
    store.write("pharmacy", renamed)
    return store.read("pharmacy")


def renamed_names(name: Column, renames: Sequence[tuple[str, str]]) -> Column:
    """A name after applying `renames` in order, each to the result of the previous ones."""
    for old, new in renames:
        name = F.when(name == F.lit(old), F.lit(new)).otherwise(name)
    return name


def rename_sequence(store: Store, pharmacy: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ordered by-name renames in one projection; write and return the new version."""
    renamed = pharmacy.withColumn("pharmacy_name", renamed_names(F.col("pharmacy_name"), renames))
    store.write("pharmacy", renamed)
    return store.read("pharmacy")


def guarded_item_update(store: Store, purchase_item: DataFrame, purchase: DataFrame, stock: DataFrame,
                        drug: DataFrame, condition: Column,
                        assignments: Mapping[str, Column]) -> DataFrame:
    """Update sale lines and re-apply the stock guard to the changed lines; all or nothing.

    The guard fires only when an assignment touches the key or the quantity, as
    an update trigger watching those columns does. The new purchase_item version
    is written only if every changed line passes; the result lists the changed
    lines with their outcome and whether the update was applied.
    """
    matched = F.coalesce(condition, F.lit(False))
    changed = update_where(purchase_item.where(matched), F.lit(True), assignments)
    if {"item_id", "quantity"} & set(assignments):
        facts = with_drug_known(with_stock_facts(changed, purchase, stock), drug)
        outcome, _ = first_failing(purchase_item_rules(F.col("quantity")))
        judged = facts.select("item_id", "quantity", F.coalesce(outcome, F.lit("ok")).alias("outcome"))
    else:
        judged = changed.select("item_id", "quantity", F.lit("ok").alias("outcome"))
    judged = materialize(judged)
    failures = judged.where(F.col("outcome") != "ok").count()
    applied = failures == 0
    if applied:
        store.write("purchase_item", update_where(purchase_item, condition, assignments))
    return judged.withColumn("applied", F.lit(applied))


def guarded_coverage_updates(store: Store, drug: DataFrame,
                             updates: Sequence[tuple[Column, Mapping[str, Column]]]) -> DataFrame:
    """Apply updates to the stored coverage in order, each to what the ones before it left behind.

    An update is a condition and its assignments; a condition may ask `_drug_known`, which is true where
    the row's drug exists and else null. Whenever an update assigns the drug, the guard against unknown
    drugs judges the changed rows, and one failing row keeps the whole update from taking effect.
    Returns every row that an update selects, as it would leave it: `update_no` (from 1),
    the changed columns, `status`, `error_code` and whether the update was `applied`.
    """
    results = []
    for number, (condition, assignments) in enumerate(updates, start=1):
        current = with_drug_known(store.read("coverage"), drug)
        changed = update_where(current.where(condition), F.lit(True), assignments).drop("_drug_known")
        unknown = F.lit(False)
        if "drug_id" in assignments:
            changed = with_drug_known(changed, drug)
            unknown = F.col("_drug_known").isNull()
        judged = materialize(changed.select(
            F.lit(number).alias("update_no"), "coverage_id", "drug_id", "amount",
            F.when(unknown, F.lit("unknown_drug")).otherwise(F.lit("ok")).alias("status"),
            F.when(unknown, F.lit(UNKNOWN_DRUG)).cast("int").alias("error_code")))
        applied = judged.where(F.col("status") != "ok").isEmpty()
        if applied:
            store.write("coverage", update_where(current, condition, assignments).select(*COVERAGE.columns))
        results.append(judged.withColumn("applied", F.lit(applied)))
    return reduce(DataFrame.unionByName, results)


RENAME_PHARMACY_SQL = """
SELECT pharmacy_id, CASE WHEN pharmacy_name = '{old}' THEN '{new}' ELSE pharmacy_name END AS pharmacy_name,
       owner_name, street, postal_code, city, country
FROM pharmacy
"""


def rename_sequence_sql(renames: Sequence[tuple[str, str]]) -> str:
    """Plain SQL of `rename_sequence`: nested CASE expressions, innermost first."""
    name = "pharmacy_name"
    for old, new in renames:
        name = f"CASE WHEN {name} = '{old}' THEN '{new}' ELSE {name} END"
    return f"SELECT pharmacy_id, {name} AS pharmacy_name FROM pharmacy"


RENAME_AND_REFRESH_SQL = """
SELECT 'stale' AS version, pharmacy_name, street, postal_code, city, country
FROM pharmacy WHERE city = '{city}'
UNION ALL
SELECT 'fresh', CASE WHEN pharmacy_name = '{old}' THEN '{new}' ELSE pharmacy_name END,
       street, postal_code, city, country
FROM pharmacy WHERE city = '{city}'
"""

GUARDED_ITEM_UPDATE_SQL = """
WITH ch AS (SELECT item_id, purchase_id, drug_id, quantity + 1 AS quantity FROM purchase_item
            WHERE drug_id = (SELECT drug_id FROM drug WHERE drug_name = '{drug_name}')),
  pp AS (SELECT purchase_id, MAX(pharmacy_id) AS pharmacy_id FROM purchase GROUP BY 1),
  sp AS (SELECT pharmacy_id, drug_id, COUNT(*) AS n, MAX(quantity) AS q FROM stock GROUP BY 1, 2),
  f AS (SELECT ch.*, pp.pharmacy_id, sp.n, sp.q, ch.drug_id IN (SELECT drug_id FROM drug) AS drug_ok
        FROM ch LEFT JOIN pp ON pp.purchase_id = ch.purchase_id
        LEFT JOIN sp ON sp.pharmacy_id = pp.pharmacy_id AND sp.drug_id = ch.drug_id),
  o AS (SELECT item_id, CAST(quantity AS INTEGER) AS quantity,
          CASE WHEN abs(quantity) >= 100000 THEN 'too_long'
               WHEN purchase_id IS NULL OR drug_id IS NULL OR pharmacy_id IS NULL OR drug_ok IS NOT TRUE
                    OR n IS NULL THEN 'not_stocked'
               WHEN n > 1 THEN 'ambiguous_stock' WHEN quantity > q THEN 'insufficient_stock'
               WHEN quantity IS NULL THEN 'missing_value' ELSE 'ok' END AS outcome
        FROM f)
SELECT item_id, quantity, outcome, (SELECT bool_and(outcome = 'ok') FROM o) AS applied FROM o
"""
