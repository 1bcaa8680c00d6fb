"""The stock and coverage guards, as joins over whole batches.

An insert trigger looks up one row at a time. Here the lookups are aggregated
once per key and joined to the whole batch, so each line is judged by a left
join instead of a query per row:

* the selling pharmacy of each purchase (identical resent purchase rows are
  one purchase), and
* per (pharmacy, drug) pair, how many stock rows exist and their quantity.

Both lookup sides are aggregates of large tables; they are never forced into a
broadcast. Adaptive execution broadcasts them when their measured size is
small and otherwise splits a hot fact key (a drug sold in a tenth of all lines)
across tasks.

Stock is never decremented: each line is judged alone against the stored
stock, so equal lines of one purchase all pass or all fail together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.sources.store import materialize

NOT_STOCKED = -20002
INSUFFICIENT_STOCK = -20001
UNKNOWN_DRUG = -20000


def purchase_pharmacy(purchase: DataFrame) -> DataFrame:
    """purchase_id -> pharmacy_id, one row per purchase however often it was stored."""
    return purchase.groupBy("purchase_id").agg(F.max("pharmacy_id").alias("_pharmacy_id"))


def stock_pairs(stock: DataFrame) -> DataFrame:
    """Per (pharmacy, drug): the number of stock rows and, for a single row, its quantity."""
    return stock.groupBy(
        F.col("pharmacy_id").alias("_pharmacy_id"), F.col("drug_id").alias("_drug_id")
    ).agg(F.count("*").alias("_stock_rows"), F.max("quantity").alias("_on_hand"))


@dataclass(frozen=True)
class StockLookup:
    """The guard's two lookups: each purchase's pharmacy, and stock per (pharmacy, drug)."""

    pharmacies: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, purchase: DataFrame, stock: DataFrame) -> "StockLookup":
        return cls(purchase_pharmacy(purchase), stock_pairs(stock))

    def materialized(self) -> "StockLookup":
        """Both lookups computed once, for a stream that joins them on every micro-batch."""
        return StockLookup(materialize(self.pharmacies), materialize(self.pairs))


def with_stock_facts(lines: DataFrame, purchase: DataFrame | None, stock: DataFrame | None,
                     purchase_col: str = "purchase_id", drug_col: str = "drug_id",
                     lookup: StockLookup | None = None) -> DataFrame:
    """Add `_pharmacy_id`, `_stock_rows` and `_on_hand` to each line."""
    lookup = lookup or StockLookup.of(purchase, stock)
    pp = lookup.pharmacies.withColumnRenamed("purchase_id", "_purchase_id")
    joined = lines.join(pp, F.col(purchase_col) == F.col("_purchase_id"), "left").drop("_purchase_id")
    sp = lookup.pairs
    cond = (F.col("_pharmacy_id") == F.col("_sp_pharmacy")) & (F.col(drug_col) == F.col("_drug_id"))
    sp = sp.withColumnRenamed("_pharmacy_id", "_sp_pharmacy")
    return joined.join(sp, cond, "left").drop("_sp_pharmacy", "_drug_id")


def stock_rules(quantity: Column, purchase_id: Column, drug_id: Column,
                drug_known: Column | None = None) -> list[tuple[str, Column, int | None]]:
    """The guard's ordered rules over columns added by `with_stock_facts`."""
    unknown = purchase_id.isNull() | drug_id.isNull() | F.col("_pharmacy_id").isNull()
    if drug_known is not None:
        unknown = unknown | drug_known.isNull()
    return [
        ("not_stocked", unknown | F.col("_stock_rows").isNull(), NOT_STOCKED),
        ("ambiguous_stock", F.col("_stock_rows") > 1, None),
        ("insufficient_stock", F.coalesce(quantity > F.col("_on_hand"), F.lit(False)), INSUFFICIENT_STOCK),
    ]


def first_failing(rules: list[tuple[str, Column, int | None]]) -> tuple[Column, Column]:
    """(outcome, error_code) of the first rule whose condition holds, else nulls."""
    outcome, code = None, None
    for name, cond, err in rules:
        cond = F.coalesce(cond, F.lit(False))
        err_col = F.lit(err).cast("int")
        outcome = F.when(cond, F.lit(name)) if outcome is None else outcome.when(cond, F.lit(name))
        code = F.when(cond, err_col) if code is None else code.when(cond, err_col)
    return outcome, code


GUARD_COLUMNS = ("item_id", "purchase_id", "drug_id", "quantity", "status", "error_code")


def judge_lines(purchase_item: DataFrame, purchase: DataFrame | None, stock: DataFrame | None,
                lookup: StockLookup | None = None) -> DataFrame:
    """Sale lines with guard `status`, `error_code` and the selling `_pharmacy_id`."""
    facts = with_stock_facts(purchase_item, purchase, stock, lookup=lookup)
    outcome, code = first_failing(stock_rules(F.col("quantity"), F.col("purchase_id"), F.col("drug_id")))
    return facts.select(
        *purchase_item.columns,
        F.coalesce(outcome, F.lit("ok")).alias("status"),
        code.alias("error_code"),
        "_pharmacy_id",
    )


def stock_guard(purchase_item: DataFrame, purchase: DataFrame, stock: DataFrame) -> DataFrame:
    """Every sale line with its guard status and error code; repeats kept."""
    return judge_lines(purchase_item, purchase, stock).select(*GUARD_COLUMNS)


STOCK_GUARD_SQL = """
WITH pp AS (SELECT purchase_id, MAX(pharmacy_id) AS pharmacy_id FROM purchase GROUP BY purchase_id),
     sp AS (SELECT pharmacy_id, drug_id, COUNT(*) AS n, MAX(quantity) AS q FROM stock GROUP BY 1, 2),
     j AS (SELECT i.*, pp.pharmacy_id, sp.n, sp.q FROM purchase_item i
           LEFT JOIN pp ON pp.purchase_id = i.purchase_id
           LEFT JOIN sp ON sp.pharmacy_id = pp.pharmacy_id AND sp.drug_id = i.drug_id)
SELECT item_id, purchase_id, drug_id, quantity,
  CASE WHEN purchase_id IS NULL OR drug_id IS NULL OR pharmacy_id IS NULL OR n IS NULL THEN 'not_stocked'
       WHEN n > 1 THEN 'ambiguous_stock'
       WHEN quantity > q THEN 'insufficient_stock' ELSE 'ok' END AS status,
  CAST(CASE WHEN purchase_id IS NULL OR drug_id IS NULL OR pharmacy_id IS NULL OR n IS NULL THEN -20002
       WHEN n > 1 THEN NULL
       WHEN quantity > q THEN -20001 END AS INTEGER) AS error_code
FROM j
"""


def stock_shortfall_by_pharmacy(guarded: DataFrame) -> DataFrame:
    """Per selling pharmacy, lines per guard status (from `judge_lines`)."""
    status = F.col("status")

    def n(value: str) -> Column:
        return F.count(F.when(status == value, 1)).alias(value)

    return (
        guarded.where(F.col("_pharmacy_id").isNotNull())
        .groupBy(F.col("_pharmacy_id").alias("pharmacy_id"))
        .agg(
            F.count("*").alias("lines"),
            n("ok"),
            n("insufficient_stock"),
            n("not_stocked"),
            n("ambiguous_stock"),
        )
    )


STOCK_SHORTFALL_BY_PHARMACY_SQL = """
WITH g AS (""" + STOCK_GUARD_SQL.replace("SELECT item_id, purchase_id, drug_id, quantity,",
                                         "SELECT pharmacy_id,", 1) + """)
SELECT pharmacy_id, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE status = 'ok') AS ok,
  COUNT(*) FILTER (WHERE status = 'insufficient_stock') AS insufficient_stock,
  COUNT(*) FILTER (WHERE status = 'not_stocked') AS not_stocked,
  COUNT(*) FILTER (WHERE status = 'ambiguous_stock') AS ambiguous_stock
FROM g WHERE pharmacy_id IS NOT NULL GROUP BY pharmacy_id
"""


def known_drugs(drug: DataFrame) -> DataFrame:
    """drug_id -> `_drug_known` = true, one row per existing drug code."""
    return drug.select(F.col("drug_id").alias("_known_drug_id")).distinct().withColumn(
        "_drug_known", F.lit(True)
    )


def with_drug_known(rows: DataFrame, drug: DataFrame, drug_col: str = "drug_id") -> DataFrame:
    return rows.join(known_drugs(drug), F.col(drug_col) == F.col("_known_drug_id"), "left").drop(
        "_known_drug_id"
    )


def coverage_guard(coverage: DataFrame, drug: DataFrame) -> DataFrame:
    """Coverage rows with status 'unknown_drug' (-20000) for a null or unknown drug, else 'ok'."""
    unknown = F.col("_drug_known").isNull()
    return with_drug_known(coverage, drug).select(
        "coverage_id",
        F.when(unknown, F.lit("unknown_drug")).otherwise(F.lit("ok")).alias("status"),
        F.when(unknown, F.lit(UNKNOWN_DRUG)).cast("int").alias("error_code"),
    )


COVERAGE_GUARD_SQL = """
SELECT c.coverage_id,
  CASE WHEN c.drug_id IS NULL OR NOT EXISTS (SELECT 1 FROM drug d WHERE d.drug_id = c.drug_id)
       THEN 'unknown_drug' ELSE 'ok' END AS status,
  CAST(CASE WHEN c.drug_id IS NULL OR NOT EXISTS (SELECT 1 FROM drug d WHERE d.drug_id = c.drug_id)
       THEN -20000 END AS INTEGER) AS error_code
FROM coverage c
"""
