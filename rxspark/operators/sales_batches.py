"""Adding batches of sales to tables that already hold rows.

A batch has purchases, their prescriptions and their lines. Each row is judged as in a load of the
whole table, within its batch, and a row whose key is stored already changes nothing, so a
batch may overlap earlier ones or come twice. Accepted rows of all three tables appear in
one step: a batch that fails on the way leaves the stored tables as they were.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.operators.guards import with_drug_known, with_stock_facts
from rxspark.operators.loads import (
    Rule,
    judge,
    outcomes_with_counts,
    prescription_rules,
    purchase_item_rules,
    purchase_rules,
    repeated,
    with_parent_flag,
)
from rxspark.parallel import in_parallel
from rxspark.schema import PRESCRIPTION, PURCHASE, PURCHASE_ITEM, TableSpec
from rxspark.sources.store import Store, materialize


def _stored(store: Store, spec: TableSpec) -> DataFrame:
    if store.exists(spec.name):
        return store.read(spec.name, schema=spec.schema)
    return store.spark.createDataFrame([], spec.schema)


def _judge_against(stored: DataFrame, spec: TableSpec, rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """The different rows of a batch with their outcome; accepted ones with a stored key are `already_stored`."""
    judged = with_parent_flag(judge(spec, rows, rules), stored, spec.key, spec.key, "_stored")
    repeats = F.col("_stored").isNotNull() & (F.col("outcome") == "accepted")
    return materialize(judged.withColumn(
        "outcome", F.when(repeats, F.lit("already_stored")).otherwise(F.col("outcome"))).drop("_stored"))


def add_sales(store: Store, batch: Mapping[str, DataFrame], pharmacy: DataFrame, drug: DataFrame,
              stock: DataFrame) -> DataFrame:
    """Add the `purchase`, `prescription` and `purchase_item` rows of a batch to the stored tables.

    Prescriptions and lines may refer to stored purchases and to accepted ones of their own batch.
    `<table>_rejected` then holds the rejected rows of this batch with their outcomes. Returns
    `table_name`, `outcome` and the number of input `rows` with it.
    """
    stored = {spec.name: _stored(store, spec) for spec in (PURCHASE, PRESCRIPTION, PURCHASE_ITEM)}
    purchases = _judge_against(stored["purchase"], PURCHASE, *purchase_rules(batch["purchase"], pharmacy))
    known = stored["purchase"].select("purchase_id", "pharmacy_id").unionByName(
        purchases.where(F.col("outcome") == "accepted").select("purchase_id", "pharmacy_id"))
    lines = with_drug_known(with_stock_facts(batch["purchase_item"], known, stock), drug)
    prescriptions, items = in_parallel(
        lambda: _judge_against(stored["prescription"], PRESCRIPTION, *prescription_rules(batch["prescription"], known)),
        lambda: _judge_against(stored["purchase_item"], PURCHASE_ITEM, lines, purchase_item_rules(F.col("quantity"))),
    )
    judged = ((PURCHASE, purchases), (PRESCRIPTION, prescriptions), (PURCHASE_ITEM, items))
    outcomes = {spec.name: outcomes_with_counts(rows) for spec, rows in judged}
    in_parallel(*[
        lambda name=name, rows=rows: store.write(
            f"{name}_rejected", repeated(rows.where(~F.col("outcome").isin("accepted", "already_stored"))))
        for name, rows in outcomes.items()])
    store.append_together({
        spec.name: rows.where(F.col("outcome") == "accepted").select(*spec.columns) for spec, rows in judged})
    return reduce(DataFrame.unionByName, [
        rows.groupBy("outcome").agg(F.sum("copies").alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")
        for name, rows in outcomes.items()])
