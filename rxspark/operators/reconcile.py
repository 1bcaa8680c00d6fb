"""Comparing incoming sale lines with stored ones, so that no sale is entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import parse_amount, parse_day_month_year
from rxspark.operators.keys import number_within_groups
from rxspark.operators.lookup import resolve_keys, resolve_purchase
from rxspark.sources.store import materialize

SALE = ["purchase_id", "drug_id"]


def reconcile_intake(line_intake: DataFrame, purchase: DataFrame, drug: DataFrame, purchase_item: DataFrame) -> DataFrame:
    """Each incoming line with its purchase and drug and whether it is stored already.

    Within a purchase and drug, incoming and stored lines pair off one to one, equal quantities first (a missing one
    equals another), then whatever is left; the smallest intake_id comes first. So a line is `already_stored`,
    stored with an `other_quantity`, `new`, or `unresolved` when its purchase or drug is not found exactly once.
    Lines are numbered and counted on both sides instead of being compared with each other.
    """
    parsed = line_intake.select("intake_id", "drug_name", "quantity", parse_day_month_year("purchase_date").alias("date"),
                                parse_amount("purchase_total").alias("total"))
    found = resolve_keys(resolve_purchase(parsed, F.col("date"), F.col("total"), purchase), "drug_name", drug,
                         "drug_name", "drug_id", "_d")
    lines = materialize(found.select("intake_id", F.col("_p_key").alias("purchase_id"), F.col("_d_key").alias("drug_id"),
                                     "quantity"))
    resolved = lines.where("purchase_id IS NOT NULL AND drug_id IS NOT NULL")
    # Nulls would not join, so a quantity is compared together with whether there is one.
    equal = F.struct(F.col("quantity").isNull().alias("missing"), F.coalesce("quantity", F.lit(0)).alias("units"))
    stored = purchase_item.distinct().join(resolved.select(*SALE).distinct(), SALE, "left_semi").groupBy(
        *SALE, equal.alias("equal")).agg(F.count("*").alias("stored"))
    numbered = number_within_groups(resolved.withColumn("equal", equal), [*SALE, "equal"], ["intake_id"], "place")
    matched = materialize(numbered.join(stored, [*SALE, "equal"], "left").withColumn(
        "paired", F.coalesce(F.col("place") <= F.col("stored"), F.lit(False))))
    pairs = matched.where("paired").groupBy(*SALE).agg(F.count("*").alias("used"))
    spare = stored.groupBy(*SALE).agg(F.sum("stored").alias("held")).join(pairs, SALE, "left").select(
        *SALE, (F.col("held") - F.coalesce("used", F.lit(0))).alias("spare"))
    rest = number_within_groups(matched.where("NOT paired").select("intake_id", *SALE), SALE, ["intake_id"], "place")
    left = rest.join(spare, SALE, "left").select("intake_id", *SALE, F.when(
        F.col("place") <= F.col("spare"), "other_quantity").otherwise("new").alias("status"))
    return left.unionByName(matched.where("paired").select("intake_id", *SALE, F.lit("already_stored").alias("status"))).unionByName(
        lines.where("purchase_id IS NULL OR drug_id IS NULL").select("intake_id", *SALE, F.lit("unresolved").alias("status")))
