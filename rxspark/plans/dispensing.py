"""What is dispensed together, and what a patient gets again elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import birth_number_ok, without_slashes
from rxspark.operators.keys import as_of_join
from rxspark.sources.store import materialize

REPEAT_HOURS = 720


def dispensed(purchase_item: DataFrame) -> DataFrame:
    """`(purchase_id, drug_id)`: the drugs of which each purchase hands out at least one unit."""
    return purchase_item.where("quantity > 0 AND drug_id IS NOT NULL").select("purchase_id", "drug_id").distinct()


def drugs_bought_together(purchase_item: DataFrame, at_once: int = 200) -> DataFrame:
    """Pairs of drugs sold in one purchase: in how many `purchases`, and how often compared with chance (`lift`).

    Pairs are formed within a purchase. The drugs of a purchase that has more than `at_once` of them are dealt
    into slices, each of which meets all drugs of the purchase, so that several tasks share its pairs.
    """
    sold = materialize(dispensed(purchase_item))
    slices = F.ceil(F.count("*") / at_once).cast("int")
    sizes = sold.groupBy("purchase_id").agg(F.count("*").alias("drugs"), slices.alias("slices")).where("drugs > 1")
    baskets = sold.join(sizes, "purchase_id")
    left = baskets.select("purchase_id", F.col("drug_id").alias("drug_a"),
                          F.pmod(F.xxhash64("drug_id"), "slices").cast("int").alias("slice"))
    right = baskets.select("purchase_id", F.col("drug_id").alias("drug_b"),
                           F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = left.join(right, ["purchase_id", "slice"]).where("drug_a < drug_b").groupBy("drug_a", "drug_b").agg(
        F.count("*").alias("purchases"))
    alone = sold.groupBy("drug_id").agg(F.count("*").alias("n"))
    a, b = (alone.select(F.col("drug_id").alias(f"drug_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    baskets_in_all = sold.agg(F.count_distinct("purchase_id")).first()[0]
    lift = F.col("purchases") * F.lit(float(baskets_in_all)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(a, "drug_a").join(b, "drug_b").select("drug_a", "drug_b", "purchases", lift.alias("lift"))


DRUGS_BOUGHT_TOGETHER_SQL = """
WITH d AS (SELECT DISTINCT purchase_id, drug_id FROM purchase_item WHERE quantity > 0 AND drug_id IS NOT NULL),
  n AS (SELECT drug_id, COUNT(*) AS n FROM d GROUP BY 1),
  p AS (SELECT a.drug_id AS drug_a, b.drug_id AS drug_b, COUNT(*) AS purchases
        FROM d a JOIN d b ON a.purchase_id = b.purchase_id AND a.drug_id < b.drug_id GROUP BY 1, 2)
SELECT drug_a, drug_b, purchases,
       purchases * CAST((SELECT COUNT(DISTINCT purchase_id) FROM d) AS DOUBLE) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.drug_id = drug_a JOIN n nb ON nb.drug_id = drug_b
"""


def patients(prescription: DataFrame) -> DataFrame:
    """`(purchase_id, birth_number)` of purchases whose prescriptions all name one patient, in valid form."""
    number = without_slashes("birth_number")
    return prescription.groupBy("purchase_id").agg(
        F.min(F.coalesce(birth_number_ok("birth_number"), F.lit(False))).alias("_valid"),
        F.min(number).alias("birth_number"), F.max(number).alias("_other"),
    ).where(F.col("_valid") & (F.col("birth_number") == F.col("_other"))).select("purchase_id", "birth_number")


def repeat_dispensing(purchase: DataFrame, prescription: DataFrame, purchase_item: DataFrame,
                      hours: int = REPEAT_HOURS) -> DataFrame:
    """Drugs that a patient got on prescription although another pharmacy had dispensed them up to `hours` earlier.

    `earlier_purchase_id` is the latest such purchase, of several at the same time the one with the largest id.
    Only drugs that a patient got at several pharmacies are looked at. Each sale then takes two
    candidates from the time before it: the latest sale, and the latest one at a pharmacy other than that one's.
    If the first is from the sale's own pharmacy, the second is not. Both come from as-of joins, which split long
    histories over tasks and pair no sale with all earlier ones.
    """
    person = ["birth_number", "drug_id"]
    sales = purchase.where("pharmacy_id IS NOT NULL").groupBy("purchase_id").agg(
        F.max("purchased_at").alias("purchased_at"), F.max("pharmacy_id").alias("pharmacy_id"))
    got = dispensed(purchase_item).join(patients(prescription), "purchase_id").join(sales, "purchase_id")
    got = materialize(got.withColumn("sale", F.struct("purchased_at", "purchase_id", "pharmacy_id")))
    several = got.groupBy(*person).agg(F.min("pharmacy_id").alias("a"), F.max("pharmacy_id").alias("b")).where("a < b")
    got = got.join(several.select(*person), person, "left_semi")
    before = as_of_join(got, got.select(*person, F.col("sale").alias("at"), F.col("sale").alias("previous")),
                        person, "sale", "at", ["previous"], strict=True)
    # Where the pharmacy changes, the sale before is the latest one elsewhere, and stays so until the next change.
    changes = before.where("previous.pharmacy_id <> pharmacy_id").select(
        *person, F.col("sale").alias("at"), F.col("previous").alias("elsewhere"))
    history = as_of_join(before.drop("previous"), changes, person, "sale", "at", ["elsewhere"])
    candidates = history.select(*person, F.col("purchased_at").alias("at"), F.col("purchase_id").alias("id"),
                                F.col("sale").alias("latest"), F.col("elsewhere").alias("latest_elsewhere"))
    judged = as_of_join(got, candidates, person, "purchased_at", "at", ["latest", "latest_elsewhere"], tie=["id"],
                        strict=True)
    earlier = F.when(F.col("latest.pharmacy_id") != F.col("pharmacy_id"), F.col("latest")).otherwise(
        F.col("latest_elsewhere"))
    return judged.withColumn("earlier", earlier).where(
        F.col("purchased_at") <= F.col("earlier.purchased_at") + F.expr(f"INTERVAL '{hours}' HOUR")
    ).select("purchase_id", "drug_id", "birth_number", F.col("earlier.purchase_id").alias("earlier_purchase_id"))


REPEAT_DISPENSING_SQL = """
WITH who AS (SELECT purchase_id, MIN(replace(birth_number, '/', '')) AS birth_number FROM prescription GROUP BY 1
             HAVING bool_and(regexp_full_match(birth_number, '[0-9]{6}/?[0-9]{3,4}'))
                AND COUNT(DISTINCT replace(birth_number, '/', '')) = 1),
  s AS (SELECT DISTINCT p.purchase_id, p.purchased_at, p.pharmacy_id, i.drug_id, w.birth_number
        FROM purchase p JOIN who w ON w.purchase_id = p.purchase_id
        JOIN purchase_item i ON i.purchase_id = p.purchase_id AND i.quantity > 0 AND i.drug_id IS NOT NULL
        WHERE p.pharmacy_id IS NOT NULL)
SELECT s.purchase_id, s.drug_id, s.birth_number,
       arg_max(e.purchase_id, (epoch_us(e.purchased_at), e.purchase_id)) AS earlier_purchase_id
FROM s JOIN s e ON e.birth_number = s.birth_number AND e.drug_id = s.drug_id AND e.pharmacy_id <> s.pharmacy_id
  AND e.purchased_at < s.purchased_at AND s.purchased_at <= e.purchased_at + INTERVAL 720 HOUR
GROUP BY 1, 2, 3
"""
