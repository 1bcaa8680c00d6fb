"""What pharmacies should order, and where else a requested drug is in stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import too_many_digits
from rxspark.operators.keys import as_of_join, number_within_groups, tasks_for, total_before
from rxspark.plans.billing import STOCK_AVAILABILITY_SQL, stock_availability
from rxspark.sources.store import materialize

SALES_HOURS = 720
PAIR = ["pharmacy_id", "drug_id"]


def units_sold(purchase: DataFrame, purchase_item: DataFrame) -> DataFrame:
    """`(pharmacy_id, drug_id, sold)` over the given purchases; returns lower what was sold.

    Identical repeated lines count once, and quantities that are missing or too long for their column are left out.
    """
    tasks = tasks_for(purchase_item.count())
    sellers = purchase.select("purchase_id", "pharmacy_id").repartition(tasks, "purchase_id").groupBy("purchase_id").agg(
        F.max("pharmacy_id").alias("pharmacy_id"))
    counted = purchase_item.where(F.col("quantity").isNotNull() & ~too_many_digits("quantity", 5)).repartition(
        tasks, "purchase_id")
    return counted.join(sellers, "purchase_id").distinct().groupBy(*PAIR).agg(F.sum("quantity").alias("sold"))


def sales_and_stock(purchase: DataFrame, purchase_item: DataFrame, stock: DataFrame, pharmacy: DataFrame,
                    drug: DataFrame, hours: int = SALES_HOURS) -> DataFrame:
    """Per known pharmacy and drug: units `sold` in the last `hours` before the latest sale, null without any, and `on_hand`."""
    latest = purchase.agg(F.max("purchased_at")).first()[0]
    recent = purchase.where(F.col("purchased_at") > F.lit(latest) - F.expr(f"INTERVAL '{hours}' HOUR"))
    held = stock.where(~too_many_digits("quantity", 10)).groupBy(*PAIR).agg(F.sum("quantity").alias("held"))
    both = units_sold(recent, purchase_item).join(held, PAIR, "full")
    return both.join(pharmacy.select("pharmacy_id"), "pharmacy_id", "left_semi").join(
        drug.select("drug_id"), "drug_id", "left_semi").select(
        *PAIR, "sold", F.coalesce("held", F.lit(0)).cast("bigint").alias("on_hand"))


def reorder_list(purchase: DataFrame, purchase_item: DataFrame, stock: DataFrame, pharmacy: DataFrame,
                 drug: DataFrame, hours: int = SALES_HOURS) -> DataFrame:
    """Drugs of which a pharmacy sold more in the last `hours` before the latest sale than it has in stock."""
    return sales_and_stock(purchase, purchase_item, stock, pharmacy, drug, hours).where("sold > on_hand").select(
        *PAIR, "sold", "on_hand", (F.col("sold") - F.col("on_hand")).alias("order_quantity"))


REORDER_LIST_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, pharmacy_id FROM purchase
           WHERE purchased_at > (SELECT MAX(purchased_at) FROM purchase) - INTERVAL 720 HOUR),
  i AS (SELECT DISTINCT * FROM purchase_item WHERE abs(quantity) < 100000),
  s AS (SELECT r.pharmacy_id, i.drug_id, SUM(quantity) AS sold FROM i JOIN r ON r.purchase_id = i.purchase_id
        WHERE r.pharmacy_id IN (SELECT pharmacy_id FROM pharmacy) AND i.drug_id IN (SELECT drug_id FROM drug)
        GROUP BY 1, 2),
  h AS (SELECT pharmacy_id, drug_id, SUM(quantity) AS held FROM stock WHERE abs(quantity) < 10000000000 GROUP BY 1, 2)
SELECT s.pharmacy_id, s.drug_id, CAST(sold AS BIGINT) AS sold, CAST(COALESCE(held, 0) AS BIGINT) AS on_hand,
       CAST(sold - COALESCE(held, 0) AS BIGINT) AS order_quantity
FROM s LEFT JOIN h ON h.pharmacy_id = s.pharmacy_id AND h.drug_id = s.drug_id
WHERE sold > COALESCE(held, 0)
"""


def stock_transfers(purchase: DataFrame, purchase_item: DataFrame, stock: DataFrame, pharmacy: DataFrame,
                    drug: DataFrame, hours: int = SALES_HOURS) -> DataFrame:
    """Which pharmacies hand spare stock to those of their city that lack it: `quantity` units of each drug.

    In each city the spare and the lacking units of a drug are laid out one after the other, largest first, and units
    at the same place belong together. So a transfer begins where a giver or a receiver begins, and
    two as-of joins find who is on either side there; givers are never paired with all receivers.
    """
    cities = pharmacy.groupBy("pharmacy_id").agg(F.max("city").alias("city")).where("city IS NOT NULL")
    known = sales_and_stock(purchase, purchase_item, stock, pharmacy, drug, hours).join(cities, "pharmacy_id")
    spare = F.least(F.col("on_hand") - F.coalesce("sold", F.lit(0)), F.col("on_hand"))
    lacking = F.when(F.col("sold") > F.col("on_hand"), F.col("on_hand") - F.col("sold"))
    amounts = materialize(known.select("city", *PAIR, F.coalesce(lacking, F.greatest(spare, F.lit(0))).alias("spare")).where(
        "spare <> 0"))
    place = ["city", "drug_id"]
    wanted = amounts.groupBy(*place).agg(F.min("spare").alias("low"), F.max("spare").alias("high")).where("low < 0 AND high > 0")
    amounts = amounts.join(wanted.select(*place), place, "left_semi")

    def laid_out(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.withColumn("units", F.abs("spare"))
        begun = total_before(rows, place, [F.desc("units"), F.asc("pharmacy_id")], "units", "begin")
        return begun.select(*place, "begin", F.col("pharmacy_id").alias(side),
                            (F.col("begin") + F.col("units")).alias(f"{side}_end"))

    givers = laid_out(amounts.where("spare > 0"), "from_pharmacy_id")
    receivers = laid_out(amounts.where("spare < 0"), "to_pharmacy_id")
    begins = givers.select(*place, "begin").union(receivers.select(*place, "begin")).distinct()
    for rows, side in ((givers, "from_pharmacy_id"), (receivers, "to_pharmacy_id")):
        begins = as_of_join(begins, rows.withColumnRenamed("begin", "since"), place, "begin", "since", [side, f"{side}_end"])
    return begins.withColumn("quantity", F.least("from_pharmacy_id_end", "to_pharmacy_id_end") - F.col("begin")).where(
        "from_pharmacy_id IS NOT NULL AND to_pharmacy_id IS NOT NULL AND quantity > 0").select(
        "drug_id", "from_pharmacy_id", "to_pharmacy_id", "quantity")


def stock_alternatives(stock_request: DataFrame, drug: DataFrame, stock: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """For each request that the asked pharmacy cannot fill, which others in its city can.

    The pharmacies of a city that hold a drug are numbered by what they have on hand, most first.
    A request takes the number of the last one that still has enough, which is how many can fill it, so
    no request is paired with every pharmacy.
    """
    unfilled = stock_availability(stock_request, drug, stock).where("NOT available").select("request_id", "drug_id")
    asked = unfilled.join(stock_request.select("request_id", "pharmacy_id", "quantity"), "request_id")
    cities = pharmacy.groupBy("pharmacy_id").agg(F.max("city").alias("city"))
    place = ["city", "drug_id"]
    holders = stock.where("drug_id IS NOT NULL").groupBy("pharmacy_id", "drug_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("on_hand")).join(cities, "pharmacy_id").where(
        "city IS NOT NULL")
    holders = materialize(number_within_groups(holders, place, [F.desc("on_hand"), F.asc("pharmacy_id")], "alternatives"))
    needs = asked.join(cities, "pharmacy_id", "left").select(
        "request_id", *place, (-F.col("quantity").cast("bigint")).alias("needed"))
    counted = as_of_join(needs, holders.select(*place, (-F.col("on_hand")).alias("held"), "alternatives",
                                               F.col("alternatives").alias("number")),
                         place, "needed", "held", ["alternatives"], tie=["number"])
    most = holders.where("alternatives = 1").select(*place, "pharmacy_id", "on_hand", F.lit(True).alias("found"))
    able = F.col("alternatives").isNotNull()
    return counted.join(most, place, "left").select(
        "request_id", "drug_id", F.coalesce("alternatives", F.lit(0)).cast("bigint").alias("alternatives"),
        F.when(able, F.col("pharmacy_id")).alias("pharmacy_id"), F.when(able, F.col("on_hand")).alias("on_hand"))


STOCK_ALTERNATIVES_SQL = f"""
WITH a AS ({STOCK_AVAILABILITY_SQL}),
  q AS (SELECT a.request_id, a.drug_id, r.pharmacy_id, r.quantity, p.city FROM a
        JOIN stock_request r ON r.request_id = a.request_id
        LEFT JOIN pharmacy p ON p.pharmacy_id = r.pharmacy_id WHERE a.available = false),
  h AS (SELECT s.pharmacy_id, s.drug_id, p.city, COALESCE(SUM(quantity), 0) AS on_hand
        FROM stock s JOIN pharmacy p ON p.pharmacy_id = s.pharmacy_id GROUP BY 1, 2, 3)
SELECT q.request_id, q.drug_id, COUNT(h.pharmacy_id) AS alternatives,
       arg_max(h.pharmacy_id, (h.on_hand, -h.pharmacy_id)) AS pharmacy_id, CAST(MAX(h.on_hand) AS BIGINT) AS on_hand
FROM q LEFT JOIN h ON h.city = q.city AND h.drug_id = q.drug_id AND h.pharmacy_id <> q.pharmacy_id
  AND h.on_hand >= q.quantity
GROUP BY 1, 2
"""


def stock_request_by_name_audit(stock_request: DataFrame, drug: DataFrame) -> DataFrame:
    """Requests whose drug name is in the catalog only without the blanks around it or in other case.

    `cause` says what keeps the exact lookup from finding it: `blanks`, `case` or `both`. `drug_id` is
    given where the name then fits one drug only.
    """
    name = F.col("drug_name")
    asked = stock_request.where("drug_name IS NOT NULL AND drug_id IS NULL").select("request_id", "drug_name")
    missed = asked.join(drug.select("drug_name").distinct(), "drug_name", "left_anti")
    forms = {"_trimmed": F.trim(name), "_lowered": F.lower(name), "_loose": F.lower(F.trim(name))}
    rows, names = missed.withColumns(forms), drug.where("drug_name IS NOT NULL").withColumns(forms)
    for form in ("_trimmed", "_lowered"):
        rows = rows.join(names.select(form).distinct().withColumn(f"{form}_found", F.lit(True)), form, "left")
    loose = names.groupBy("_loose").agg(F.count("*").alias("matches"), F.min("drug_id").alias("_first"))
    return rows.join(loose, "_loose").select(
        "request_id", "drug_name", "matches", F.when(F.col("matches") == 1, F.col("_first")).alias("drug_id"),
        F.when(F.col("_trimmed_found"), "blanks").when(F.col("_lowered_found"), "case").otherwise("both").alias("cause"))


STOCK_REQUEST_BY_NAME_AUDIT_SQL = """
SELECT r.request_id, r.drug_name, COUNT(*) AS matches, CASE WHEN COUNT(*) = 1 THEN MIN(d.drug_id) END AS drug_id,
       CASE WHEN bool_or(trim(d.drug_name, ' ') = trim(r.drug_name, ' ')) THEN 'blanks'
            WHEN bool_or(lower(d.drug_name) = lower(r.drug_name)) THEN 'case' ELSE 'both' END AS cause
FROM stock_request r JOIN drug d ON lower(trim(d.drug_name, ' ')) = lower(trim(r.drug_name, ' '))
WHERE r.drug_id IS NULL AND r.drug_name NOT IN (SELECT drug_name FROM drug)
GROUP BY 1, 2
"""


def sales_forecast(purchase: DataFrame, purchase_item: DataFrame, first_day: str, last_day: str, days: int = 30) -> DataFrame:
    """Units of each drug that each pharmacy is expected to sell in the `days` after `last_day`.

    The forecast is the pair's average from `first_day` to `last_day`. On two years of sales, giving recent months more
    weight made forecasts worse. Later purchases have no influence.
    """
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    history = purchase.where(F.to_date("purchased_at").between(F.lit(first), F.lit(last)) & F.col("pharmacy_id").isNotNull())
    sold = units_sold(history, purchase_item.where("drug_id IS NOT NULL"))
    return sold.select(*PAIR, (F.col("sold") * days / ((last - first).days + 1)).alias("units_forecast"))


STOCK_TRANSFERS_SQL = """
WITH r AS (SELECT DISTINCT purchase_id, pharmacy_id FROM purchase
           WHERE purchased_at > (SELECT MAX(purchased_at) FROM purchase) - INTERVAL 720 HOUR),
  i AS (SELECT DISTINCT * FROM purchase_item WHERE abs(quantity) < 100000),
  s AS (SELECT r.pharmacy_id, i.drug_id, SUM(quantity) AS sold FROM i JOIN r ON r.purchase_id = i.purchase_id GROUP BY 1, 2),
  h AS (SELECT pharmacy_id, drug_id, SUM(quantity) AS held FROM stock WHERE abs(quantity) < 10000000000 GROUP BY 1, 2),
  b AS (SELECT COALESCE(s.pharmacy_id, h.pharmacy_id) AS pharmacy_id, COALESCE(s.drug_id, h.drug_id) AS drug_id,
          s.sold, COALESCE(held, 0) AS held FROM s FULL JOIN h ON h.pharmacy_id = s.pharmacy_id AND h.drug_id = s.drug_id),
  k AS (SELECT p.city, b.*, CASE WHEN sold > held THEN sold - held ELSE 0 END AS lack,
          greatest(least(held - COALESCE(sold, 0), held), 0) AS spare
        FROM b JOIN pharmacy p ON p.pharmacy_id = b.pharmacy_id WHERE b.drug_id IN (SELECT drug_id FROM drug)),
  g AS (SELECT *, SUM(spare) OVER (PARTITION BY city, drug_id ORDER BY spare DESC, pharmacy_id) AS stop FROM k WHERE spare > 0),
  t AS (SELECT *, SUM(lack) OVER (PARTITION BY city, drug_id ORDER BY lack DESC, pharmacy_id) AS stop FROM k WHERE lack > 0)
SELECT g.drug_id, g.pharmacy_id AS from_pharmacy_id, t.pharmacy_id AS to_pharmacy_id,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.spare, t.stop - t.lack) AS BIGINT) AS quantity
FROM g JOIN t ON t.city = g.city AND t.drug_id = g.drug_id AND g.stop - g.spare < t.stop AND t.stop - t.lack < g.stop
"""
