"""Purchase details, receipts and the city price average, for many keys at once.

Each procedure answers for one key at a time in a database session. Here each
is one join-and-aggregate plan over all requested keys; "no row found" and
"divide by zero" become outer-join cases and rows of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import exact_mean, number_text
from rxspark.operators.keys import number_within_groups

def _requested(purchase: DataFrame, purchase_item: DataFrame, drug: DataFrame,
               ids: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(found purchases with totals, unknown ids, sale lines of found purchases with drug names)."""
    if ids is None:
        ids = purchase.select("purchase_id").unionByName(purchase_item.select("purchase_id"))
    ids = ids.select("purchase_id").distinct()
    totals = purchase.groupBy("purchase_id").agg(F.max("total").alias("total"))
    found = ids.join(totals, "purchase_id")
    missing = ids.join(totals, "purchase_id", "left_anti")
    # A purchase with many lines is a hot key on the large side of an inner
    # join, which adaptive execution can split; purchases without lines come
    # from an anti join instead of an outer join.
    lines = (
        purchase_item.select("purchase_id", "item_id", "drug_id", "quantity")
        .join(drug.select("drug_id", "drug_name"), "drug_id")
        .join(found.select("purchase_id"), "purchase_id")
    )
    return found, missing, lines


def purchase_details(purchase: DataFrame, purchase_item: DataFrame, drug: DataFrame,
                     ids: DataFrame | None = None) -> DataFrame:
    """Stored total and named lines of each requested purchase, or a not-found row.

    `ids` (a `purchase_id` column) defaults to every id in purchase or purchase_item.
    A found purchase gives one row per line whose drug exists, or one row with null
    line columns; an unknown id gives one row with found false. The total is the
    stored one, not the sum of the lines.
    """
    found, missing, lines = _requested(purchase, purchase_item, drug, ids)
    with_lines = found.join(lines, "purchase_id").select(
        "purchase_id", F.lit(True).alias("found"), "total", "item_id", "drug_name", "quantity"
    )
    no_lines = found.join(lines.select("purchase_id").distinct(), "purchase_id", "left_anti").select(
        "purchase_id",
        F.lit(True).alias("found"),
        "total",
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("string").alias("drug_name"),
        F.lit(None).cast("int").alias("quantity"),
    )
    unknown = missing.select(
        "purchase_id",
        F.lit(False).alias("found"),
        F.lit(None).cast("decimal(10,2)").alias("total"),
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("string").alias("drug_name"),
        F.lit(None).cast("int").alias("quantity"),
    )
    return with_lines.unionByName(no_lines).unionByName(unknown)


PURCHASE_DETAILS_SQL = """
WITH ids AS (SELECT purchase_id FROM purchase UNION SELECT purchase_id FROM purchase_item),
     totals AS (SELECT purchase_id, MAX(total) AS total FROM purchase GROUP BY purchase_id),
     lines AS (SELECT i.purchase_id, i.item_id, d.drug_name, i.quantity
               FROM purchase_item i JOIN drug d ON d.drug_id = i.drug_id)
SELECT ids.purchase_id, t.purchase_id IS NOT NULL AS found, t.total,
       l.item_id, l.drug_name, l.quantity
FROM ids LEFT JOIN totals t ON t.purchase_id = ids.purchase_id
LEFT JOIN lines l ON l.purchase_id = ids.purchase_id AND t.purchase_id IS NOT NULL
"""


def purchase_receipts(purchase: DataFrame, purchase_item: DataFrame, drug: DataFrame,
                      ids: DataFrame | None = None) -> DataFrame:
    """Receipt text of each requested purchase: line 0 is the header, then one line per item.

    The same ids and lines as `purchase_details`. Lines follow item_id, then
    quantity, then drug name. Totals print in plain notation without trailing
    zeros; nulls print as empty text. An unknown id gets only a not-found line.
    """
    found, missing, lines = _requested(purchase, purchase_item, drug, ids)
    pid = F.col("purchase_id").cast("string")
    found_headers = found.select(
        "purchase_id",
        F.lit(0).alias("line_no"),
        F.concat_ws("", F.lit("Purchase with ID "), pid, F.lit(" has a total amount of "),
                    F.coalesce(number_text("total"), F.lit(""))).alias("text"),
    )
    missing_headers = missing.select(
        "purchase_id",
        F.lit(0).alias("line_no"),
        F.concat_ws("", F.lit("Purchase with ID "), pid, F.lit(" not found")).alias("text"),
    )
    numbered = number_within_groups(lines.drop("drug_id"), ["purchase_id"],
                                    ["item_id", "quantity", "drug_name"], "line_no")
    body = numbered.select(
        "purchase_id",
        "line_no",
        F.concat_ws("", F.lit("  "), F.coalesce("drug_name", F.lit("")), F.lit(": "),
                    F.coalesce(F.col("quantity").cast("string"), F.lit(""))).alias("text"),
    )
    return found_headers.unionByName(missing_headers).unionByName(body)


# Message texts of the city price average: the mean, or no drugs in the city.
CITY_MESSAGE_PREFIX = "Průměrná cena za lék: "
CITY_EMPTY_PREFIX = "Neexistují žádné léky ve městě "


def city_avg_price(pharmacy: DataFrame, stock: DataFrame, drug: DataFrame,
                   cities: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Mean price over the distinct (drug, price) pairs stocked in each requested city.

    Requested cities default to every pharmacy city; a list or a `city` column
    adds more. A drug stocked in two pharmacies of a city counts once, two drugs
    at one price count twice. A city with no pairs gets count 0, a null mean and
    the no-drugs message.
    """
    spark = pharmacy.sparkSession
    requested = pharmacy.select("city")
    if isinstance(cities, DataFrame):
        requested = requested.unionByName(cities.select("city"))
    elif cities:
        requested = requested.unionByName(spark.createDataFrame([(c,) for c in cities], "city string"))
    requested = requested.distinct()
    pairs = (
        stock.select("pharmacy_id", "drug_id")
        .join(pharmacy.select("pharmacy_id", "city"), "pharmacy_id")
        .join(drug.select("drug_id", "price"), "drug_id")
        .select("city", "drug_id", "price")
        .distinct()
    )
    per_city = pairs.groupBy("city").agg(
        F.count("*").alias("drug_count"),
        F.sum("price").alias("_sum"),
        F.count("price").alias("_priced"),
    )
    mean = F.when(F.col("_priced") == F.col("drug_count"), exact_mean(F.col("_sum"), F.col("drug_count")))
    joined = requested.join(per_city, "city", "left").withColumn("_mean", mean)
    count = F.coalesce(F.col("drug_count"), F.lit(0)).cast("bigint")
    message = F.when(
        count == 0,
        F.concat_ws("", F.lit(CITY_EMPTY_PREFIX), F.col("city"), F.lit(".")),
    ).otherwise(F.concat_ws("", F.lit(CITY_MESSAGE_PREFIX), F.coalesce(number_text("_mean"), F.lit(""))))
    return joined.select(
        "city",
        count.alias("drug_count"),
        F.col("_mean").cast("double").alias("avg_price"),
        message.alias("message"),
    )


PURCHASE_RECEIPTS_SQL = r"""
WITH d AS (""" + PURCHASE_DETAILS_SQL + r"""),
  h AS (SELECT DISTINCT purchase_id, found, total FROM d),
  l AS (SELECT purchase_id, CAST(row_number() OVER (PARTITION BY purchase_id
                ORDER BY item_id NULLS FIRST, quantity NULLS FIRST, drug_name NULLS FIRST) AS INTEGER) AS line_no,
               '  ' || COALESCE(drug_name, '') || ': ' || COALESCE(CAST(quantity AS VARCHAR), '') AS text
        FROM d WHERE item_id IS NOT NULL)
SELECT purchase_id, 0 AS line_no,
  CASE WHEN found THEN 'Purchase with ID ' || CAST(purchase_id AS VARCHAR) || ' has a total amount of '
         || COALESCE(regexp_replace(regexp_replace(CAST(total AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''), '')
       ELSE 'Purchase with ID ' || CAST(purchase_id AS VARCHAR) || ' not found' END AS text
FROM h
UNION ALL
SELECT * FROM l
"""


# The mean is computed in exact integer arithmetic: cents summed, then scaled to
# 20 decimal places with rounding half away from zero, as the decimal division does.
CITY_AVG_PRICE_SQL = """
WITH pairs AS (SELECT DISTINCT ph.city, s.drug_id, d.price
               FROM stock s JOIN pharmacy ph ON ph.pharmacy_id = s.pharmacy_id
               JOIN drug d ON d.drug_id = s.drug_id),
  agg AS (SELECT city, COUNT(*) AS n, COUNT(price) AS priced, SUM(CAST(price * 100 AS HUGEINT)) AS cents
          FROM pairs GROUP BY 1),
  cities AS (SELECT city FROM pharmacy UNION SELECT '{extra_city}'),
  m AS (SELECT c.city, COALESCE(a.n, 0) AS n, CASE WHEN a.priced = a.n THEN a.cents END AS cents
        FROM cities c LEFT JOIN agg a ON a.city = c.city),
  q AS (SELECT *, CASE WHEN cents IS NOT NULL AND n > 0 THEN
          (abs(cents) * CAST('1000000000000000000' AS HUGEINT) * 2 + n) // (2 * n) END AS scaled,
          cents < 0 AS negative
        FROM m),
  t AS (SELECT *, CASE WHEN scaled IS NOT NULL THEN
          CASE WHEN negative AND scaled > 0 THEN '-' ELSE '' END
          || CAST(scaled // CAST('100000000000000000000' AS HUGEINT) AS VARCHAR)
          || CASE WHEN scaled % CAST('100000000000000000000' AS HUGEINT) = 0 THEN ''
                  ELSE '.' || rtrim(lpad(CAST(scaled % CAST('100000000000000000000' AS HUGEINT) AS VARCHAR),
                                         20, '0'), '0') END END AS mean_text
        FROM q)
SELECT city, CAST(n AS BIGINT) AS drug_count, CAST(CAST(mean_text AS DECIMAL(38,20)) AS DOUBLE) AS avg_price,
  CASE WHEN n = 0 THEN 'Neexistují žádné léky ve městě ' || city || '.'
       ELSE 'Průměrná cena za lék: ' || COALESCE(mean_text, '') END AS message
FROM t
"""
