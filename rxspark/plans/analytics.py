"""Sales, stock and data-quality analytics beyond the fixed reports.

Identical resent purchase rows count once wherever a purchase is counted; the
sale lines themselves keep their repeats unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxspark.functions import month_of, without_slashes
from rxspark.operators.guards import purchase_pharmacy


def monthly_pharmacy_revenue(purchase: DataFrame) -> DataFrame:
    """Distinct purchases and exact revenue per pharmacy and calendar month."""
    return (
        purchase.where(F.col("pharmacy_id").isNotNull())
        .distinct()
        .groupBy("pharmacy_id", month_of("purchased_at").alias("month"))
        .agg(
            F.countDistinct("purchase_id").alias("purchases"),
            F.sum("total").cast("decimal(20,2)").alias("revenue"),
        )
    )


MONTHLY_PHARMACY_REVENUE_SQL = """
SELECT pharmacy_id, strftime(purchased_at, '%Y-%m') AS month,
       COUNT(DISTINCT purchase_id) AS purchases, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM purchase WHERE pharmacy_id IS NOT NULL)
GROUP BY 1, 2
"""


def top_drugs_by_city(purchase_item: DataFrame, purchase: DataFrame, pharmacy: DataFrame,
                      top: int = 10) -> DataFrame:
    """The `top` drugs by units sold per exact city name, ties broken by drug_id.

    Units are summed per (city, drug) before ranking, so the window only sees
    one row per drug of a city. Spark also plans a partial top-`top` per input
    partition before the shuffle on city (a window group limit), so each
    city's window holds at most `top` rows per partition, however many drugs
    the city sells.
    """
    lines = purchase_item.where(F.col("drug_id").isNotNull() & F.col("quantity").isNotNull())
    cities = pharmacy.select(F.col("pharmacy_id").alias("_pharmacy_id"), "city")
    units = (
        lines.join(purchase_pharmacy(purchase), "purchase_id")
        .join(cities, "_pharmacy_id")
        .groupBy("city", "drug_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("units"), F.asc("drug_id")))
    return (
        units.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("city", "rank", "drug_id", "units")
    )


TOP_DRUGS_BY_CITY_SQL = """
WITH pp AS (SELECT purchase_id, MAX(pharmacy_id) AS pharmacy_id FROM purchase GROUP BY 1),
  u AS (SELECT ph.city, i.drug_id, CAST(SUM(i.quantity) AS BIGINT) AS units
        FROM purchase_item i JOIN pp ON pp.purchase_id = i.purchase_id
        JOIN pharmacy ph ON ph.pharmacy_id = pp.pharmacy_id
        WHERE i.drug_id IS NOT NULL AND i.quantity IS NOT NULL
        GROUP BY 1, 2),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY units DESC, drug_id) AS INTEGER)
          AS rank FROM u)
SELECT city, rank, drug_id, units FROM r WHERE rank <= 10
"""


def uncovered_rx_drugs(drug: DataFrame, coverage: DataFrame, purchase_item: DataFrame) -> DataFrame:
    """Prescription-only drugs without any listed contribution, with their sale-line counts."""
    covered = coverage.where(F.col("amount").isNotNull()).select("drug_id").distinct()
    sold = purchase_item.groupBy("drug_id").agg(F.count("*").alias("lines_sold"))
    return (
        drug.where(F.col("rx_only") == 1)
        .join(covered, "drug_id", "left_anti")
        .join(sold, "drug_id", "left")
        .select("drug_id", "drug_name", F.coalesce("lines_sold", F.lit(0)).cast("bigint").alias("lines_sold"))
    )


UNCOVERED_RX_DRUGS_SQL = """
SELECT d.drug_id, d.drug_name,
       (SELECT COUNT(*) FROM purchase_item i WHERE i.drug_id = d.drug_id) AS lines_sold
FROM drug d
WHERE d.rx_only = 1
  AND NOT EXISTS (SELECT 1 FROM coverage c WHERE c.drug_id = d.drug_id AND c.amount IS NOT NULL)
"""


def purchase_total_reconciliation(purchase: DataFrame, purchase_item: DataFrame, drug: DataFrame) -> DataFrame:
    """Stored total of each purchase against the value of its lines at catalog prices."""
    totals = purchase.select("purchase_id", "total").distinct()
    prices = drug.select("drug_id", "price")
    value = F.when(
        F.col("quantity").isNotNull() & F.col("price").isNotNull(), F.col("quantity") * F.col("price")
    )
    per_purchase = (
        purchase_item.select("purchase_id", "drug_id", "quantity")
        .join(prices, "drug_id", "left")
        .groupBy("purchase_id")
        .agg(F.count("*").alias("lines"), F.sum(value).cast("decimal(38,2)").alias("line_value"))
    )
    return totals.join(per_purchase, "purchase_id", "left").select(
        "purchase_id",
        "total",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "line_value",
        (F.col("total") - F.col("line_value")).cast("decimal(38,2)").alias("difference"),
    )


PURCHASE_TOTAL_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT purchase_id, total FROM purchase),
  l AS (SELECT i.purchase_id, COUNT(*) AS lines,
               CAST(SUM(CASE WHEN i.quantity IS NOT NULL AND d.price IS NOT NULL
                             THEN i.quantity * d.price END) AS DECIMAL(38,2)) AS line_value
        FROM purchase_item i LEFT JOIN drug d ON d.drug_id = i.drug_id GROUP BY 1)
SELECT t.purchase_id, t.total, CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines, l.line_value,
       CAST(t.total - l.line_value AS DECIMAL(38,2)) AS difference
FROM t LEFT JOIN l ON l.purchase_id = t.purchase_id
"""

LATE_AFTER_SECONDS = 172800


def purchase_lags(purchase: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Each distinct purchase with its recording lag in whole seconds and a decision."""
    lag = F.expr("timestampdiff(SECOND, purchased_at, recorded_at)")
    return (
        purchase.distinct()
        .withColumn("lag_seconds", lag.cast("bigint"))
        .withColumn(
            "decision",
            F.when(F.col("lag_seconds") > late_after_seconds, F.lit("quarantined")).otherwise(F.lit("accepted")),
        )
    )


LATE_PURCHASE_QUARANTINE_SQL = """
SELECT purchase_id, lag_seconds,
       CASE WHEN lag_seconds > 172800 THEN 'quarantined' ELSE 'accepted' END AS decision
FROM (SELECT DISTINCT purchase_id,
        CAST(trunc((epoch_us(recorded_at) - epoch_us(purchased_at)) / 1000000.0) AS BIGINT) AS lag_seconds
      FROM purchase)
"""


def approx_distinct_patients(membership: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct patients (birth numbers without '/') per insurer.

    Each insurer gets a fixed-size HyperLogLog sketch (2^lg_config_k buckets,
    about 0.4% standard error at the default), built per partition and merged,
    so neither the patients nor their count per insurer are ever shuffled.
    """
    sketch = F.hll_sketch_agg(without_slashes("birth_number"), lg_config_k)
    return membership.groupBy("insurer_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("patients_estimate")
    )


def approx_total_quantiles(purchase: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of purchase totals per pharmacy.

    Each estimate is an actual total whose rank is within n / `accuracy` of the
    exact rank (0.1% at the default, ten times inside a 1% tolerance). The
    sketch per pharmacy has a bounded size and merges across partitions, so a
    pharmacy with a third of all purchases never has them in one task's memory.
    """
    rows = purchase.where(F.col("total").isNotNull() & F.col("pharmacy_id").isNotNull()).distinct()
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("pharmacy_id")
        .agg(F.count("*").alias("purchases"), q.alias("_q"))
        .select(
            "pharmacy_id",
            "purchases",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        )
    )


def approx_hot_drugs(purchase_item: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drugs with at least `min_share` of all sale lines, with their shares.

    The counts are exact: a grouped count per drug is catalog-sized and folds
    map-side, so a sketch would save nothing. Exact shares are within any
    estimation tolerance.
    """
    counts = purchase_item.groupBy("drug_id").agg(F.count("*").alias("_n"))
    total = purchase_item.select(F.count("*")).scalar()
    shares = counts.select("drug_id", (F.col("_n") / total).cast("double").alias("share_estimate"))
    return shares.where(F.col("drug_id").isNotNull() & (F.col("share_estimate") >= min_share))


APPROX_HOT_DRUGS_SQL = """
SELECT drug_id, COUNT(*) / (SELECT COUNT(*) FROM purchase_item) AS share_estimate
FROM purchase_item WHERE drug_id IS NOT NULL
GROUP BY drug_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM purchase_item)
"""
