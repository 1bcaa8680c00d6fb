"""Dispensing records, insurer billing and stock availability.

A prescription names a patient only by birth number, and several insurers may
cover one drug, so billing needs the membership feed (birth number -> insurer).
A sale line is claimable from one insurer only when every step of that chain
is unambiguous:

* its purchase exists,
* the purchase's prescriptions name exactly one birth number (compared with
  every '/' removed),
* that birth number maps to exactly one insurer,
* the (insurer, drug) pair lists exactly one distinct non-null amount, and
* the drug's price and the line's quantity are known.

The insurer is paid the lesser of its listed amount and the drug's price per
unit. Identical repeated input rows count once. Each step of the chain is an
aggregate keyed on its own lookup key, so a frequent patient, the dominant
insurer or a hot drug is folded map-side before the join that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import month_of, without_slashes
from rxspark.operators.guards import with_drug_known
from rxspark.operators.coverage_import import amounts_in_force
from rxspark.operators.keys import as_of_join
from rxspark.operators.lookup import resolve_keys
from rxspark.sources.store import Store


def purchase_patients(prescription: DataFrame) -> DataFrame:
    """Per purchase: `_patients` distinct birth numbers (no '/') and `birth_number` when unique."""
    return (
        prescription.select("purchase_id", without_slashes("birth_number").alias("_bn"))
        .distinct()
        .groupBy("purchase_id")
        .agg(F.count("*").alias("_patients"), F.max("_bn").alias("birth_number"))
    )


def patient_insurers(membership: DataFrame) -> DataFrame:
    """Per birth number (no '/'): `_insurers` distinct insurers and `insurer_id` when unique."""
    return (
        membership.select(without_slashes("birth_number").alias("birth_number"), "insurer_id")
        .distinct()
        .groupBy("birth_number")
        .agg(F.count("*").alias("_insurers"), F.max("insurer_id").alias("insurer_id"))
    )


def pair_amount_counts(coverage: DataFrame) -> DataFrame:
    """Per (insurer, drug): `_amounts` distinct non-null amounts and the amount when unique."""
    return (
        coverage.where(F.col("amount").isNotNull() & F.col("drug_id").isNotNull())
        .select("insurer_id", "drug_id", "amount")
        .distinct()
        .groupBy("insurer_id", "drug_id")
        .agg(F.count("*").alias("_amounts"), F.max("amount").alias("amount"))
    )


def pair_amounts(coverage: DataFrame) -> DataFrame:
    """Per (insurer, drug) with exactly one distinct non-null amount: that amount."""
    return pair_amount_counts(coverage).where(F.col("_amounts") == 1).drop("_amounts")


def insured_lines(purchase: DataFrame, prescription: DataFrame, purchase_item: DataFrame,
                  membership: DataFrame) -> DataFrame:
    """Distinct sale lines of prescription purchases whose patient has exactly one insurer.

    Adds purchased_at, birth_number (without '/') and insurer_id to the line.
    """
    sales = purchase.groupBy("purchase_id").agg(F.max("purchased_at").alias("purchased_at"))
    patients = purchase_patients(prescription).where(F.col("_patients") == 1).drop("_patients")
    insurers = patient_insurers(membership).where(F.col("_insurers") == 1).drop("_insurers")
    lines = purchase_item.distinct().where(F.col("quantity").isNotNull() & F.col("drug_id").isNotNull())
    return lines.join(sales, "purchase_id").join(patients, "purchase_id").join(insurers, "birth_number")


def claimable_lines(purchase: DataFrame, prescription: DataFrame, purchase_item: DataFrame,
                    drug: DataFrame, coverage: DataFrame, membership: DataFrame) -> DataFrame:
    """Claimable sale lines: item and purchase ids, insurer_id, month, drug_id, quantity,
    price, the insurer's amount per unit, the claim and the patient's birth_number."""
    prices = drug.where(F.col("price").isNotNull()).select("drug_id", "price").distinct()
    return (
        insured_lines(purchase, prescription, purchase_item, membership)
        .join(pair_amounts(coverage), ["insurer_id", "drug_id"])
        .join(prices, "drug_id")
        .select(
            "item_id",
            "purchase_id",
            "insurer_id",
            month_of("purchased_at").alias("month"),
            "drug_id",
            "quantity",
            "price",
            "amount",
            (F.col("quantity") * F.least("amount", "price")).alias("claim"),
            "birth_number",
        )
    )


def statements_at_sale_date(purchase: DataFrame, prescription: DataFrame, purchase_item: DataFrame,
                            drug: DataFrame, coverage: DataFrame, membership: DataFrame, feed: DataFrame,
                            insurer: DataFrame) -> DataFrame:
    """Insurer statements billed at the contribution in force when each line was sold.

    The amount in force for a line is that of the pair's latest row of `amounts_in_force`
    sent at or before the sale, found by an as-of join;
    a line sold before any feed row of its pair falls back to the listed coverage
    amount (when it is one distinct amount). Lines with neither are not claimed.
    Otherwise the rules of `insurer_statements` apply.
    """
    prices = drug.where(F.col("price").isNotNull()).select("drug_id", "price").distinct()
    lines = insured_lines(purchase, prescription, purchase_item, membership).join(prices, "drug_id")
    history = amounts_in_force(feed, drug, insurer).select(
        "insurer_id", "drug_id", "sent_at", "seq", F.col("amount").alias("_feed_amount")
    )
    dated = as_of_join(lines, history, ["insurer_id", "drug_id"], "purchased_at", "sent_at",
                       ["_feed_amount"], tie=["seq"])
    listed = pair_amounts(coverage).withColumnRenamed("amount", "_listed")
    amount = F.coalesce("_feed_amount", "_listed")
    return (
        dated.join(listed, ["insurer_id", "drug_id"], "left")
        .where(amount.isNotNull())
        .groupBy("insurer_id", month_of("purchased_at").alias("month"), "drug_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity") * F.least(amount, F.col("price"))).cast("decimal(38,2)").alias("claimed"),
        )
    )


def patient_copayments(claims: DataFrame) -> DataFrame:
    """Per claimable line: what the insurer pays and what the patient pays at the counter.

    The insurer pays the lesser of its amount and the price per unit; the patient
    pays the rest of the line's value at catalog price.
    """
    value = F.col("quantity") * F.col("price")
    return claims.select(
        "item_id",
        "purchase_id",
        "insurer_id",
        "drug_id",
        "quantity",
        F.col("claim").cast("decimal(38,2)").alias("insurer_share"),
        (value - F.col("claim")).cast("decimal(38,2)").alias("patient_share"),
    )


def uncovered_prescription_lines(purchase: DataFrame, prescription: DataFrame, purchase_item: DataFrame,
                                 coverage: DataFrame, membership: DataFrame) -> DataFrame:
    """Per insurer and drug: prescription lines of its members it cannot be billed for.

    The patient maps to exactly one insurer, but that insurer lists no amount
    for the drug ('not_covered') or several different ones ('conflicting_amounts').
    """
    counts = pair_amount_counts(coverage).drop("amount")
    reason = F.when(F.col("_amounts").isNull(), F.lit("not_covered")).when(
        F.col("_amounts") > 1, F.lit("conflicting_amounts")
    )
    return (
        insured_lines(purchase, prescription, purchase_item, membership)
        .join(counts, ["insurer_id", "drug_id"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("insurer_id", "drug_id", "reason")
        .agg(F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("units"))
    )


CLAIMABLE_LINES_SQL = """
WITH sales AS (SELECT purchase_id, MAX(purchased_at) AS purchased_at FROM purchase GROUP BY 1),
  rx AS (SELECT purchase_id, COUNT(*) AS n, MAX(bn) AS bn
         FROM (SELECT DISTINCT purchase_id, replace(birth_number, '/', '') AS bn FROM prescription)
         GROUP BY 1),
  mem AS (SELECT bn, COUNT(*) AS n, MAX(insurer_id) AS insurer_id
          FROM (SELECT DISTINCT replace(birth_number, '/', '') AS bn, insurer_id FROM membership)
          GROUP BY 1),
  amt AS (SELECT insurer_id, drug_id, COUNT(*) AS n, MAX(amount) AS amount
          FROM (SELECT DISTINCT insurer_id, drug_id, amount FROM coverage
                WHERE amount IS NOT NULL AND drug_id IS NOT NULL)
          GROUP BY 1, 2),
  prices AS (SELECT DISTINCT drug_id, price FROM drug WHERE price IS NOT NULL),
  lines AS (SELECT DISTINCT * FROM purchase_item WHERE quantity IS NOT NULL AND drug_id IS NOT NULL),
  insured AS (
    SELECT l.*, s.purchased_at, rx.bn, mem.insurer_id
    FROM lines l
    JOIN sales s ON s.purchase_id = l.purchase_id
    JOIN rx ON rx.purchase_id = l.purchase_id AND rx.n = 1
    JOIN mem ON mem.bn = rx.bn AND mem.n = 1),
  claim AS (
    SELECT i.item_id, i.purchase_id, i.insurer_id, strftime(i.purchased_at, '%Y-%m') AS month, i.drug_id,
           i.quantity, p.price, amt.amount, i.quantity * least(amt.amount, p.price) AS claim, i.bn
    FROM insured i
    JOIN amt ON amt.insurer_id = i.insurer_id AND amt.drug_id = i.drug_id AND amt.n = 1
    JOIN prices p ON p.drug_id = i.drug_id)
"""

PATIENT_COPAYMENTS_SQL = CLAIMABLE_LINES_SQL + """
SELECT item_id, purchase_id, insurer_id, drug_id, quantity, CAST(claim AS DECIMAL(38,2)) AS insurer_share,
       CAST(quantity * price - claim AS DECIMAL(38,2)) AS patient_share
FROM claim
"""

STATEMENTS_AT_SALE_DATE_SQL = CLAIMABLE_LINES_SQL + """,
  usable AS (SELECT DISTINCT insurer_id, drug_id, seq, amount, sent_at FROM coverage_feed
             WHERE drug_id IN (SELECT drug_id FROM drug) AND amount IS NOT NULL
               AND insurer_id IN (SELECT insurer_id FROM insurer)),
  feed AS (SELECT * FROM usable u WHERE NOT EXISTS (
             SELECT 1 FROM usable o WHERE o.insurer_id = u.insurer_id AND o.drug_id = u.drug_id
                                      AND o.sent_at <= u.sent_at AND o.seq > u.seq)),
  priced AS (SELECT i.*, p.price FROM insured i JOIN prices p ON p.drug_id = i.drug_id),
  dated AS (SELECT priced.*, feed.amount AS feed_amount FROM priced
            ASOF LEFT JOIN feed ON priced.insurer_id = feed.insurer_id AND priced.drug_id = feed.drug_id
                               AND priced.purchased_at >= feed.sent_at),
  billed AS (SELECT d.*, COALESCE(d.feed_amount, CASE WHEN amt.n = 1 THEN amt.amount END) AS used
             FROM dated d LEFT JOIN amt ON amt.insurer_id = d.insurer_id AND amt.drug_id = d.drug_id)
SELECT insurer_id, strftime(purchased_at, '%Y-%m') AS month, drug_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * least(used, price)) AS DECIMAL(38,2)) AS claimed
FROM billed WHERE used IS NOT NULL GROUP BY 1, 2, 3
"""

UNCOVERED_PRESCRIPTION_LINES_SQL = CLAIMABLE_LINES_SQL + """
SELECT i.insurer_id, i.drug_id,
       CASE WHEN amt.n IS NULL THEN 'not_covered' ELSE 'conflicting_amounts' END AS reason,
       COUNT(*) AS lines, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM insured i LEFT JOIN amt ON amt.insurer_id = i.insurer_id AND amt.drug_id = i.drug_id
WHERE amt.n IS NULL OR amt.n > 1
GROUP BY 1, 2, 3
"""


def insurer_statements(claims: DataFrame) -> DataFrame:
    """Per insurer, month and drug: units dispensed on prescription and the amount claimed."""
    return claims.groupBy("insurer_id", "month", "drug_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("claim").cast("decimal(38,2)").alias("claimed"),
    )


INSURER_STATEMENTS_SQL = CLAIMABLE_LINES_SQL + """
SELECT insurer_id, month, drug_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(claim) AS DECIMAL(38,2)) AS claimed
FROM claim GROUP BY 1, 2, 3
"""

STATEMENT_SCHEMA = "month string, drug_id bigint, units bigint, claimed decimal(38,2), insurer_id bigint"


def export_statements(store: Store, statements: DataFrame, name: str = "insurer_statements") -> DataFrame:
    """Write statements as CSV with a header, one folder per insurer, and read them back.

    The write is partitioned by insurer_id without first shuffling by it: the
    dominant insurer holds over half of all rows, and shuffling on it would put
    that half into one task. Each task writes its own file per insurer instead.
    """
    store.write(name, statements, partition_by=["insurer_id"], fmt="csv", header="true")
    back = store.read(name, fmt="csv", header="true", schema=STATEMENT_SCHEMA)
    return back.select("insurer_id", "month", "drug_id", "units", "claimed")


def insurer_claim_totals(claims: DataFrame) -> DataFrame:
    """Per insurer and month: units, amount claimed and distinct patients behind the lines."""
    return claims.groupBy("insurer_id", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("claim").cast("decimal(38,2)").alias("claimed"),
        F.countDistinct("birth_number").alias("patients"),
    )


INSURER_CLAIM_TOTALS_SQL = CLAIMABLE_LINES_SQL + """
SELECT insurer_id, month, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(claim) AS DECIMAL(38,2)) AS claimed, COUNT(DISTINCT bn) AS patients
FROM claim GROUP BY 1, 2
"""


def unbillable_prescriptions(prescription: DataFrame, purchase: DataFrame, membership: DataFrame) -> DataFrame:
    """Prescription purchases that cannot be billed, with the first failing reason."""
    known = purchase.select("purchase_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_purchase"))
        .when(F.col("_patients") > 1, F.lit("several_patients"))
        .when(F.col("_insurers").isNull(), F.lit("no_membership"))
        .when(F.col("_insurers") > 1, F.lit("several_insurers"))
    )
    return (
        purchase_patients(prescription)
        .join(known, "purchase_id", "left")
        .join(patient_insurers(membership).drop("insurer_id"), "birth_number", "left")
        .select("purchase_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


UNBILLABLE_PRESCRIPTIONS_SQL = """
WITH rx AS (SELECT purchase_id, COUNT(*) AS n, MAX(bn) AS bn
            FROM (SELECT DISTINCT purchase_id, replace(birth_number, '/', '') AS bn FROM prescription)
            GROUP BY 1),
  mem AS (SELECT bn, COUNT(*) AS n
          FROM (SELECT DISTINCT replace(birth_number, '/', '') AS bn, insurer_id FROM membership)
          GROUP BY 1),
  r AS (SELECT rx.purchase_id,
          CASE WHEN NOT EXISTS (SELECT 1 FROM purchase p WHERE p.purchase_id = rx.purchase_id) THEN 'no_purchase'
               WHEN rx.n > 1 THEN 'several_patients'
               WHEN mem.n IS NULL THEN 'no_membership'
               WHEN mem.n > 1 THEN 'several_insurers' END AS reason
        FROM rx LEFT JOIN mem ON mem.bn = rx.bn)
SELECT purchase_id, reason FROM r WHERE reason IS NOT NULL
"""


def dispensing_log(purchase_item: DataFrame, purchase: DataFrame, pharmacy: DataFrame, drug: DataFrame,
                   prescription: DataFrame) -> DataFrame:
    """Each sale line of an existing purchase, pharmacy and drug, marked prescription or cash."""
    sales = purchase.select("purchase_id", "purchased_at", "pharmacy_id").distinct()
    on_rx = prescription.select("purchase_id").distinct().withColumn("_rx", F.lit(True))
    return (
        purchase_item.join(sales, "purchase_id")
        .join(pharmacy.select("pharmacy_id", "pharmacy_name"), "pharmacy_id")
        .join(drug.select("drug_id", "drug_name"), "drug_id")
        .join(on_rx, "purchase_id", "left")
        .select(
            "item_id",
            "purchased_at",
            "pharmacy_name",
            "drug_name",
            "quantity",
            F.when(F.col("_rx"), F.lit("prescription")).otherwise(F.lit("cash")).alias("sale_kind"),
        )
    )


DISPENSING_LOG_SQL = """
SELECT i.item_id, s.purchased_at, ph.pharmacy_name, d.drug_name, i.quantity,
       CASE WHEN EXISTS (SELECT 1 FROM prescription r WHERE r.purchase_id = i.purchase_id)
            THEN 'prescription' ELSE 'cash' END AS sale_kind
FROM purchase_item i
JOIN (SELECT DISTINCT purchase_id, purchased_at, pharmacy_id FROM purchase) s ON s.purchase_id = i.purchase_id
JOIN pharmacy ph ON ph.pharmacy_id = s.pharmacy_id
JOIN drug d ON d.drug_id = i.drug_id
"""


def rx_only_audit(purchase_item: DataFrame, drug: DataFrame, prescription: DataFrame) -> DataFrame:
    """Sale lines of prescription-only drugs whose purchase has no prescription row."""
    rx_drugs = drug.where(F.col("rx_only") == 1).select("drug_id")
    return (
        purchase_item.join(rx_drugs, "drug_id", "left_semi")
        .join(prescription.select("purchase_id").distinct(), "purchase_id", "left_anti")
        .select("item_id", "purchase_id", "drug_id")
    )


RX_ONLY_AUDIT_SQL = """
SELECT i.item_id, i.purchase_id, i.drug_id FROM purchase_item i
WHERE i.drug_id IN (SELECT drug_id FROM drug WHERE rx_only = 1)
  AND NOT EXISTS (SELECT 1 FROM prescription r WHERE r.purchase_id = i.purchase_id)
"""


def stock_availability(stock_request: DataFrame, drug: DataFrame, stock: DataFrame) -> DataFrame:
    """Whether each requested pharmacy holds the wanted quantity of a drug given by code or name."""
    by_id, by_name = F.col("drug_id").isNotNull(), F.col("drug_name").isNotNull()
    rows = with_drug_known(stock_request, drug)
    rows = resolve_keys(rows, "drug_name", drug, "drug_name", "drug_id", "_n")
    status = (
        F.when(by_id == by_name, F.lit("invalid_request"))
        .when(by_id & F.col("_drug_known").isNull(), F.lit("drug_not_found"))
        .when(by_name & (F.col("_n_matches") == 0), F.lit("drug_not_found"))
        .when(by_name & (F.col("_n_matches") > 1), F.lit("drug_ambiguous"))
        .otherwise(F.lit("ok"))
    )
    rows = rows.withColumn("status", status).withColumn(
        "_drug", F.when(F.col("status") == "ok", F.coalesce("drug_id", "_n_key"))
    )
    on_hand = stock.groupBy(
        F.col("pharmacy_id").alias("_s_pharmacy"), F.col("drug_id").alias("_s_drug")
    ).agg(F.sum("quantity").alias("_on_hand"))
    joined = rows.join(
        on_hand,
        (F.col("pharmacy_id") == F.col("_s_pharmacy")) & (F.col("_drug") == F.col("_s_drug")),
        "left",
    )
    ok = F.col("status") == "ok"
    hand = F.coalesce(F.col("_on_hand"), F.lit(0)).cast("bigint")
    return joined.select(
        "request_id",
        "status",
        F.col("_drug").alias("drug_id"),
        F.when(ok, hand).alias("on_hand"),
        F.when(ok & F.col("quantity").isNotNull(), hand >= F.col("quantity")).alias("available"),
    )


STOCK_AVAILABILITY_SQL = """
WITH names AS (SELECT drug_name, COUNT(*) AS n, MIN(drug_id) AS id FROM drug GROUP BY 1),
  r AS (SELECT q.*, names.n AS name_n, names.id AS name_id,
          EXISTS (SELECT 1 FROM drug d WHERE d.drug_id = q.drug_id) AS id_known
        FROM stock_request q LEFT JOIN names ON names.drug_name = q.drug_name),
  s AS (SELECT r.*,
          CASE WHEN (drug_id IS NULL) = (drug_name IS NULL) THEN 'invalid_request'
               WHEN drug_id IS NOT NULL AND NOT id_known THEN 'drug_not_found'
               WHEN drug_name IS NOT NULL AND name_n IS NULL THEN 'drug_not_found'
               WHEN drug_name IS NOT NULL AND name_n > 1 THEN 'drug_ambiguous'
               ELSE 'ok' END AS status
        FROM r),
  t AS (SELECT s.*, CASE WHEN status = 'ok' THEN COALESCE(drug_id, name_id) END AS rdrug FROM s),
  h AS (SELECT pharmacy_id, drug_id, SUM(quantity) AS q FROM stock GROUP BY 1, 2)
SELECT t.request_id, t.status, t.rdrug AS drug_id,
       CASE WHEN t.status = 'ok' THEN CAST(COALESCE(h.q, 0) AS BIGINT) END AS on_hand,
       CASE WHEN t.status = 'ok' AND t.quantity IS NOT NULL THEN COALESCE(h.q, 0) >= t.quantity END
         AS available
FROM t LEFT JOIN h ON h.pharmacy_id = t.pharmacy_id AND h.drug_id = t.rdrug
"""
