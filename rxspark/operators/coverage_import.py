"""Upserting insurers' contribution feeds into coverage.

Insurers send their contributions per (insurer, drug) from time to time. Feed
rows are validated like coverage rows (unknown or null drug: -20000; null
amount; unknown insurer), identical resent rows count once, and per pair the
row with the highest `seq` wins. Every coverage row of a winning pair takes the
winning amount and keeps its key; each winning pair not yet in coverage becomes
a new row with a new key above all stored ones. Importing the same feed again
changes nothing.

The winner per pair is a `max_by` aggregate, so a pair updated very often is
folded map-side; the upsert itself is a left join plus an anti join on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.operators.guards import UNKNOWN_DRUG, first_failing, with_drug_known
from rxspark.operators.keys import assign_ids, highest_before, number_within_groups
from rxspark.operators.loads import with_parent_flag
from rxspark.schema import COVERAGE

PAIR = ["insurer_id", "drug_id"]


def judge_feed(feed: DataFrame, drug: DataFrame, insurer: DataFrame) -> DataFrame:
    """Distinct feed rows with `reason` and `error_code` (null when the row is usable)."""
    rows = with_drug_known(feed.distinct(), drug)
    rows = with_parent_flag(rows, insurer, "insurer_id", "insurer_id", "_insurer_ok")
    reason, code = first_failing([
        ("unknown_drug", F.col("_drug_known").isNull(), UNKNOWN_DRUG),
        ("missing_value", F.col("amount").isNull(), None),
        ("unknown_parent", F.col("_insurer_ok").isNull(), None),
    ])
    return rows.select(*feed.columns, reason.alias("reason"), code.alias("error_code"))


def feed_winners(valid: DataFrame) -> DataFrame:
    """Per (insurer, drug): the amount and seq of the newest usable feed row."""
    return valid.groupBy(*PAIR).agg(
        F.max_by("amount", "seq").alias("_amount"), F.max("seq").alias("_seq")
    )


def upsert_coverage(coverage: DataFrame, winners: DataFrame) -> DataFrame:
    """Coverage with winning amounts applied and new pairs added with new keys."""
    w = winners.select(*PAIR, "_amount")
    updated = coverage.join(w, PAIR, "left").select(
        "coverage_id", *PAIR, F.coalesce("_amount", "amount").cast("decimal(10,2)").alias("amount")
    )
    fresh = w.join(coverage.select(*PAIR).distinct(), PAIR, "left_anti")
    start = coverage.agg(F.max("coverage_id")).first()[0] or 0
    added = assign_ids(fresh, "coverage_id", PAIR, start).select(
        "coverage_id", *PAIR, F.col("_amount").cast("decimal(10,2)").alias("amount")
    )
    return updated.unionByName(added).select(*COVERAGE.columns)


def import_coverage(store, feed: DataFrame, coverage: DataFrame, drug: DataFrame,
                    insurer: DataFrame) -> DataFrame:
    """Upsert `feed` into `coverage`; write rejected feed rows and the new coverage version."""
    judged = judge_feed(feed, drug, insurer)
    store.write("coverage_feed_rejected", judged.where(F.col("reason").isNotNull()))
    winners = feed_winners(judged.where(F.col("reason").isNull()))
    store.write("coverage", upsert_coverage(coverage, winners))
    return store.read("coverage")


# New pairs get keys above the stored maximum in (insurer_id, drug_id) order, as
# `assign_ids` gives them; only their uniqueness and range are promised.
IMPORT_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM coverage_feed),
  v AS (SELECT f.* FROM f
        WHERE f.drug_id IN (SELECT drug_id FROM drug) AND f.amount IS NOT NULL
          AND f.insurer_id IN (SELECT insurer_id FROM insurer)),
  w AS (SELECT insurer_id, drug_id, arg_max(amount, seq) AS amount FROM v GROUP BY 1, 2)
SELECT c.coverage_id, c.insurer_id, c.drug_id, COALESCE(w.amount, c.amount) AS amount
FROM coverage c LEFT JOIN w ON w.insurer_id = c.insurer_id AND w.drug_id = c.drug_id
UNION ALL
SELECT (SELECT COALESCE(MAX(coverage_id), 0) FROM coverage)
         + row_number() OVER (ORDER BY w.insurer_id, w.drug_id) AS coverage_id,
       w.insurer_id, w.drug_id, w.amount
FROM w WHERE NOT EXISTS (SELECT 1 FROM coverage c WHERE c.insurer_id = w.insurer_id AND c.drug_id = w.drug_id)
"""


def amounts_in_force(feed: DataFrame, drug: DataFrame, insurer: DataFrame) -> DataFrame:
    """The usable feed rows that changed their pair's amount when they were sent.

    The highest seq wins, so a row sent after one with a higher seq (or together with it)
    never comes into force.
    """
    usable = judge_feed(feed, drug, insurer).where(F.col("reason").isNull()).select(
        *PAIR, "seq", "amount", "sent_at"
    )
    return highest_before(usable, PAIR, ["sent_at", F.desc("seq")], "seq", "_top").where(
        F.col("_top").isNull() | (F.col("seq") > F.col("_top"))).drop("_top")


def coverage_history(feed: DataFrame, drug: DataFrame, insurer: DataFrame) -> DataFrame:
    """The period in which each amount of an (insurer, drug) pair was in force.

    An amount holds from its `sent_at` until that of the pair's next amount in
    force (`valid_to`, null for the current one, which is what an import stores). The next row is
    found by numbering rows within their pair and joining each row to its
    successor, so a pair updated very often is still spread over many tasks.
    """
    numbered = number_within_groups(amounts_in_force(feed, drug, insurer), PAIR, ["seq"], "_n")
    successor = numbered.select(
        *[F.col(c).alias(f"_next_{c}") for c in PAIR],
        (F.col("_n") - 1).alias("_prev_n"),
        F.col("sent_at").alias("valid_to"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_next_{c}")) for c in PAIR] + [F.col("_n") == F.col("_prev_n")]
    return numbered.join(successor, cond, "left").select(
        *PAIR,
        "seq",
        "amount",
        F.col("sent_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


COVERAGE_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM coverage_feed),
  v AS (SELECT f.* FROM f
        WHERE f.drug_id IN (SELECT drug_id FROM drug) AND f.amount IS NOT NULL
          AND f.insurer_id IN (SELECT insurer_id FROM insurer)),
  k AS (SELECT * FROM v WHERE NOT EXISTS (
          SELECT 1 FROM v o WHERE o.insurer_id = v.insurer_id AND o.drug_id = v.drug_id
                              AND o.sent_at <= v.sent_at AND o.seq > v.seq))
SELECT insurer_id, drug_id, seq, amount, sent_at AS valid_from,
       lead(sent_at) OVER (PARTITION BY insurer_id, drug_id ORDER BY seq) AS valid_to,
       lead(sent_at) OVER (PARTITION BY insurer_id, drug_id ORDER BY seq) IS NULL AS is_current
FROM k
"""
