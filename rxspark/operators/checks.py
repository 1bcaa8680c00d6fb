"""Integrity checks over whole tables.

A stored Parquet table enforces none of the model's constraints, so each rule is
a query that returns the violating rows. Row-local rules (required values,
bounds, patterns) are evaluated in one projection per table, exploding only the
violations, so each table is scanned once however many columns it checks. Key
rules aggregate first: a repeated key is found by a grouped count, whose map-side
partial aggregation folds a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.functions import birth_number_ok, is_missing, too_long, too_many_digits, without_slashes
from rxspark.operators.keys import tasks_for
from rxspark.schema import FOREIGN_KEYS, SPECS, STORED_TABLES, TableSpec

VIOLATION_COLUMNS = ("table_name", "row_key", "column_name")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _exploded(df: DataFrame, spec: TableSpec, flags: dict[str, object]) -> DataFrame:
    """One row per input row and flagged column: table_name, row_key, column_name."""
    names = F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in flags.items()]))
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("bigint").alias("row_key"),
        F.explode(names).alias("column_name"),
    )


def check_required(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values (null, or '' for text) in every required column."""
    frames = []
    for spec in STORED_TABLES:
        text = set(spec.text_columns())
        flags = {c: is_missing(c, c in text) for c in spec.required}
        frames.append(_exploded(tables[spec.name], spec, flags))
    return _union(frames)


BOUNDED_TABLES = ("drug", "insurer", "pharmacy", "prescription", "purchase_item", "stock")


def check_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text over its byte limit and integers with more digits than declared."""
    frames = []
    for name in BOUNDED_TABLES:
        spec = SPECS[name]
        flags: dict[str, object] = {}
        for c in spec.columns:
            if c in spec.text_limits:
                flags[c] = too_long(c, spec.text_limits[c])
            elif c in spec.digit_limits:
                flags[c] = too_many_digits(c, spec.digit_limits[c])
        frames.append(_exploded(tables[name], spec, flags))
    return _union(frames)


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by several rows, and null keys, with their row counts."""
    frames = []
    for spec in STORED_TABLES:
        counts = tables[spec.name].groupBy(F.col(spec.key).alias("key_value")).agg(
            F.count("*").alias("rows")
        )
        frames.append(
            counts.where((F.col("rows") > 1) | F.col("key_value").isNull()).select(
                F.lit(spec.name).alias("table_name"), F.col("key_value").cast("bigint"), "rows"
            )
        )
    return _union(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    Where parents are about as many as children, both are dealt by key into tasks of a fixed number of
    rows. References to few parents may all name the same one, so their joins are left to adaptive execution.
    """
    rows = {name: tables[name].count() for name in sorted({n for fk in FOREIGN_KEYS for n in (fk.table, fk.parent)})}
    frames = []
    for fk in FOREIGN_KEYS:
        spec = SPECS[fk.table]
        child = tables[fk.table].where(F.col(fk.column).isNotNull()).select(*dict.fromkeys((spec.key, fk.column)))
        parent_keys = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        tasks = tasks_for(rows[fk.table] + rows[fk.parent])
        if tasks > 1 and rows[fk.parent] * 10 > rows[fk.table]:
            child, parent_keys = (side.repartition(tasks, fk.column) for side in (child, parent_keys))
        orphans = child.join(parent_keys, fk.column, "left_anti")
        frames.append(
            orphans.select(
                F.lit(fk.table).alias("table_name"),
                F.col(spec.key).cast("bigint").alias("row_key"),
                F.lit(fk.column).alias("column_name"),
                F.col(fk.column).cast("bigint").alias("missing_value"),
            )
        )
    return _union(frames)


def check_subtype(prescription: DataFrame, purchase: DataFrame) -> DataFrame:
    """Prescriptions without their purchase, and purchases with several prescriptions."""
    known = purchase.select("purchase_id").distinct().withColumn("_known", F.lit(True))
    per_purchase = prescription.groupBy("purchase_id").agg(F.count("*").alias("_rows"))
    rule = (
        F.when(F.col("_known").isNull(), F.lit("no_purchase"))
        .when(F.col("_rows") > 1, F.lit("several_prescriptions"))
    )
    return (
        prescription.join(known, "purchase_id", "left")
        .join(per_purchase, "purchase_id", "left")
        .select("purchase_id", "birth_number", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def check_birth_number(prescription: DataFrame) -> DataFrame:
    """Prescriptions whose birth number lacks the six-digits, slash, three-or-four-digits shape."""
    bn = F.col("birth_number")
    return prescription.where(bn.isNotNull() & ~birth_number_ok(bn)).select("purchase_id", "birth_number")


def check_rx_flag(drug: DataFrame) -> DataFrame:
    """Drugs whose prescription flag is set but neither 0 nor 1."""
    flag = F.col("rx_only")
    return drug.where(flag.isNotNull() & ~flag.isin(0, 1)).select("drug_id", "rx_only")


def check_unique_names(pharmacy: DataFrame) -> DataFrame:
    """Opt-in rule: pharmacy rows whose exact name another pharmacy row shares."""
    named = pharmacy.where(F.col("pharmacy_name").isNotNull())
    counts = named.groupBy("pharmacy_name").agg(F.count("*").alias("name_rows"))
    return named.join(counts.where(F.col("name_rows") >= 2), "pharmacy_name").select(
        "pharmacy_id", "pharmacy_name", "name_rows"
    )


def namesake_report(drug: DataFrame, pharmacy: DataFrame, insurer: DataFrame) -> DataFrame:
    """Names held by several rows of one table; they make lookups by name ambiguous."""
    frames = []
    for table, df, column in (
        ("drug", drug, "drug_name"),
        ("pharmacy", pharmacy, "pharmacy_name"),
        ("insurer", insurer, "insurer_name"),
    ):
        frames.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("name"))
            .agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table).alias("table_name"), "name", "rows")
        )
    return _union(frames)


def coverage_pair_conflicts(coverage: DataFrame) -> DataFrame:
    """(insurer, drug) pairs listed in several coverage rows, with their distinct amounts."""
    return (
        coverage.where(F.col("drug_id").isNotNull())
        .groupBy("insurer_id", "drug_id")
        .agg(F.count("*").alias("rows"), F.countDistinct("amount").alias("amounts"))
        .where(F.col("rows") > 1)
    )


def membership_conflicts(membership: DataFrame) -> DataFrame:
    """Patients (birth numbers without '/') listed with more than one insurer."""
    return (
        membership.groupBy(without_slashes("birth_number").alias("birth_number"))
        .agg(F.countDistinct("insurer_id").alias("insurers"))
        .where(F.col("insurers") > 1)
    )


def data_quality_summary(tables: Mapping[str, DataFrame], stock_status: DataFrame,
                         coverage_status: DataFrame) -> DataFrame:
    """Violations per table and rule across every check and guard.

    `stock_status` and `coverage_status` are the guards' outputs. Only the
    counts are computed; all parts run as one Spark job, once the tables' rows are counted.
    """

    def counted(df: DataFrame, rule: str, table: str | None = None) -> DataFrame:
        table_col = F.lit(table) if table else F.col("table_name")
        return df.groupBy(table_col.alias("table_name")).agg(F.count("*").alias("violations")).select(
            "table_name", F.lit(rule).alias("rule"), "violations"
        )

    pk = check_primary_key(tables).groupBy("table_name").agg(
        F.sum("rows").cast("bigint").alias("violations")
    ).select("table_name", F.lit("primary_key").alias("rule"), "violations")
    guard_counts = [
        stock_status.where(F.col("status") != "ok")
        .groupBy(F.lit("purchase_item").alias("table_name"), F.col("status").alias("rule"))
        .agg(F.count("*").alias("violations")),
        coverage_status.where(F.col("status") != "ok")
        .groupBy(F.lit("coverage").alias("table_name"), F.col("status").alias("rule"))
        .agg(F.count("*").alias("violations")),
    ]
    parts = [
        counted(check_required(tables), "required"),
        counted(check_bounds(tables), "bounds"),
        pk,
        counted(check_foreign_keys(tables), "foreign_key"),
        counted(check_subtype(tables["prescription"], tables["purchase"]), "subtype", "prescription"),
        counted(check_birth_number(tables["prescription"]), "birth_number", "prescription"),
        counted(check_rx_flag(tables["drug"]), "rx_flag", "drug"),
        *guard_counts,
    ]
    return _union(parts).where(F.col("violations") > 0)


__all__ = [
    "check_birth_number",
    "check_bounds",
    "check_foreign_keys",
    "check_primary_key",
    "check_required",
    "check_rx_flag",
    "check_subtype",
    "check_unique_names",
    "coverage_pair_conflicts",
    "data_quality_summary",
    "membership_conflicts",
    "namesake_report",
]


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _required_sql() -> str:
    parts = []
    for spec in STORED_TABLES:
        text = set(spec.text_columns())
        for c in spec.required:
            missing = f"{c} IS NULL OR {c} = ''" if c in text else f"{c} IS NULL"
            parts.append(f"SELECT '{spec.name}' AS table_name, CAST({spec.key} AS BIGINT) AS row_key, "
                         f"'{c}' AS column_name FROM {spec.name} WHERE {missing}")
    return _sql_union(parts)


def _bounds_sql() -> str:
    parts = []
    for name in BOUNDED_TABLES:
        spec = SPECS[name]
        for c in spec.columns:
            if c in spec.text_limits:
                cond = f"strlen({c}) > {spec.text_limits[c]}"
            elif c in spec.digit_limits:
                cond = f"abs(CAST({c} AS HUGEINT)) >= {10 ** spec.digit_limits[c]}"
            else:
                continue
            parts.append(f"SELECT '{name}' AS table_name, CAST({spec.key} AS BIGINT) AS row_key, "
                         f"'{c}' AS column_name FROM {name} WHERE {cond}")
    return _sql_union(parts)


def _primary_key_sql() -> str:
    return _sql_union([
        f"SELECT '{s.name}' AS table_name, CAST({s.key} AS BIGINT) AS key_value, COUNT(*) AS rows "
        f"FROM {s.name} GROUP BY {s.key} HAVING COUNT(*) > 1 OR {s.key} IS NULL"
        for s in STORED_TABLES
    ])


def _foreign_keys_sql() -> str:
    return _sql_union([
        f"SELECT '{fk.table}' AS table_name, CAST(c.{SPECS[fk.table].key} AS BIGINT) AS row_key, "
        f"'{fk.column}' AS column_name, CAST(c.{fk.column} AS BIGINT) AS missing_value "
        f"FROM {fk.table} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
        for fk in FOREIGN_KEYS
    ])


CHECK_REQUIRED_SQL = _required_sql()
CHECK_BOUNDS_SQL = _bounds_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

CHECK_SUBTYPE_SQL = """
SELECT r.purchase_id, r.birth_number,
  CASE WHEN NOT EXISTS (SELECT 1 FROM purchase p WHERE p.purchase_id = r.purchase_id) THEN 'no_purchase'
       ELSE 'several_prescriptions' END AS rule
FROM prescription r
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.purchase_id = r.purchase_id)
   OR (SELECT COUNT(*) FROM prescription o WHERE o.purchase_id = r.purchase_id) > 1
"""

CHECK_BIRTH_NUMBER_SQL = """
SELECT purchase_id, birth_number FROM prescription
WHERE birth_number IS NOT NULL AND NOT regexp_full_match(birth_number, '[0-9]{6}/?[0-9]{3,4}')
"""

CHECK_RX_FLAG_SQL = """
SELECT drug_id, rx_only FROM drug WHERE rx_only IS NOT NULL AND rx_only NOT IN (0, 1)
"""

CHECK_UNIQUE_NAMES_SQL = """
SELECT p.pharmacy_id, p.pharmacy_name, n.name_rows
FROM pharmacy p
JOIN (SELECT pharmacy_name, COUNT(*) AS name_rows FROM pharmacy WHERE pharmacy_name IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) >= 2) n ON n.pharmacy_name = p.pharmacy_name
"""

NAMESAKE_REPORT_SQL = """
SELECT 'drug' AS table_name, drug_name AS name, COUNT(*) AS rows FROM drug
WHERE drug_name IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'pharmacy', pharmacy_name, COUNT(*) FROM pharmacy
WHERE pharmacy_name IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'insurer', insurer_name, COUNT(*) FROM insurer
WHERE insurer_name IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
"""

COVERAGE_PAIR_CONFLICTS_SQL = """
SELECT insurer_id, drug_id, COUNT(*) AS rows, COUNT(DISTINCT amount) AS amounts
FROM coverage WHERE drug_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

MEMBERSHIP_CONFLICTS_SQL = """
SELECT replace(birth_number, '/', '') AS birth_number, COUNT(DISTINCT insurer_id) AS insurers
FROM membership GROUP BY 1 HAVING COUNT(DISTINCT insurer_id) > 1
"""


def _data_quality_summary_sql() -> str:
    from rxspark.operators.guards import COVERAGE_GUARD_SQL, STOCK_GUARD_SQL

    parts = [
        f"SELECT table_name, 'required' AS rule, COUNT(*) AS violations FROM ({CHECK_REQUIRED_SQL}) GROUP BY 1",
        f"SELECT table_name, 'bounds', COUNT(*) FROM ({CHECK_BOUNDS_SQL}) GROUP BY 1",
        f"SELECT table_name, 'primary_key', CAST(SUM(rows) AS BIGINT) FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY 1",
        f"SELECT table_name, 'foreign_key', COUNT(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1",
        f"SELECT 'prescription', 'subtype', COUNT(*) FROM ({CHECK_SUBTYPE_SQL}) HAVING COUNT(*) > 0",
        f"SELECT 'prescription', 'birth_number', COUNT(*) FROM ({CHECK_BIRTH_NUMBER_SQL}) HAVING COUNT(*) > 0",
        f"SELECT 'drug', 'rx_flag', COUNT(*) FROM ({CHECK_RX_FLAG_SQL}) HAVING COUNT(*) > 0",
        f"SELECT 'coverage', status, COUNT(*) FROM ({COVERAGE_GUARD_SQL}) WHERE status <> 'ok' GROUP BY 2",
        f"SELECT 'purchase_item', status, COUNT(*) FROM ({STOCK_GUARD_SQL}) WHERE status <> 'ok' GROUP BY 2",
    ]
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SUMMARY_SQL = _data_quality_summary_sql()
