"""Validated loads: store the rows that pass every rule, report the rest with a reason.

A database rejects bad rows one statement at a time. A load here judges a whole
batch with joins and a handful of aggregates:

1. Row rules, in a fixed order, give each row its first failing rule. Lookups
   that a rule needs (parent keys, the stock guard) are left joins to keys
   aggregated once per batch.
2. Rows identical in every column are one row from here on, with a count of
   its copies. Partial aggregation folds a heavily resent row before any
   shuffle. These rows are materialized once, so that the judging joins run once.
3. Different rows that pass the row rules but share a key are all `conflicting_key`.
   Of a row that passes, one copy gets the outcome and the others are `duplicate_row`.
4. Accepted rows become the new version of the stored table; rejected
   rows, every copy with its outcome, go to a separate table. Accepted plus rejected is
   the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.functions import birth_number_ok, is_missing, too_long, too_many_digits
from rxspark.operators.guards import (
    UNKNOWN_DRUG,
    first_failing,
    stock_rules,
    with_drug_known,
    with_stock_facts,
)
from rxspark.schema import (
    COVERAGE,
    DRUG,
    INSURER,
    PHARMACY,
    PRESCRIPTION,
    PURCHASE,
    PURCHASE_ITEM,
    STOCK,
    TableSpec,
)
from rxspark.parallel import in_parallel
from rxspark.sources.store import Store, ensure_checkpoint_dir, materialize, with_known_size

Rule = tuple[str, Column, "int | None"]


@dataclass
class LoadResult:
    table: str
    report: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def with_parent_flag(rows: DataFrame, parent: DataFrame, column: str, parent_column: str,
                     flag: str) -> DataFrame:
    """Add boolean `flag`: true when `column` matches a key of `parent`, else null."""
    keys = parent.select(F.col(parent_column).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, F.col(column) == F.col(f"_{flag}_key"), "left").drop(f"_{flag}_key")


def judge(spec: TableSpec, rows: DataFrame, rules: list[Rule], carry: tuple[str, ...] = ()) -> DataFrame:
    """The different rows of a batch with `outcome`, `error_code` and the number of their `copies`.

    `rows` holds the table's columns, those of `carry`, which stay with each row, and any helper
    columns the rules refer to.
    """
    columns = [*spec.columns, *carry]
    outcome, code = first_failing(rules)
    different = materialize(
        rows.select(*columns, outcome.alias("_rule"), code.alias("error_code"))
        .groupBy(*columns, "_rule", "error_code").agg(F.count("*").alias("copies"))
    )
    shared = with_known_size(
        different.where(F.col("_rule").isNull()).groupBy(F.col(spec.key).alias("_shared"))
        .agg(F.count("*").alias("_versions")).where(F.col("_versions") > 1)
    )
    passed = F.when(F.col("_versions").isNotNull(), F.lit("conflicting_key")).otherwise(F.lit("accepted"))
    return different.join(shared, F.col(spec.key).eqNullSafe(F.col("_shared")), "left").select(
        *columns, F.coalesce("_rule", passed).alias("outcome"), "error_code", "copies")


def outcomes_with_counts(judged: DataFrame) -> DataFrame:
    """Each judged row once per outcome of its copies, with their number in `copies`."""
    passed = F.col("outcome").isin("accepted", "conflicting_key", "already_stored")
    first = F.when(passed, F.lit(1)).otherwise(F.col("copies")).cast("bigint")
    parts = F.array(
        F.struct(F.col("outcome"), F.col("error_code"), first.alias("copies")),
        F.struct(F.lit("duplicate_row").alias("outcome"), F.lit(None).cast("int").alias("error_code"),
                 (F.col("copies") - first).alias("copies")))
    kept = [c for c in judged.columns if c not in ("outcome", "error_code", "copies")]
    return judged.select(*kept, F.explode(parts).alias("_part")).select(*kept, "_part.*").where("copies > 0")


def repeated(rows: DataFrame, times: str = "copies", at_once: int = 10_000) -> DataFrame:
    """Each row as often as `times` says. The copies of very frequent rows are made by several tasks."""
    few = rows.where(F.col(times) <= at_once)
    many = rows.where(F.col(times) > at_once).withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(at_once).cast("bigint"))))
    many = many.repartition("_start").withColumn(times, F.least(F.col(times) - F.col("_start"), F.lit(at_once)))
    return few.unionByName(many.drop("_start")).withColumn(
        times, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times)))).drop(times)


def validated_load(store: Store, spec: TableSpec, rows: DataFrame, rules: list[Rule],
                   report_columns: tuple[str, ...] | None = None, strict: bool = False,
                   carry: tuple[str, ...] = ()) -> LoadResult:
    """Judge `rows` by `rules` and the key rules; write accepted and rejected rows.

    Columns named in `carry` are kept with rejected rows and may be reported, but are not stored.
    The report reads the written rows, so that they are not judged again; accepted rows that it names
    by a carried column come from the judged ones.
    With `strict`, a batch with any failing row writes nothing and `accepted` is empty.
    """
    columns, keep = spec.columns, list(report_columns or (spec.key,))
    judged = judge(spec, rows, rules, carry)
    taken = judged.where(F.col("outcome") == "accepted")
    rest = repeated(outcomes_with_counts(judged).where(F.col("outcome") != "accepted"))

    def reported(*parts: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [rows.select(*keep, "outcome", "error_code") for rows in parts])

    if strict and not rest.isEmpty():
        return LoadResult(spec.name, reported(taken, rest), taken.where(F.lit(False)).select(*columns), rest)
    in_parallel(lambda: store.write(spec.name, taken.select(*columns)), lambda: store.write(f"{spec.name}_rejected", rest))
    accepted, rejected = store.read(spec.name), store.read(f"{spec.name}_rejected")
    if set(keep) <= set(columns):
        taken = accepted.withColumns({"outcome": F.lit("accepted"), "error_code": F.lit(None).cast("int")})
    return LoadResult(spec.name, reported(taken, rejected), accepted, rejected)


def _missing_any(spec: TableSpec, columns: tuple[str, ...] | None = None) -> Column:
    text = set(spec.text_columns())
    return _any([is_missing(c, c in text) for c in (columns or spec.columns)])


def _text_too_long(spec: TableSpec) -> Column:
    return _any([too_long(c, n) for c, n in spec.text_limits.items()])


def load_drugs(store: Store, drug: DataFrame, strict: bool = False) -> LoadResult:
    rules: list[Rule] = [
        ("too_long", _text_too_long(DRUG), None),
        ("missing_value", _missing_any(DRUG), None),
        ("bad_flag", ~F.col("rx_only").isin(0, 1), None),
    ]
    return validated_load(store, DRUG, drug, rules, strict=strict)


def load_insurers(store: Store, insurer: DataFrame, strict: bool = False) -> LoadResult:
    rules: list[Rule] = [
        ("too_long", _text_too_long(INSURER), None),
        ("missing_value", _missing_any(INSURER), None),
    ]
    return validated_load(store, INSURER, insurer, rules, strict=strict)


def load_pharmacies(store: Store, pharmacy: DataFrame, strict: bool = False) -> LoadResult:
    rules: list[Rule] = [
        ("too_long", _text_too_long(PHARMACY) | too_many_digits("postal_code", 10), None),
        ("missing_value", _missing_any(PHARMACY), None),
    ]
    return validated_load(store, PHARMACY, pharmacy, rules, strict=strict)


def purchase_rules(purchase: DataFrame, pharmacy: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Purchases with what their rules need to know, and the rules; likewise for the other tables."""
    rows = with_parent_flag(purchase, pharmacy, "pharmacy_id", "pharmacy_id", "_pharmacy_ok")
    return rows, [
        ("missing_value", _missing_any(PURCHASE, ("purchased_at", "total", "pharmacy_id")), None),
        ("unknown_parent", F.col("_pharmacy_ok").isNull(), None),
    ]


def load_purchases(store: Store, purchase: DataFrame, pharmacy: DataFrame, strict: bool = False) -> LoadResult:
    return validated_load(store, PURCHASE, *purchase_rules(purchase, pharmacy), strict=strict)


def prescription_rules(prescription: DataFrame, purchase: DataFrame) -> tuple[DataFrame, list[Rule]]:
    rows = with_parent_flag(prescription, purchase, "purchase_id", "purchase_id", "_purchase_ok")
    bn = F.col("birth_number")
    return rows, [
        ("too_long", too_long(bn, 11), None),
        ("missing_value", is_missing(bn, True), None),
        ("bad_pattern", ~birth_number_ok(bn), None),
        ("unknown_parent", F.col("_purchase_ok").isNull(), None),
    ]


def load_prescriptions(store: Store, prescription: DataFrame, purchase: DataFrame, strict: bool = False) -> LoadResult:
    rows, rules = prescription_rules(prescription, purchase)
    return validated_load(store, PRESCRIPTION, rows, rules, ("purchase_id", "birth_number"), strict=strict)


def stocked_drug_rules(stock: DataFrame, pharmacy: DataFrame, drug: DataFrame) -> tuple[DataFrame, list[Rule]]:
    rows = with_parent_flag(stock, pharmacy, "pharmacy_id", "pharmacy_id", "_pharmacy_ok")
    rows = with_parent_flag(rows, drug, "drug_id", "drug_id", "_drug_ok")
    return rows, [
        ("too_long", too_many_digits("quantity", 10), None),
        ("missing_value", _missing_any(STOCK), None),
        ("unknown_parent", F.col("_pharmacy_ok").isNull() | F.col("_drug_ok").isNull(), None),
    ]


def load_stock(store: Store, stock: DataFrame, pharmacy: DataFrame, drug: DataFrame, strict: bool = False) -> LoadResult:
    return validated_load(store, STOCK, *stocked_drug_rules(stock, pharmacy, drug), strict=strict)


def purchase_item_rules(quantity: Column) -> list[Rule]:
    """Row rules of a sale line, over columns of `with_stock_facts` and `_drug_known`."""
    return [
        ("too_long", too_many_digits(quantity, 5), None),
        *stock_rules(quantity, F.col("purchase_id"), F.col("drug_id"), F.col("_drug_known")),
        ("missing_value", quantity.isNull(), None),
    ]


def load_purchase_items(store: Store, purchase_item: DataFrame, purchase: DataFrame,
                        stock: DataFrame, drug: DataFrame, strict: bool = False) -> LoadResult:
    rows = with_drug_known(with_stock_facts(purchase_item, purchase, stock), drug)
    return validated_load(store, PURCHASE_ITEM, rows, purchase_item_rules(F.col("quantity")), strict=strict)


def coverage_rules(coverage: DataFrame, drug: DataFrame, insurer: DataFrame) -> tuple[DataFrame, list[Rule]]:
    rows = with_drug_known(coverage, drug)
    rows = with_parent_flag(rows, insurer, "insurer_id", "insurer_id", "_insurer_ok")
    return rows, [
        ("unknown_drug", F.col("_drug_known").isNull(), UNKNOWN_DRUG),
        ("missing_value", F.col("amount").isNull(), None),
        ("unknown_parent", F.col("_insurer_ok").isNull(), None),
    ]


def load_coverage(store: Store, coverage: DataFrame, drug: DataFrame, insurer: DataFrame, strict: bool = False) -> LoadResult:
    return validated_load(store, COVERAGE, *coverage_rules(coverage, drug, insurer), strict=strict)


def full_reload(store: Store, raw) -> DataFrame:
    """Load all eight tables, parents first; children see only accepted parents.

    `raw` maps table names to the incoming frames. The drug, insurer and
    pharmacy loads run concurrently, then purchases, then prescriptions, stock
    and coverage concurrently, then sale lines, which need the accepted stock.
    Returns rows per table and outcome; for each table they sum to its input
    row count.
    """
    ensure_checkpoint_dir(store.spark)
    results = in_parallel(
        lambda: load_drugs(store, raw["drug"]),
        lambda: load_insurers(store, raw["insurer"]),
        lambda: load_pharmacies(store, raw["pharmacy"]),
    )
    results.append(load_purchases(store, raw["purchase"], store.read("pharmacy")))
    results += in_parallel(
        lambda: load_prescriptions(store, raw["prescription"], store.read("purchase")),
        lambda: load_stock(store, raw["stock"], store.read("pharmacy"), store.read("drug")),
        lambda: load_coverage(store, raw["coverage"], store.read("drug"), store.read("insurer")),
    )
    results.append(
        load_purchase_items(
            store, raw["purchase_item"], store.read("purchase"), store.read("stock"), store.read("drug")
        )
    )
    counts = [
        r.report.groupBy("outcome").agg(F.count("*").alias("rows")).select(
            F.lit(r.table).alias("table_name"), "outcome", "rows"
        )
        for r in results
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _missing_sql(spec: TableSpec, columns: tuple[str, ...] | None = None) -> str:
    text = set(spec.text_columns())
    return " OR ".join(f"{c} IS NULL OR {c} = ''" if c in text else f"{c} IS NULL"
                       for c in (columns or spec.columns))


def _too_long_sql(spec: TableSpec) -> str:
    return " OR ".join(f"strlen({c}) > {n}" for c, n in spec.text_limits.items())


@dataclass(frozen=True)
class _LoadStatement:
    """A load's rules in SQL. `source` names tables as {table} placeholders."""

    spec: TableSpec
    rules: str
    source: str = "(SELECT * FROM {self})"
    report: str = ""
    codes: dict[str, int] | None = None

    def judged(self, names: dict[str, str]) -> str:
        """Every input row with all its columns, outcome and error_code."""
        cols = ", ".join(self.spec.columns)
        whens = " ".join(f"WHEN rule = '{k}' THEN {v}" for k, v in (self.codes or {}).items())
        code = f"CASE {whens} END" if whens else "NULL"
        source = self.source.format(self=names[self.spec.name], **names)
        return f"""
WITH r AS (SELECT *, CASE {self.rules} END AS rule FROM {source}),
  p AS (SELECT *, row_number() OVER (PARTITION BY {cols}) AS copy FROM r WHERE rule IS NULL),
  v AS (SELECT {self.spec.key} AS vkey, COUNT(*) AS versions FROM (SELECT DISTINCT {cols} FROM p) GROUP BY 1)
SELECT {cols}, rule AS outcome, CAST({code} AS INTEGER) AS error_code FROM r WHERE rule IS NOT NULL
UNION ALL
SELECT {cols}, CASE WHEN copy > 1 THEN 'duplicate_row' WHEN versions > 1 THEN 'conflicting_key'
                    ELSE 'accepted' END, CAST(NULL AS INTEGER)
FROM p JOIN v ON v.vkey IS NOT DISTINCT FROM p.{self.spec.key}
"""

    def report_sql(self) -> str:
        """Plain SQL of the load's report (key, outcome and, where it has codes, error_code)."""
        names = {t: t for t in ("drug", "insurer", "pharmacy", "purchase", "prescription", "purchase_item",
                                "stock", "coverage")}
        report = self.report or self.spec.key
        code = ", error_code" if self.codes is not None else ""
        return f"SELECT {report}, outcome{code} FROM ({self.judged(names)})"


_STATEMENTS = {
    "drug": _LoadStatement(
        DRUG,
        f"WHEN {_too_long_sql(DRUG)} THEN 'too_long' WHEN {_missing_sql(DRUG)} THEN 'missing_value' "
        "WHEN rx_only NOT IN (0, 1) THEN 'bad_flag'",
    ),
    "insurer": _LoadStatement(
        INSURER, f"WHEN {_too_long_sql(INSURER)} THEN 'too_long' WHEN {_missing_sql(INSURER)} THEN 'missing_value'"
    ),
    "pharmacy": _LoadStatement(
        PHARMACY,
        f"WHEN {_too_long_sql(PHARMACY)} OR abs(postal_code) >= 10000000000 THEN 'too_long' "
        f"WHEN {_missing_sql(PHARMACY)} THEN 'missing_value'",
    ),
    "purchase": _LoadStatement(
        PURCHASE,
        "WHEN purchased_at IS NULL OR total IS NULL OR pharmacy_id IS NULL THEN 'missing_value' "
        "WHEN NOT parent_ok THEN 'unknown_parent'",
        "(SELECT t.*, t.pharmacy_id IN (SELECT pharmacy_id FROM {pharmacy}) AS parent_ok FROM {self} t)",
    ),
    "prescription": _LoadStatement(
        PRESCRIPTION,
        "WHEN strlen(birth_number) > 11 THEN 'too_long' "
        "WHEN birth_number IS NULL OR birth_number = '' THEN 'missing_value' "
        "WHEN NOT regexp_full_match(birth_number, '[0-9]{6}/?[0-9]{3,4}') THEN 'bad_pattern' "
        "WHEN parent_ok IS NOT TRUE THEN 'unknown_parent'",
        "(SELECT t.*, t.purchase_id IN (SELECT purchase_id FROM {purchase}) AS parent_ok FROM {self} t)",
        report="purchase_id, birth_number",
    ),
    "stock": _LoadStatement(
        STOCK,
        "WHEN abs(quantity) >= 10000000000 THEN 'too_long' "
        f"WHEN {_missing_sql(STOCK)} THEN 'missing_value' "
        "WHEN NOT (pharmacy_ok AND drug_ok) THEN 'unknown_parent'",
        "(SELECT t.*, t.pharmacy_id IN (SELECT pharmacy_id FROM {pharmacy}) AS pharmacy_ok, "
        "t.drug_id IN (SELECT drug_id FROM {drug}) AS drug_ok FROM {self} t)",
    ),
    "purchase_item": _LoadStatement(
        PURCHASE_ITEM,
        """WHEN abs(quantity) >= 100000 THEN 'too_long'
  WHEN purchase_id IS NULL OR drug_id IS NULL OR ph IS NULL OR drug_ok IS NOT TRUE OR n IS NULL THEN 'not_stocked'
  WHEN n > 1 THEN 'ambiguous_stock' WHEN quantity > q THEN 'insufficient_stock'
  WHEN quantity IS NULL THEN 'missing_value'""",
        """(SELECT f.*, s.n, s.q FROM
  (SELECT t.*, (SELECT MAX(p.pharmacy_id) FROM {purchase} p WHERE p.purchase_id = t.purchase_id) AS ph,
          t.drug_id IN (SELECT drug_id FROM {drug}) AS drug_ok FROM {self} t) f
  LEFT JOIN (SELECT pharmacy_id, drug_id, COUNT(*) AS n, MAX(quantity) AS q FROM {stock} GROUP BY 1, 2) s
  ON s.pharmacy_id = f.ph AND s.drug_id = f.drug_id)""",
        codes={"not_stocked": -20002, "insufficient_stock": -20001},
    ),
    "coverage": _LoadStatement(
        COVERAGE,
        "WHEN drug_ok IS NOT TRUE THEN 'unknown_drug' WHEN amount IS NULL THEN 'missing_value' "
        "WHEN insurer_ok IS NOT TRUE THEN 'unknown_parent'",
        "(SELECT t.*, t.drug_id IN (SELECT drug_id FROM {drug}) AS drug_ok, "
        "t.insurer_id IN (SELECT insurer_id FROM {insurer}) AS insurer_ok FROM {self} t)",
        codes={"unknown_drug": -20000},
    ),
}

LOAD_DRUGS_SQL = _STATEMENTS["drug"].report_sql()
LOAD_INSURERS_SQL = _STATEMENTS["insurer"].report_sql()
LOAD_PHARMACIES_SQL = _STATEMENTS["pharmacy"].report_sql()
LOAD_PURCHASES_SQL = _STATEMENTS["purchase"].report_sql()
LOAD_PRESCRIPTIONS_SQL = _STATEMENTS["prescription"].report_sql()
LOAD_STOCK_SQL = _STATEMENTS["stock"].report_sql()
LOAD_PURCHASE_ITEMS_SQL = _STATEMENTS["purchase_item"].report_sql()
LOAD_COVERAGE_SQL = _STATEMENTS["coverage"].report_sql()


def _full_reload_sql() -> str:
    """Each load reads the raw table and only the accepted rows of its parents."""
    order = ("drug", "insurer", "pharmacy", "purchase", "prescription", "stock", "coverage", "purchase_item")
    names = {t: f"accepted_{t}" for t in order}
    ctes = []
    for t in order:
        statement = _STATEMENTS[t]
        own = dict(names, **{t: t})
        cols = ", ".join(statement.spec.columns)
        ctes.append(f"judged_{t} AS ({statement.judged(own)})")
        ctes.append(f"accepted_{t} AS (SELECT {cols} FROM judged_{t} WHERE outcome = 'accepted')")
    counts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, outcome, COUNT(*) AS rows FROM judged_{t} GROUP BY outcome" for t in order
    )
    return "WITH " + ",\n".join(ctes) + "\n" + counts


FULL_RELOAD_SQL = _full_reload_sql()
