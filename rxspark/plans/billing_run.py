"""A billing run from raw tables to insurer statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rxspark.operators.coverage_import import import_coverage
from rxspark.operators.loads import full_reload
from rxspark.plans.billing import claimable_lines, export_statements, insurer_statements
from rxspark.sources.store import Store, new_run_root

RUNS = "billing_runs"


def load_and_bill(store: Store, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Load the raw tables, bring contributions up to date and export statements that bill accepted rows only.

    Only the contribution feed and the memberships are used as given. Each run works in a store of
    its own, which comes into force by one last entry in `store`, so a run that fails leaves the
    tables and statements of the last complete one as they are (see `last_run`).
    """
    run = Store(store.spark, new_run_root(store.spark, "billing"))
    full_reload(run, raw)
    import_coverage(run, raw["coverage_feed"], *(run.read(name) for name in ("coverage", "drug", "insurer")))
    sold = (run.read(name) for name in ("purchase", "prescription", "purchase_item", "drug", "coverage"))
    statements = export_statements(run, insurer_statements(claimable_lines(*sold, raw["membership"])))
    store.write(RUNS, store.spark.createDataFrame([(run.root,)], "folder string"))
    return statements


def last_run(store: Store) -> Store | None:
    """The store of the last complete billing run."""
    return Store(store.spark, store.read(RUNS).first()["folder"]) if store.exists(RUNS) else None
