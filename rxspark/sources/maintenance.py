"""Replacing, appending to and snapshotting stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.schema import STORED_TABLES
from rxspark.parallel import in_parallel
from rxspark.sources.store import Store, ensure_checkpoint_dir


def typed(df: DataFrame, spec) -> DataFrame:
    """`df` with exactly the declared columns, in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


# The stored tables in tiers: each tier's parents are all in earlier tiers.
RESET_TIERS = (("drug", "insurer", "pharmacy"), ("purchase",),
               ("prescription", "purchase_item", "stock", "coverage"))


def reset_tables(store: Store, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Write typed copies of the eight tables as fresh versions, parents first.

    Tables of one tier are written concurrently. Returns one row per table with
    the number of rows written, counted from the committed versions in a single
    job. Nothing is changed, dropped or deduplicated.
    """
    specs = {s.name: s for s in STORED_TABLES}
    ensure_checkpoint_dir(store.spark)
    for tier in RESET_TIERS:
        in_parallel(*[
            (lambda name=name: store.write(name, typed(frames[name], specs[name]))) for name in tier
        ])
    counts = [
        store.read(s.name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(s.name).alias("table_name"), "row_count")
        for s in STORED_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def append_rows(store: Store, name: str, batch: DataFrame) -> DataFrame:
    """Append `batch` to a stored table by column name, keeping duplicates; read it back."""
    store.append(name, batch)
    return store.read(name)


class Snapshot:
    """A stored query result that changes only when refreshed.

    A temp view or a cached DataFrame may be recomputed by Spark at any time,
    so neither can stand in: the result is written as a table version and
    readers see that version until `refresh` writes the next one.
    """

    def __init__(self, store: Store, name: str, definition: Callable[[], DataFrame]):
        self.store = store
        self.name = name
        self.definition = definition

    def create(self) -> DataFrame:
        self.store.write(self.name, self.definition())
        return self.read()

    def refresh(self) -> DataFrame:
        return self.create()

    def read(self) -> DataFrame:
        return self.store.read(self.name)


def city_pharmacies(pharmacy: DataFrame, city: str) -> DataFrame:
    """Name and address of the pharmacies whose city is exactly `city`."""
    return pharmacy.where(F.col("city") == F.lit(city)).select(
        "pharmacy_name", "street", "postal_code", "city", "country"
    )


RESET_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {s.name}" for s in STORED_TABLES
)

APPEND_ROWS_SQL = """
SELECT stock_id, pharmacy_id, drug_id, quantity FROM stock
UNION ALL
SELECT stock_id, pharmacy_id, drug_id, quantity FROM stock
"""

TABLE_SCAN_SQL = "SELECT item_id, purchase_id, drug_id, quantity FROM purchase_item"

CITY_SNAPSHOT_SQL = """
SELECT pharmacy_name, street, postal_code, city, country FROM pharmacy WHERE city = '{city}'
"""
