"""Patient keys in place of birth numbers.

A key is the HMAC-SHA-256 of the birth number under a random secret. Equal numbers get equal keys, but since there
are few enough birth numbers to try them all, a key can only be traced back by who has the secret. It is kept in a
folder apart from the tables and reused, so that patients keep their keys over all runs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.functions import without_slashes
from rxspark.sources.store import Store

_BLOCK = 64


def _pads(vault: Store) -> tuple[Column, Column]:
    """The secret combined with the inner and the outer pad of HMAC, read by subqueries so that no plan shows it."""
    if not vault.exists("patient_secret"):
        key = secrets.token_bytes(_BLOCK)
        row = tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))
        vault.write("patient_secret", vault.spark.createDataFrame([row], "inside binary, outside binary"))
    stored = vault.read("patient_secret")
    return stored.select("inside").scalar(), stored.select("outside").scalar()


def pseudonymise(store: Store, vault: Store, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table with `patient_key` in place of `birth_number` and return what was written.

    Birth numbers are one patient's when they are equal without slashes. `vault` holds the secret; whoever gets the
    tables must not be able to read it.
    """
    inside, outside = _pads(vault)
    number = without_slashes("birth_number").cast("binary")
    key = F.sha2(F.concat(outside, F.unhex(F.sha2(F.concat(inside, number), 256))), 256)
    for name, rows in tables.items():
        store.write(name, rows.withColumn("patient_key", key).drop("birth_number"))
    return {name: store.read(name) for name in tables}
