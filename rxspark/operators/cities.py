"""One spelling for each city, so that snapshots and reports by city miss none of its pharmacies."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.sources.store import Store


@lru_cache(1)
def _marked_letters() -> tuple[str, str]:
    """Letters whose canonical decomposition has marks and, in the same order, these letters without; then the marks."""
    letters, marks = {}, []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.category(char).startswith("M"):
            marks.append(char)
        elif unicodedata.decomposition(char):
            whole = unicodedata.normalize("NFD", char)
            bare = "".join(c for c in whole if not unicodedata.category(c).startswith("M"))
            if len(bare) == 1 and bare != char:
                letters[char] = bare
    return "".join([*letters, *marks]), "".join(letters.values())


def same_city(city: Column) -> Column:
    """What the spellings of a city have in common: no blanks around it, small letters, no diacritics."""
    marked, bare = _marked_letters()
    return F.translate(F.lower(F.trim(city)), marked, bare)


def spellings(pharmacy: DataFrame) -> DataFrame:
    """`(city, clean_city)`: each city value as given and its city's most frequent spelling.

    Spellings are counted without the blanks around them; of equally frequent ones, the last in byte order is taken.
    """
    counted = pharmacy.groupBy("city").agg(F.count("*").alias("n")).withColumn("_same", same_city(F.col("city")))
    usual = (
        counted.groupBy("_same", F.trim("city").alias("spelling")).agg(F.sum("n").alias("n"))
        .groupBy("_same").agg(F.max(F.struct("n", "spelling"))["spelling"].alias("clean_city"))
    )
    return counted.join(usual, "_same").select("city", "clean_city")


def unify_city_names(store: Store, pharmacy: DataFrame) -> DataFrame:
    """Write the pharmacies with one spelling per city as a new version, other columns unchanged.

    Returns `pharmacy_id`, `city` as given, `clean_city` and whether it `changed`. A missing city stays missing.
    """
    clean = pharmacy.join(spellings(pharmacy), "city", "left")
    store.write("pharmacy", clean.withColumn("city", F.col("clean_city")).select(*pharmacy.columns))
    return clean.select("pharmacy_id", "city", "clean_city",
                        F.coalesce(F.col("city") != F.col("clean_city"), F.lit(False)).alias("changed"))


UNIFY_CITY_NAMES_SQL = """
WITH t AS (SELECT pharmacy_id, city, trim(city, ' ') AS spelling, strip_accents(lower(trim(city, ' '))) AS same
           FROM pharmacy),
  n AS (SELECT same, spelling, COUNT(*) AS n FROM t GROUP BY 1, 2),
  best AS (SELECT same, spelling, row_number() OVER (PARTITION BY same ORDER BY n DESC, encode(spelling) DESC) AS place
           FROM n)
SELECT t.pharmacy_id, t.city, b.spelling AS clean_city, b.spelling <> t.city AS changed
FROM t JOIN best b ON b.same = t.same AND b.place = 1
"""
