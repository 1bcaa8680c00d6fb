"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts whose
fingerprints differ in few bits are near copies. Comparing all fingerprints is
avoided by embedding each one as the number of set bits in each of its short
segments: bits that differ move these counts, so the Manhattan distance of two
count vectors never exceeds the number of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.llm.components import components
from rxspark.llm.text import words
from rxspark.sources.store import materialize

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of `text`, A-Z in lower case.

    Shingles count as often as they occur; a text with fewer words than a shingle
    is one shingle, and a text without words has the fingerprint zero. A bit is
    set when it is set in more than half of the shingles' hashes.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found).lower()
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    size = min(shingle, len(found))
    starts = np.concatenate(([0], ends[: len(found) - size] + 1))
    ends = ends[size - 1:]
    total = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """`(doc_id, bits)`: one row per row of `docs`, the fingerprint as a signed bigint."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64,
                               batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        compute, "doc_id bigint, bits bigint")


def _bigint(bits: int) -> F.Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def _counts(bits: F.Column) -> F.Column:
    """The number of set bits in each two-bit segment: 0, 1 and 2 written as 00, 01 and 11.

    Written so, two lists of counts have as many differing bits as their Manhattan distance.
    """
    evens, other = _bigint(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    some, both = (c.bitwiseAND(evens) for c in (bits.bitwiseOR(other), bits.bitwiseAND(other)))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_groups(rows: int, max_bits: int) -> int:
    """Into how many groups to divide the 32 segments so that random fingerprints seldom meet in a cell.

    Two random segments have equal counts with a chance of 3/8. More groups keep more segments in each
    cell, at the price of more cells per fingerprint.
    """
    groups = max_bits + 1
    while groups < 32 and rows * 0.375 ** (32 - max_bits * -(-32 // groups)) > 1:
        groups += 1
    return groups


def _cells(max_bits: int, groups: int) -> F.Column:
    """The grid cells of a fingerprint: its segment counts in all but `max_bits` of the groups of segments.

    Counts within a Manhattan distance of `max_bits` differ in at most so many groups, so they share at
    least one of these cells.
    """
    edges = [2 * (32 * g // groups) for g in range(groups + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    counts = _counts(F.col("bits"))
    return F.array(*(
        F.struct(F.lit(number).alias("grid"), counts.bitwiseAND(_bigint(sum(kept))).alias("counts"))
        for number, kept in enumerate(combinations(masks, groups - max_bits))))


def near_links(prints: DataFrame, max_bits: int = 2, crowd: int = 32) -> DataFrame:
    """Links `(a, b)` between the distinct fingerprints `bits` of `prints` that connect all near ones.

    Fingerprints at most `max_bits` bits apart end up connected, none further
    apart are linked directly. Each fingerprint enters the cells of a grid over its
    segment counts, which is finer the more fingerprints there are. Pairs within a cell whose counts are
    within a Manhattan distance of `max_bits` are verified bit by bit. A cell that
    holds more than `crowd` fingerprints (a large family of near copies) would need
    pairs in the square of its size. There, each fingerprint is linked to the
    values within half the distance instead: two fingerprints are near exactly if
    they share such a value, and its smallest holder links them without listing
    pairs. This is exact for `max_bits` of 0 to 2.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    celled = prints.select("bits", F.explode(_cells(max_bits, grid_groups(prints.count(), max_bits))).alias("cell"))
    sizes = celled.groupBy("cell").agg(F.count("*").alias("held")).where("held > 1")
    placed = materialize(celled.join(sizes, "cell").select("cell", "bits", "held"))
    left, right = (placed.where(F.col("held") <= crowd).select("cell", F.col("bits").alias(n)) for n in "ab")
    a, b = F.col("a"), F.col("b")
    in_range = F.bit_count(_counts(a).bitwiseXOR(_counts(b))) <= max_bits
    near = F.bit_count(a.bitwiseXOR(b)) <= max_bits
    pairs = left.join(right, (left["cell"] == right["cell"]) & (a < b) & in_range & near).select("a", "b")
    crowded = placed.where(F.col("held") > crowd).select("bits").distinct()
    return pairs.union(_links_by_midpoint(crowded, max_bits)).distinct()


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints 1 or 2 bits apart through the smallest one around each value between them."""
    if max_bits == 0:
        return prints.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    values = F.array("bits", *(F.col("bits").bitwiseXOR(_bigint(1 << k)) for k in range(64)))
    around = prints.select("bits", F.explode(values).alias("middle"))
    if max_bits == 1:
        known = prints.select(F.col("bits").alias("middle"))
        return around.join(known, "middle").select(F.col("bits").alias("a"), F.col("middle").alias("b"))
    shared = around.groupBy("middle").agg(F.min("bits").alias("b"), F.max("bits").alias("top")).where("b < top")
    return around.join(shared, "middle").where("bits > b").select(F.col("bits").alias("a"), "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Documents are linked when their fingerprints differ in at most `max_bits` bits;
    `component_id` is the smallest doc_id reachable by links. Null and empty texts
    have the fingerprint zero and are linked like any other; repeated rows get the
    same component; a null doc_id is ignored when the smallest is sought, so a
    group of null ids only has a null component. An empty table gives no rows.
    """
    prints = materialize(with_fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    linked = materialize(components(near_links(distinct.select("bits"), max_bits)))
    named = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("family"))
    smallest = named.groupBy("family").agg(F.min("first").alias("component_id"))
    families = named.join(smallest, "family").select("bits", "component_id")
    return prints.join(families, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
