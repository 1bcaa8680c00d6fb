"""Generated keys and row numbers that do not depend on partitioning.

A global `row_number()` window runs in a single task, and
`monotonically_increasing_id()` alone depends on how the input happens to be
partitioned. Both operators here instead range-partition the rows on the
requested order, materialize that once (range boundaries are sampled, so a
recomputation could cut elsewhere), and derive positions from the partition
index and the position inside the sorted partition, both stored with the
rows when they are materialized. Only one count per partition reaches the
driver.

`monotonically_increasing_id()` documents its layout: the partition index in the
upper 31 bits and the record number within the partition in the lower 33 bits.
Applied right after `sortWithinPartitions` on materialized range partitions,
its lower bits are the row's position in the requested order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxspark.sources.store import materialize

#: Rows that a task joins or sorts at once. Adaptive execution merges shuffle partitions by their compressed bytes, and
#: keys compress so well that a merged partition can take gigabytes once it is unpacked; explicit counts are kept.
TASK_ROWS = 1_000_000
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranked(rows: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on `order`, with `_part` and `_idx`, materialized."""
    ordered = (
        rows.repartitionByRange(_partitions(rows, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS).cast("int"))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)))
        .drop("_mid")
    )
    return materialize(ordered)


def tasks_for(rows: int) -> int:
    """How many tasks `rows` rows need, at `TASK_ROWS` each."""
    return -(-rows // TASK_ROWS) or 1


def assign_ids(rows: DataFrame, key: str, order_by: Sequence[Column | str], start: int = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Add `key` = start + 1, start + 2, ... following `order_by`.

    Keys are unique and increase strictly along `order_by` (a total order; ties
    get distinct keys in an unspecified order). A `key` column already present in
    `rows` is replaced, never trusted. The result is the same however `rows` is
    partitioned.
    """
    spark = rows.sparkSession
    if key in rows.columns:
        rows = rows.drop(key)
    ranked = _ranked(rows, _cols(order_by), num_partitions)
    counts = sorted(
        (r["_part"], r["n"]) for r in ranked.groupBy("_part").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return ranked.withColumn(key, F.lit(None).cast("bigint")).drop("_part", "_idx")
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    return (
        ranked.join(F.broadcast(offset_df), "_part")
        .withColumn(key, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint"))
        .drop("_part", "_idx", "_offset")
    )


def highest_before(rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], value: str,
                   name: str, num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the highest `value` among the earlier rows of the group, following `order_by`.

    Null for the first row of a group. Groups are split across range partitions as in
    `number_within_groups`; `group_by` columns must not be null.
    """
    ranked = _ranked(rows, _cols(list(group_by)) + _cols(order_by), num_partitions)
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranked.groupBy("_part", *group_by).agg(F.max(value).alias("_top")).withColumn(
        "_before", F.max("_top").over(before))
    inside = Window.partitionBy("_part", *group_by).orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("_inside", F.max(value).over(inside)).join(pieces, ["_part", *group_by]).select(
        *rows.columns, F.greatest("_before", "_inside").alias(name))


def total_before(rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], value: str,
                 name: str, num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the sum of the whole numbers `value` over the earlier rows of the group, 0 for the first.

    Groups are split as in `highest_before`.
    """
    ranked = _ranked(rows, _cols(list(group_by)) + _cols(order_by), num_partitions)
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranked.groupBy("_part", *group_by).agg(F.sum(value).alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    inside = Window.partitionBy("_part", *group_by).orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        pieces, ["_part", *group_by]).select(*rows.columns, (F.col("_before") + F.col("_inside")).cast("bigint").alias(name))


def number_within_groups(rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str],
                         name: str, num_partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... within each group, following `order_by`.

    Unlike a window partitioned by the group, a group larger than a task can
    hold is split across range partitions: each piece counts its rows, a window
    over the pieces of a group (at most one per partition) gives the rows before
    it, and the pieces join back.
    """
    ranked = _ranked(rows, _cols(list(group_by)) + _cols(order_by), num_partitions)
    pieces = ranked.groupBy("_part", *group_by).agg(
        F.count("*").alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    p = pieces.alias("_pieces")
    r = ranked.alias("_rows")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"_rows.{g}").eqNullSafe(F.col(f"_pieces.{g}")) for g in group_by],
        F.col("_rows._part") == F.col("_pieces._part"),
    )
    numbered = r.join(p, cond).select(
        "_rows.*",
        (F.col("_pieces._before") + F.col("_rows._idx") - F.col("_pieces._first") + F.lit(1))
        .cast("int")
        .alias(name),
    )
    return numbered.drop("_part", "_idx")


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               values: Sequence[str], tie: Sequence[str] = (), num_partitions: int | None = None,
               strict: bool = False) -> DataFrame:
    """Each `left` row with the `values` of the latest `right` row of its keys at or before its time.

    With `strict`, right rows at the very same time do not count, only earlier ones.
    Right rows at the same time are ordered by `tie`, the last one winning; a
    left row with no earlier right row gets nulls. Both sides are range-
    partitioned together on (keys, time), so a key with a long history or many
    left rows is spread over several tasks: each partition carries the latest
    value forward within itself, and a window over per-partition pieces (at
    most one per partition and key) supplies the value from earlier partitions.
    No left row is paired with more than one right row.
    """
    value_cols = list(values)
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    events = (
        right.where(known).select(*keys, F.col(right_time).alias("_t"), *tie, *value_cols)
        .withColumn("_kind", F.lit(0))
        .unionByName(left.withColumn("_t", F.col(left_time)).withColumn("_kind", F.lit(-1 if strict else 1)),
                     allowMissingColumns=True)
        .withColumn("_v", F.when(F.col("_kind") == 0, F.struct(*value_cols)))
        .drop(*value_cols)
    )
    ranked = _ranked(events, _cols([*keys, "_t", "_kind", *tie]), num_partitions)
    local = Window.partitionBy("_part", *keys).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_local", F.last("_v", ignorenulls=True).over(local))
    pieces = ranked.where(F.col("_kind") == 0).groupBy("_part", *keys).agg(
        F.max_by("_v", "_idx").alias("_piece")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Every (partition, key) that holds left rows needs a piece row to carry into.
    anchors = ranked.where((F.col("_kind") != 0) & known).select("_part", *keys).distinct()
    carried = (
        anchors.join(pieces, [*keys, "_part"], "full")
        .withColumn("_carry", F.last("_piece", ignorenulls=True).over(earlier))
        .select("_part", *keys, "_carry")
    )
    rows = ranked.where(F.col("_kind") != 0).alias("_rows")
    c = carried.alias("_c")
    cond = reduce(lambda a, b: a & b, [F.col(f"_rows.{k}").eqNullSafe(F.col(f"_c.{k}")) for k in keys],
                  F.col("_rows._part") == F.col("_c._part"))
    joined = rows.join(c, cond, "left")
    value = F.coalesce(F.col("_rows._local"), F.col("_c._carry"))
    out_cols = [F.col(f"_rows.{c_}") for c_ in left.columns]
    return joined.select(*out_cols, *[value[v].alias(v) for v in value_cols])
