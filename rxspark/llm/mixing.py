"""Mixing document sources to target weights along a curriculum.

Each source gets a share of the training words by weight, never more than a given
number of passes over it. Its weight may change over the course of training: a
schedule says how much of its words fall into each phase. The schedule's integral
is the source's demand up to a moment, so inverting it turns the running count of
a source's words into the moment at which each document is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024


def word_count(text: Column) -> Column:
    """Number of words, cut at blanks, tabs and line ends; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """Words to take per source: `(source, source_size, weight, target)`.

    Sources sorted by name, null last, take `weights` in turn. Together they give
    `share` of all words, in proportion to the weights; where that exceeds `passes`
    times a source's size, the source stops there and the others share the rest by
    weight. Sources are filled in the order in which they reach their limit, so one
    running sum finds where the limits end. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    weighed = totals.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn + 1)).withColumn(
        "most", F.lit(float(passes)) * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    so_far = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(share)) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(so_far), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(shared * F.col("weight"))).select(
        "source", "source_size", "weight", "target")


def due(words: Column, target: Column, phases: Column) -> Column:
    """The moment of training (0 to 1) at which a source has given `words` of its `target` words.

    `phases` holds the source's relative weight in equally long phases. Demand grows
    linearly within a phase, so the moment lies in the phase where the demand
    passes `words`, as far in as its share of that phase's demand.
    """
    count = F.size(phases)
    total = F.aggregate(phases, F.lit(0.0), lambda a, w: a + w)
    wanted = words / target * total
    walked = F.aggregate(
        phases, F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("given")),
        lambda a, w: F.struct(
            (a["at"] + F.when(w > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (wanted - a["given"]) / w)))
             .otherwise(F.when(wanted > a["given"], 1.0).otherwise(0.0))).alias("at"),
            (a["given"] + w).alias("given")))
    return walked["at"] / count


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, passes: int = 2,
             schedules: Sequence[Sequence[float]] = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5)),
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document the mix takes, and when each pass over it is due.

    One row per row of `docs`: `doc_id`, `source`, `size`, `source_size`, `target`,
    `taken`, and `positions`, the moments (0 to 1) of the document's passes. Each
    source is laid out in a fixed shuffled order, repeated `passes` times at most,
    and taken up to its target, rounded to whole words: the document that crosses
    it is cut there. So a source's taken words add up to its target, and no
    document gives more than `passes` times its size. `schedules` are taken in turn
    like `weights`.

    Null and empty texts have size 0 and no positions. A null source is a source of
    its own. Repeated rows are laid out one after the other. The result does not
    depend on how the input is partitioned; an empty table gives no rows.

    The running word count of a large source is built from sums over bins of its
    documents, so no task orders a whole source.
    """
    place = F.xxhash64(F.col(id_col), F.lit("mix"))
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"), place.alias("place")).withColumn(
        "bin", F.pmod("place", F.lit(BINS)).cast("int"))
    targets = source_targets(sizes, weights, share, passes)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    phases = F.lit([[float(w) for w in s] for s in schedules])
    targets = targets.withColumn("phases", F.element_at(phases, turn.cast("int") + 1))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = sizes.groupBy("source", "bin").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    bins = bins.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("bin_source"), F.col("bin").alias("bin_number"), "before", "source_size", "target", "phases")
    within = Window.partitionBy("source", "bin").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    laid = sizes.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        bins, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_number")))
    starts = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                         lambda k: k * F.col("source_size") + F.col("before") + F.col("inside"))
    begun = F.filter(starts, lambda s: (s < F.round("target")) & (F.col("size") > 0))
    taken = F.aggregate(begun, F.lit(0).cast("bigint"), lambda a, s: a + F.least(
        F.col("size"), (F.round("target") - s).cast("bigint")))
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                       F.transform(begun, lambda s: due(s, F.col("target"), F.col("phases"))).alias("positions"))


def in_order(rows: DataFrame, position: str, tie: str) -> DataFrame:
    """`rows` sorted by `position` over all partitions, nulls last; `tie` spreads equal positions."""
    order = F.col(position).asc_nulls_last(), F.col(tie)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def mixed(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of `docs` in training order, each as often as the mix passes over most of it.

    A document cut at its source's target stays whole if at least half of it is
    taken. `settings` are those of `plan_mix`; rows must have unique ids, since
    repeated ids share their passes.
    """
    plan = plan_mix(docs, id_col=id_col, **settings)
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    passes = plan.where("taken > 0").groupBy("doc_id").agg(F.first(F.slice("positions", F.lit(1), whole)).alias("at"))
    rows = docs.alias("d").join(passes.alias("p"), F.col(f"d.{id_col}").eqNullSafe(F.col("p.doc_id"))).select(
        F.struct("d.*").alias("row"), F.explode("p.at").alias("position"))
    return in_order(rows, "position", f"row.{id_col}").select("row.*")
