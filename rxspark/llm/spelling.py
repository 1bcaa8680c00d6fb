"""Grouping spelling variants of words: words one letter apart, found in a trie of letter counts.

Every letter belongs to one of a few groups, and a word is described by how many letters of
each group it has. One inserted, deleted or replaced letter raises at most one of
these counts by one and lowers at most one by one. So words are arranged in a trie whose levels are
the counts of successive groups, and a search goes down depth first with an allowance
of one surplus and one missing letter; the words it arrives at are compared letter by letter.

The top levels of the trie divide the words into cells, which are searched independently. A word
looks into the cells that its allowance reaches; the number of top levels grows with the
number of words, so that cells keep their size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.sources.store import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
GROUPS = 12
CELL = 20_000
_LEAF = 8
_PAIRS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A cell's id adds up the counts of its levels, each times its own odd factor, so a neighbour's id is a sum, too.
#: The factors are powers, so that no two moves of a letter have equal sums: a word looks into each cell once.
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, g + 1, 1 << 64) for g in range(GROUPS)], np.uint64)


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(doc_id, word)`: every run of Latin letters in the texts, A-Z in lower case, repeats included."""
    lowered = F.translate(F.col(text_col).cast("string"), _UPPER, _LOWER)
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


class Words:
    """Words as one array of code points, with their letter counts."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        owner = np.repeat(np.arange(len(words)), self.lengths)
        self.counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)

    def __len__(self) -> int:
        return len(self.lengths)


def one_letter_apart(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether the words `i` of `a` and `j` of `b`, pair by pair, differ by one insertion, deletion or replacement."""
    shorter, longer = np.minimum(a.lengths[i], b.lengths[j]), np.maximum(a.lengths[i], b.lengths[j])
    same = np.zeros((2, len(i)), np.int64)
    for side, step in enumerate((1, -1)):
        at, bt = (a.starts[i], b.starts[j]) if step > 0 else (
            a.starts[i] + a.lengths[i] - 1, b.starts[j] + b.lengths[j] - 1)
        open_ = np.flatnonzero(shorter > 0)
        place = 0
        while len(open_):
            open_ = open_[a.codes[at[open_] + place * step] == b.codes[bt[open_] + place * step]]
            place += 1
            same[side, open_] = place
            open_ = open_[shorter[open_] > place]
    return (same.sum(axis=0) >= longer - 1) & (longer - shorter <= 1) & (same[0] < longer)


def search(known: Words, asked: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place in `known`, place in `asked`) of words one letter apart, in portions."""
    order = np.lexsort(known.counts.T[::-1])
    counts = known.counts[order]
    everyone, one = np.arange(len(asked)), np.ones(len(asked), np.int64)
    stack = [(0, 0, len(known), everyone, one, one)] if len(known) else []
    found, size = [], 0
    while stack:
        level, low, high, alive, surplus, missing = stack.pop()
        if level == GROUPS or high - low <= _LEAF:
            for at in range(0, len(alive), max(1, _PAIRS // (high - low))):
                part = alive[at:at + max(1, _PAIRS // (high - low))]
                found.append((np.repeat(order[low:high], len(part)), np.tile(part, high - low)))
                size += len(found[-1][0])
                if size >= _PAIRS:
                    yield _verified(known, asked, found)
                    found, size = [], 0
            continue
        held, starts = np.unique(counts[low:high, level], return_index=True)
        own = asked.counts[alive, level]
        for count, start, end in zip(held, low + starts, [*(low + starts[1:]), high]):
            more, fewer = surplus - np.maximum(own - count, 0), missing - np.maximum(count - own, 0)
            fits = (more >= 0) & (fewer >= 0)
            if fits.any():
                stack.append((level + 1, start, end, alive[fits], more[fits], fewer[fits]))
    if found:
        yield _verified(known, asked, found)


def _verified(known: Words, asked: Words, found: list) -> tuple[np.ndarray, np.ndarray]:
    i, j = (np.concatenate(side) for side in zip(*found))
    near = one_letter_apart(known, i, asked, j)
    return i[near], j[near]


def _cells(words: Words, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each word, and per word all cells that one surplus and one missing letter reach."""
    factors = _FACTORS[:levels]
    own = (words.counts[:, :levels].astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
    moves = np.concatenate((np.zeros(1, np.uint64), factors, -factors,
                            *(factors[g] - np.delete(factors, g) for g in range(levels))))
    return own.view(np.int64), (own[:, None] + moves).view(np.int64)


def near_words(counted: DataFrame, cell: int = CELL) -> DataFrame:
    """`(word, near, n)`: all ordered pairs of distinct `word`s of `counted` one letter apart; `n` is that of `near`."""
    levels = min(GROUPS, max(1, math.ceil(math.log(max(1, counted.count() / cell), 3))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, reached = _cells(Words(batch.column(0).to_pylist()), levels)
            # Of two cells, only the lower one's words look into the other.
            row, move = np.nonzero(reached >= own[:, None])
            for asks, cells, rows in ((False, own, np.arange(len(own))), (True, reached[row, move], row)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), asks)), pa.array(cells), pa.array(cells == own[rows]),
                     *(column.take(pa.array(rows)) for column in batch.columns)], ["asks", "cell", "at_home", "word", "n"])

    placed = counted.select("word", "n").mapInArrow(
        place, "asks boolean, cell bigint, at_home boolean, word string, n bigint")
    # Words of a crowded cell are dealt into slices, and every word that looks into the cell looks into all of them.
    sizes = placed.where("not asks").groupBy("cell").agg(F.ceil(F.count("*") / cell).cast("int").alias("slices"))
    everywhere = F.sequence(F.lit(0), F.col("slices") - 1)
    own_slice = F.array(F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    dealt = placed.join(sizes, "cell").withColumn(
        "slice", F.explode(F.when(F.col("asks"), everywhere).otherwise(own_slice)))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        known, asked = (table.filter(pa.array(side)) for side in (~asks, asks))
        pairs = [(known.take(pa.array(i)), asked.take(pa.array(j))) for i, j in search(
            *(Words(side.column("word").to_pylist()) for side in (known, asked)))]
        made = []
        for left, right in pairs:
            # Two words of one cell meet twice, once from each side.
            once = pa.compute.or_(pa.compute.invert(right.column("at_home")),
                                  pa.compute.less(right.column("word"), left.column("word")))
            left, right = left.filter(once), right.filter(once)
            for a, b in ((left, right), (right, left)):
                made.append(pa.table({"word": a.column("word"), "near": b.column("word"), "n": b.column("n")}))
        empty = pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *made])

    return dealt.groupBy("cell", "slice").applyInArrow(compare, "word string, near string, n bigint")


def variants(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5,
             dominance: int = 5) -> DataFrame:
    """Group spelling variants. `words` has one row per occurrence of a word; null words are left out.

    One row per distinct word of at least `min_length` letters and `min_count` occurrences:
    `word`; `form`, the most frequent word one letter apart, if it occurs at least
    `dominance` times as often (ties: the first in code-point order), else null; `root`, the word at
    the end of the chain of forms, or the word itself; `n` occurrences; `n_near` words one letter
    apart; `form_n` occurrences of the form. An empty table gives no rows.
    """
    counted = materialize(
        words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    taken = -F.col("best.n") >= dominance * F.col("n")
    formed = materialize(counted.join(best, "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(taken, -F.col("best.n")).alias("form_n")))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow `word` -> `root` to the end. Each round doubles the steps taken; counts grow along a chain, so it ends."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = materialize(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
