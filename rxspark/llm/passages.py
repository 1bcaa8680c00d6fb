"""Removing passages that repeat within and across documents.

A window of consecutive words that also starts earlier, in a smaller doc_id or
earlier in the same document, is removed. Most windows are unique, so they are
found level by level: short sequences first, and only windows whose sequences
repeat at one length are looked at again at twice that length, up to the
window itself.

Sequences are sampled by content: each window stands for itself through the
sequence in it with the smallest hash. Equal windows choose equal sequences,
so no repeat is missed, while neighbouring windows mostly share theirs, which
leaves a small part of all sequences to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.llm.text import WordHashes, words

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Windows in one record at most, so that periodic texts make no huge records.
_RUN = 64


def _sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each sequence of `length` words."""
    count = max(len(hashes) - length + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashes[k:k + count]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _chosen(hashes: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of `length` words, and the smallest one in each window."""
    found = _sequences(hashes, length)
    width = window - length + 1
    return found, _lowest(found, width) if len(found) >= width else found[:0]


def _at(found: np.ndarray, lowest: np.ndarray, window: int, length: int, windows: np.ndarray) -> np.ndarray:
    """Positions of the sequences that the windows flagged in `windows` chose."""
    width = window - length + 1
    wanted = np.where(windows, lowest, np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    nearby = ~_lowest(~np.concatenate((edge, wanted, edge)), width)
    return np.flatnonzero((nearby == found) & (nearby > 0))


def _candidates(found: np.ndarray, lowest: np.ndarray, window: int, length: int, repeated: np.ndarray) -> np.ndarray:
    """Flags of the windows whose chosen sequence is at one of the `repeated` positions."""
    if not len(lowest):
        return np.zeros(0, bool)
    held = np.full(len(found), _TOP)
    held[repeated] = found[repeated]
    return _lowest(held, window - length + 1) == lowest


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the way through a shuffle."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            made = [press.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id bigint, packed binary")


def _unpack(packed: pa.Scalar) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(packed.as_py()).split()


def _first_level(docs: DataFrame, window: int, length: int) -> DataFrame:
    """`(hash, doc_id, at)` of the sequences chosen by any window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, lowest = _chosen(known.of(words(text.as_py())), window, length)
                at = _at(found, lowest, window, length, np.ones(len(lowest), bool)) if len(lowest) else np.empty(0, np.int64)
                rows.append((found[at], at))
            yield _places(batch.column(0), rows)

    return docs.mapInArrow(run, "hash bigint, doc_id bigint, at int")


def _places(ids: pa.Array, rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sizes = [len(at) for _, at in rows]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([h for h, _ in rows] or [np.empty(0, np.uint64)]).view(np.int64)),
        ids.take(pa.array(np.repeat(np.arange(len(rows)), sizes))),
        pa.array(np.concatenate([at for _, at in rows] or [np.empty(0)]).astype(np.int32)),
    ], ["hash", "doc_id", "at"])


def _next_level(docs: DataFrame, window: int, before: int, length: int) -> DataFrame:
    """As `_first_level`, for windows whose sequence of `before` words is at one of the places `ats`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for packed, ats in zip(batch.column(1), batch.column(2)):
                hashes = known.of(_unpack(packed))
                flags = _candidates(*_chosen(hashes, window, before), window, before, _positions(ats, hashes, before))
                found, lowest = _chosen(hashes, window, length)
                at = _at(found, lowest, window, length, flags) if len(lowest) else np.empty(0, np.int64)
                rows.append((found[at], at))
            yield _places(batch.column(0), rows)

    return docs.mapInArrow(run, "hash bigint, doc_id bigint, at int")


def _positions(ats: pa.Scalar, hashes: np.ndarray, length: int) -> np.ndarray:
    found = ats.values.to_numpy(zero_copy_only=False).astype(np.int64)
    return found[found <= len(hashes) - length]


def _repeated(places: DataFrame, crowd: int) -> DataFrame:
    """Per document, the places `ats` of sequences found more than once, and those found over `crowd` times."""
    counts = places.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return places.join(counts, "hash").groupBy("doc_id").agg(
        F.collect_list("at").alias("ats"), F.collect_list(F.when(F.col("n") > crowd, F.col("at"))).alias("crowded"))


def _windows(docs: DataFrame, window: int, length: int) -> DataFrame:
    """Runs of neighbouring windows that chose the same repeated sequence, with the hash of each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys, rows, starts, held, crowds = [], [], [], [], []
            for row, (packed, ats, crowded) in enumerate(zip(*batch.columns[1:4])):
                hashes = known.of(_unpack(packed))
                found, lowest = _chosen(hashes, window, length)
                if not len(lowest):
                    continue
                at = np.flatnonzero(_candidates(found, lowest, window, length, _positions(ats, hashes, length)))
                if not len(at):
                    continue
                often = _candidates(found, lowest, window, length, _positions(crowded, hashes, length))[at]
                whole, key = _sequences(hashes, window)[at], lowest[at]
                new = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1])))
                begun = np.flatnonzero(new)
                inside = np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))
                begun = np.flatnonzero(inside % _RUN == 0)
                keys.append(key[begun])
                rows.append(np.full(len(begun), row))
                starts.append(at[begun])
                crowds.append(often[begun])
                held += [whole[i:j].tobytes() for i, j in zip(begun, np.append(begun[1:], len(at)))]
            join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
            yield pa.RecordBatch.from_arrays([
                pa.array(join(keys, np.uint64).view(np.int64)), batch.column(0).take(pa.array(join(rows, np.int64))),
                pa.array(join(starts, np.int32)), pa.array(held, pa.binary()), pa.array(join(crowds, bool)),
            ], ["key", "doc_id", "at", "windows", "crowded"])

    return docs.mapInArrow(run, "key bigint, doc_id bigint, at int, windows binary, crowded boolean")


def _later(runs: DataFrame, window: int) -> DataFrame:
    """Word ranges `(doc_id, from, to)` of windows that also start earlier, from runs sorted by key and place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, {}
        for batch in batches:
            rows, begins, ends = [], [], []
            columns = (batch.column(i).to_pylist() for i in range(4))
            for row, (key, doc, at, held) in enumerate(zip(*columns)):
                if key != current:
                    current, seen = key, {}
                for k, value in enumerate(np.frombuffer(held, np.uint64).tolist(), at):
                    if seen.setdefault(value, (doc, k)) != (doc, k):
                        if rows and rows[-1] == row and ends[-1] == k + window - 1:
                            ends[-1] += 1
                        else:
                            rows.append(row)
                            begins.append(k)
                            ends.append(k + window)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(rows, pa.int64())), pa.array(begins, pa.int32()), pa.array(ends, pa.int32()),
            ], ["doc_id", "from", "to"])

    return runs.mapInArrow(scan, "doc_id bigint, from int, to int")


def _later_crowded(runs: DataFrame, window: int) -> DataFrame:
    """As `_later`, for sequences found so often that their windows are compared one by one across tasks."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(w.as_py(), np.int64) for w in batch.column(3)]
            starts = batch.column(2).to_numpy()
            yield _places(batch.column(1), [(h.view(np.uint64), s + np.arange(len(h))) for h, s in zip(held, starts)])

    places = runs.mapInArrow(split, "hash bigint, doc_id bigint, at int")
    first = places.groupBy("hash").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    return places.join(first, "hash").where(~F.struct("doc_id", "at").eqNullSafe(F.col("first"))).select(
        "doc_id", F.col("at").alias("from"), (F.col("at") + window).cast("int").alias("to"))


def _without(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, ranges in zip(batch.column(1), batch.column(2)):
                found = _unpack(packed)
                total = len(found)
                for begin, end in _merged([] if ranges.as_py() is None else ranges.as_py()):
                    del found[begin:end]
                text = b" ".join(found)
                rows.append((total, total - len(found), hashlib.sha256(text).hexdigest(), text.decode("utf-8", "replace")))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(
                    columns, (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return docs.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")


def _merged(ranges: list[dict]) -> list[tuple[int, int]]:
    """Overlapping ranges joined, last first."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((r["from"], r["to"]) for r in ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged[::-1]


def remove_repeats(docs: DataFrame, window: int = 20, first_length: int = 10, crowd: int = 100_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `n_removed`, `kept_sha256` and the text `kept`.

    Removed are the words covered by any window of `window` words whose words also
    start earlier. Windows are judged on the input, not on what is left of it. Kept
    words are joined by one blank. Null, empty and short texts have no windows and
    keep their words. Rows that repeat a doc_id stand at the same place in the order,
    so they are not repeats of each other at equal positions, and ranges found for
    one apply to all of them; a null doc_id comes first.

    Sequences start at `first_length` words and double. Those found more than `crowd`
    times, such as a licence line in every document, take a route of joins and
    minimums that spreads a single sequence over many tasks, at the price of a row per
    window. The rest are compared in sorted order within a task, where `crowd` records
    of about 70 bytes are little work. Both are exact.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    packed = _packed(texts)
    length = min(first_length, window)
    found = _repeated(_first_level(texts, window, length), crowd)
    while length * 2 < window:
        held = packed.alias("t").join(found.alias("f"), F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")))
        found = _repeated(_next_level(held.select("t.doc_id", "packed", "ats"), window, length, length * 2), crowd)
        length *= 2
    held = packed.alias("t").join(found.alias("f"), F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")))
    held = held.select("t.doc_id", "packed", "ats", "crowded")
    runs = _windows(held, window, length)
    sorted_runs = runs.where("not crowded").select("key", "doc_id", "at", "windows").repartition("key").sortWithinPartitions(
        "key", "doc_id", "at")
    crowded = _windows(held.where(F.size("crowded") > 0), window, length).where("crowded").select(
        "key", "doc_id", "at", "windows")
    ranges = _later(sorted_runs, window).union(_later_crowded(crowded, window)).groupBy("doc_id").agg(
        F.collect_list(F.struct("from", "to")).alias("ranges"))
    return _without(packed.alias("t").join(ranges.alias("r"), F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")), "left")
                    .select("t.doc_id", "packed", "ranges"))
