"""Aligning two tokenizers on the same texts.

Both encodings of a text spell the same bytes, so each is a list of ascending byte
offsets at which its tokens end. Offsets that occur in both lists cut the text into
groups, the smallest stretches that both tokenizers see as whole tokens. The lists are
intersected by galloping: each end of the shorter list is sought in the longer one
in growing steps from where the last was found, then by bisection in the last step.

Two tokens that end together are linked. One of them then is a suffix of the
other, so two vocabularies allow only a limited number of linked pairs whatever
the size of the corpus, and a table of their counts always fits into memory.
"""

from __future__ import annotations

import hashlib
import json
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.sources.store import new_run_root

#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id of a byte-level BPE file, whose ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [vocabulary["".join(m)] for m in merges]
    if made != sorted(made):
        raise ValueError(f"the ids of {path} do not follow its merges")
    # Printable bytes stand for themselves, all others for the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), ready to encode and align."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self._a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode("utf-8") for i in range(b.get_piece_size())]
        self._lengths = [np.array([len(t) for t in spelled], np.int64) for spelled in (self.bytes_a, self.bytes_b)]
        # Ids in writing, each followed by a comma inside its group and by the given sign at its end.
        self._written = [f"{i}{sign}".encode() for spelled, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                         for i in range(len(spelled)) for sign in (",", last)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a blank and `text` in A and B; none where the tokens do not spell exactly that.

        A vocabulary that holds all single bytes spells every text, so only B needs a check.
        """
        if text:
            whole, b = f" {text}", self._b.encode(text)
            if b"".join(map(self.bytes_b.__getitem__, b)) == whole.encode("utf-8"):
                return np.array(self._a.encode_ordinary(whole), np.int64), np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Places in `a` and in `b` of the tokens that end together, and how many pairs share a byte."""
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b)))
        if len(a) <= len(b):
            at_a, at_b, overlaps = common_ends(ends_a, ends_b)
        else:
            at_b, at_a, overlaps = common_ends(ends_b, ends_a)
        return at_a, at_b, int((overlaps[:, 1] - overlaps[:, 0]).sum())

    def written(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> bytes:
        """The groups as `a1,a2|b1;a3|b2,b3`."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a] = last_b[at_b] = 1
        # Each token stands behind its own side's earlier tokens and the other side's earlier groups.
        ends_a, ends_b = at_a + 1, np.concatenate(([0], at_b + 1))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + ends_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + ends_a[np.cumsum(last_b) - last_b]] = 2 * (b + len(self.bytes_a)) + last_b
        return b"".join(map(self._written.__getitem__, order.tolist()))[:-1]


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of `short`: how many numbers of `long` are smaller. No number may occur twice in a list."""
    ranks, at, size = [], 0, len(long)
    long = [*long, float("inf")]
    for end in short:
        if long[at] < end:
            step = 1
            while at + step < size and long[at + step] < end:
                at += step
                step *= 2
            at = bisect_left(long, end, at + 1, min(at + step, size))
        ranks.append(at)
        if long[at] == end:
            at += 1
    return ranks


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ascending token ends `short` and `long` agree, and what each token of `short` overlaps.

    The first two arrays hold the places of the common ends in either list. The third
    holds, for each token of `short`, the range (first, after the last) of tokens of `long`
    with which it shares a byte: the difference between its rank and that of the token before.
    """
    ranks = np.array(gallop(short.tolist(), long.tolist()), np.int64)
    inside = ranks < len(long)
    same = np.zeros(len(short), bool)
    same[inside] = long[ranks[inside]] == short[inside]
    first = np.concatenate(([0], (ranks + same)[:-1])) if len(short) else ranks
    return np.flatnonzero(same), ranks[same], np.stack([first, np.minimum(ranks + 1, len(long))], axis=1)


@lru_cache(1)
def _in_this_process(shared: Broadcast) -> TokenizerPair:
    return TokenizerPair(*shared.value)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def align(docs: DataFrame, folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model",
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers agree on every text; one row per row of `docs`.

    `folder` (by default the one that TOKENIZER_DIR names) holds the vocabulary files; they travel with the
    tasks. Columns: `doc_id`; `n_a`, `n_b` tokens; `n_groups`; `n_links`, token pairs that end together;
    `n_best`, links whose pair is the most frequent one of its B token in the whole corpus, ties included;
    `count_sum`, how often the linked pairs are linked in the corpus, summed over the links;
    `groups_sha256`, the digest of the groups written as `a1,a2|b1;a3|b2,b3`; `n_overlaps`, token
    pairs that share a byte.

    Texts that are null or empty, or that the model rewrites so that its tokens spell something else, have no
    tokens: all numbers are zero and the digest is empty. Repeated rows and null ids are kept as they are.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, b), "rb") as file:
        shared = spark.sparkContext.broadcast((byte_level_ranks(os.path.join(folder, a)), file.read()))
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _in_this_process(shared)
        for part in _slices(batches):
            counts, digests, links = [], [], []
            for text in part.column(1):
                ids_a, ids_b = pair.encode(text.as_py())
                at_a, at_b, overlaps = pair.align(ids_a, ids_b)
                counts.append((len(ids_a), len(ids_b), len(at_a), overlaps))
                digests.append(hashlib.sha256(pair.written(ids_a, ids_b, at_a, at_b)).hexdigest() if len(at_a) else "")
                links.append(ids_a[at_a] << 32 | ids_b[at_b])
            ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(column, pa.int64()) for column in zip(*counts)), pa.array(digests),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links)))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups_sha256", "links"])

    path = new_run_root(spark, "tokenizer_alignment")
    docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        encode, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, groups_sha256 string, "
                "links array<bigint>").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    return _with_counts(aligned, link_counts(aligned), kind)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of `aligned`, ascending (A's id in the upper, B's in the lower half), and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = np.unique(_flat(batch.column(0)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

    counted = aligned.select("links").mapInArrow(count, "pair bigint, times bigint").groupBy("pair").agg(
        F.sum("times").alias("times")).toArrow()
    pairs, times = (counted.column(name).to_numpy().astype(np.int64) for name in ("pair", "times"))
    order = np.argsort(pairs)
    return pairs[order], times[order]


def _flat(links: pa.ListArray) -> np.ndarray:
    return links.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _with_counts(aligned: DataFrame, counts: tuple[np.ndarray, np.ndarray], kind: str) -> DataFrame:
    """The result of `align`: each document's links looked up among the counts of the corpus."""
    pairs, times = counts
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times, times == highest[pairs & 0xFFFFFFFF]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for part in _slices(batches):
            links = part.column(part.num_columns - 1)
            found = np.searchsorted(pairs, _flat(links))
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            n_links, n_best, count_sum = (
                np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends])
                for values in (np.ones(len(found)), best[found], times[found]))
            doc, n_a, n_b, n_groups, overlaps, digest = part.columns[:-1]
            yield pa.RecordBatch.from_arrays(
                [doc, n_a, n_b, n_groups, pa.array(n_links), pa.array(n_best), pa.array(count_sum), digest, overlaps],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"])

    return aligned.mapInArrow(look_up, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                       "n_best bigint, count_sum bigint, groups_sha256 string, n_overlaps bigint")
