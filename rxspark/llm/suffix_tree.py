"""Scoring texts with a probabilistic suffix tree over their bytes.

The tree predicts each byte of a text from the bytes before it. Its states are contexts of
different lengths: a longer one is kept only where its next bytes diverge clearly from what the
next shorter state predicts, and it mixes its own counts with that prediction. A byte is scored by
the longest state that ends right before it.

A context of up to five bytes and the byte after it fit into one number, a gram. The corpus is read in
blocks, each of which holds few distinct grams compared with its length. These are counted over all
blocks, scored in the tree, and sent back to the blocks that hold them, so neither the
tree nor the word counts ever have to fit into one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxspark.llm.text import WordHashes
from rxspark.sources.store import new_run_root

DEPTH = 5
#: A context is kept if the divergence, summed over its occurrences, exceeds so many nats per different next byte.
DIVERGENCE = 2.0
BLOCK_BYTES = 1 << 26
_CHUNK = 1 << 20
# Bytes that no UTF-8 text holds: before the start of a text, and its end.
_START, _END = b"\xff", b"\xfe"
_SPACES = re.compile(rb"  +")
_BLANKS = bytes.maketrans(b"\t\n\v\f\r" + bytes(range(65, 91)), b"     " + bytes(range(97, 123)))
_LONG = 128
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_MASKS = np.array([(1 << 8 * held) - 1 for held in range(9)], np.uint64)
_GRAM, _WORD, _TEXT = range(3)
_ROW = "block bigint, kind int, key bigint, n bigint, learned boolean, text binary, doc_id "


def plain(text: bytes | None) -> bytes:
    """Words of `text`, A-Z in lower case, joined by one blank."""
    return _SPACES.sub(b" ", text.translate(_BLANKS)).strip(b" ") if text else b""


def grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams of `texts` in portions, ascending, with the places of their texts.

    The highest byte of a gram (of 48 bits) is the last one of the context, the lowest the byte after it.
    """
    parts, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) + 1, _CHUNK):
            before = text[at - DEPTH:at] if at else _START * DEPTH
            part = before + text[at:at + _CHUNK]
            parts.append(part + _END if at + _CHUNK > len(text) else part)
            owners.append(number)
            size += len(parts[-1])
            if size >= _CHUNK or len(parts) == 1 << 16:
                yield _portion(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _portion(parts, owners)


def _portion(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(parts), np.uint8)
    part = np.repeat(np.arange(len(parts), dtype=np.uint64), np.fromiter(map(len, parts), np.int64, len(parts)))
    count = len(data) - DEPTH
    found = part[:count].copy()
    for back in range(DEPTH + 1):
        # The next byte lies above the part's number, then the context from its far end to its near one.
        found |= data[DEPTH - back:DEPTH - back + count].astype(np.uint64) << np.uint64(16 if not back else 64 - 8 * back)
    found = np.sort(found[part[:count] == part[DEPTH:]])
    return found >> np.uint64(16), np.array(owners)[(found & np.uint64(0xFFFF)).astype(np.int64)]


def word_hashes(texts: list[bytes], hashes: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of `texts` and of one end each, in portions, ascending, with the places of their texts."""
    found, owners, size = [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at <= len(text):
            end = text.find(b" ", at + _CHUNK)
            end = len(text) if end < 0 else end
            found.append(text[at:end] + (b"\n" if end == len(text) else b" "))
            owners.append(number)
            size += end - at + 1
            at = end + 1
            if size >= _CHUNK:
                yield _by_hash(found, owners, hashes)
                found, owners, size = [], [], 0
    if found:
        yield _by_hash(found, owners, hashes)


def _by_hash(parts: list[bytes], owners: list[int], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Words end at blanks and texts at line breaks, which stand for no other thing in plain texts."""
    joined = b"".join(parts)
    data = np.frombuffer(joined, np.uint8)
    stops = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], stops[:-1] + 1))
    part = np.searchsorted(np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), starts, "right")
    word, ends = stops > starts, data[stops] == 10
    every = np.concatenate((_hashed(joined, starts[word], (stops - starts)[word], hashes),
                            np.full(np.count_nonzero(ends), hashes[b" "], np.uint64)))
    owner = np.array(owners)[np.concatenate((part[word], part[ends]))]
    order = np.argsort(every)
    return every[order], owner[order]


def _hashed(joined: bytes, starts: np.ndarray, lengths: np.ndarray, hashes: WordHashes) -> np.ndarray:
    """64-bit hashes of the given pieces of `joined`, mixed from eight bytes at a time; long ones are hashed singly."""
    eights = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=(1,)).copy()
    found = lengths.astype(np.uint64) * _MIX[0]
    open_ = np.flatnonzero(lengths <= _LONG)
    for at in range(0, _LONG, 8):
        left = lengths[open_] - at
        eight = eights[starts[open_] + at] & _MASKS[np.minimum(left, 8)]
        mixed = (found[open_] ^ eight) * _MIX[1]
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX[2]
        found[open_] = mixed ^ mixed >> np.uint64(29)
        open_ = open_[left > 8]
        if not len(open_):
            break
    for place in np.flatnonzero(lengths > _LONG):
        found[place] = hashes[joined[starts[place]:starts[place] + lengths[place]]]
    return found


class _Counts:
    """Distinct keys met so far and how often each was met in texts to learn from."""

    LIMIT = 1 << 20

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, ascending: np.ndarray, learned: np.ndarray) -> None:
        starts = np.flatnonzero(np.concatenate(([True], ascending[1:] != ascending[:-1])))
        self.parts.append((ascending[starts], np.add.reduceat(learned.astype(np.int64), starts)))
        self.size += len(starts)
        if self.size > self.LIMIT:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(side) for side in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        self.parts, self.size = [], 0
        self.add_sorted(keys[order], n[order])
        return self.parts[0]

    def add_sorted(self, keys: np.ndarray, n: np.ndarray) -> None:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self.parts.append((keys[starts], np.add.reduceat(n, starts)))


def _slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column in runs of a few million bytes, with the place of the first."""
    texts, start, size = [], 0, 0
    for at, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1] or b"")
        if size >= _CHUNK:
            yield start, texts
            texts, start, size = [], at + 1, 0
    if texts:
        yield start, texts


def _rows(count: int, block: int, kind: int, schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of a block; columns that are not given are null."""
    fixed = {"block": pa.array(np.full(count, block)), "kind": pa.array(np.full(count, kind, np.int32))}
    return pa.RecordBatch.from_arrays(
        [(fixed | columns).get(f.name, pa.nulls(count, f.type)) for f in schema], schema=schema)


def _in_blocks(docs: DataFrame, kind: str) -> DataFrame:
    """Texts in plain form, and per block of texts the distinct grams and words with their counts in learned ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, schema = WordHashes(), None
        block = TaskContext.get().partitionId() << 32
        counts, size = (_Counts(), _Counts()), 0

        def close() -> Iterator[pa.RecordBatch]:
            for number, held in enumerate(counts):
                keys, n = held.merge()
                for at in range(0, len(keys), 1 << 16):
                    part = keys[at:at + (1 << 16)].view(np.int64)
                    yield _rows(len(part), block, number, schema, key=pa.array(part), n=pa.array(n[at:at + (1 << 16)]))

        for batch in batches:
            schema = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64()),
                                ("learned", pa.bool_()), ("text", pa.binary()), ("doc_id", batch.schema.field(0).type)])
            learned = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for start, texts in _slices(batch.column(2)):
                texts = [plain(t) for t in texts]
                own = learned[start:start + len(texts)]
                for held, portions in zip(counts, (grams(texts), word_hashes(texts, hashes))):
                    for keys, owner in portions:
                        held.add(keys, own[owner])
                yield _rows(len(texts), block, _TEXT, schema, doc_id=batch.column(0).slice(start, len(texts)),
                            learned=pa.array(own), text=pa.array(texts, pa.binary()))
                size += sum(map(len, texts))
                if size >= BLOCK_BYTES:
                    yield from close()
                    block, counts, size = block + 1, (_Counts(), _Counts()), 0
        if counts[0].parts:
            yield from close()

    return docs.mapInArrow(run, _ROW + kind)


def grow(keys: np.ndarray, n: np.ndarray, depths: range, shorter: np.ndarray) -> np.ndarray:
    """The probability of each gram's last byte after its context, from states of the given depths.

    `keys` holds distinct grams and `n` how often each was learned; `shorter` is what the next shorter
    state predicts. Contexts that end alike must be given together.
    """
    last, found = keys & np.uint64(255), shorter
    for depth in depths:
        context = keys >> np.uint64(48 - 8 * depth)
        whole, first, place = np.unique(context << np.uint64(8) | last, return_index=True, return_inverse=True)
        times, before = np.bincount(place, n), found[first]
        states, state = np.unique(whole >> np.uint64(8), return_inverse=True)
        total, different = np.bincount(state, times), np.bincount(state, times > 0)
        seen = times > 0
        gain = np.bincount(state[seen], times[seen] * np.log(times[seen] / total[state[seen]] / before[seen]), len(states))
        kept = (gain > DIVERGENCE * different) & (total > 0)
        mixed = (times + different[state] * before) / np.maximum(total + different, 1)[state]
        found = np.where(kept[state], mixed, before)[place]
    return found


def _tree(counted: DataFrame) -> DataFrame:
    """`(key, value)`: the log10 probability of every gram of `counted` in the tree.

    The states of at most one byte have at most 65,536 grams between them. They are grown first; the longer ones then
    grow apart for each pair of last bytes.
    """
    near = F.shiftright("key", 40).alias("context")
    tops = counted.groupBy(near, F.col("key").bitwiseAND(255).alias("last")).agg(F.sum("n").alias("n")).toArrow()
    context, last, n = (tops.column(name).to_numpy().astype(np.uint64) for name in ("context", "last", "n"))
    shallow = np.full(1 << 16, 1 / 256)
    if len(n):
        shallow[context << np.uint64(8) | last] = grow(
            context << np.uint64(40) | last, n.astype(np.float64), range(2), np.full(len(n), 1 / 256))

    def deepen(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().astype(np.uint64)
        start = shallow[keys >> np.uint64(40) << np.uint64(8) | keys & np.uint64(255)]
        found = grow(keys, table.column("n").to_numpy().astype(np.float64), range(2, DEPTH + 1), start)
        return pa.table({"key": table.column("key"), "value": np.log10(found)})

    return counted.select("key", "n", F.shiftright("key", 32).alias("ending")).groupBy("ending").applyInArrow(
        deepen, "key bigint, value double")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and values of each block and kind side by side in one row, which takes half the room of a row for each key."""
    held, size = [], 0

    def pack() -> Iterator[pa.RecordBatch]:
        block, kind, key, value = (np.concatenate(side) for side in zip(*held))
        order = np.lexsort((kind, block))
        block, kind, key, value = block[order], kind[order], key[order], value[order]
        cuts = np.flatnonzero((block[1:] != block[:-1]) | (kind[1:] != kind[:-1])) + 1
        starts = np.concatenate(([0], cuts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[starts]), pa.array(kind[starts]),
             *(pa.array([part.tobytes() for part in np.split(side, cuts)], pa.binary()) for side in (key, value))],
            ["block", "kind", "keys", "found"])

    for batch in batches:
        if batch.num_rows:
            held.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
        if size >= _CHUNK:
            yield from pack()
            held, size = [], 0
    if held:
        yield from pack()


def _summed(portions: Iterator[tuple[np.ndarray, np.ndarray]], table: tuple[np.ndarray, np.ndarray], of, count: int) -> list:
    """Per text: the sums of the columns `of(values)`, the values being those of its keys in `table`."""
    keys, values = table
    totals = 0
    for found, owner in portions:
        held = values[np.searchsorted(keys, found)]
        totals = totals + np.stack([np.bincount(owner, column, count) for column in of(held)])
    return totals


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """`rows` written to a folder and read back: later steps see the same rows and read only the columns they need."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text after learning from the rows where `learn` holds; one row per row of `docs`.

    Words are what stands between blanks, tabs and line breaks, A-Z in lower case; a text is the sequence of its words and one end.
    Columns: `doc_id`; `learned`; `n_tokens`, words and the end; `n_known`, tokens that occur in learned
    texts; `train_tokens`, all tokens of learned texts; `base_score`, the log10 probability by
    word frequencies alone, half a count added to each word and to one unknown word; `score`, the log10 probability in the
    suffix tree. A null text is an empty one, which still has an end; where `learn` is null, a row is not learned
    from. Repeated rows count as often as they occur. With nothing to learn from, all bytes are equally likely.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))
    folder = new_run_root(spark, "text_scores")
    blocks = _stored(_in_blocks(rows, kind), f"{folder}/blocks")
    held = blocks.where(F.col("kind") != _TEXT).select("block", "kind", "key", "n")
    counted = _stored(held.groupBy("kind", "key").agg(F.sum("n").alias("n")), f"{folder}/counts")
    words = counted.where(F.col("kind") == _WORD)
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    tree = _tree(counted.where(F.col("kind") == _GRAM))
    values = tree.select(F.lit(_GRAM).alias("kind"), "key", "value").union(
        words.select("kind", "key", F.col("n").cast("double")))
    answers = held.join(values, ["kind", "key"]).select("block", "kind", "key", "value").mapInArrow(
        _packed, "block bigint, kind int, keys binary, found binary")
    texts = blocks.where(F.col("kind") == _TEXT).select("block", "kind", "learned", "text", "doc_id")
    together = answers.unionByName(texts, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "kind")
    tokens, different = sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block, tables, parts = WordHashes(), None, {}, {}
        for batch in batches:
            for part in _runs(batch):
                number, kind = part.column(0)[0].as_py(), part.column(1)[0].as_py()
                if number != block:
                    block, tables, parts = number, {}, {_GRAM: [], _WORD: []}
                if kind != _TEXT:
                    parts[kind] += [(np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(found.as_py()))
                                    for keys, found in zip(part.column(2), part.column(3))]
                    continue
                if not tables:
                    for which, held in parts.items():
                        keys, found = (np.concatenate(side) for side in zip(*held))
                        order = np.argsort(keys)
                        tables[which] = keys[order], found[order]
                    parts = {}
                for start, texts in _slices(part.column(5)):
                    yield _scored(part.slice(start, len(texts)), texts, tables, hashes, tokens, different)

    return together.select("block", "kind", "keys", "found", "learned", "text", "doc_id").mapInArrow(
        run, f"doc_id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
             "score double")


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that belong to one block and are of one kind."""
    block, kind = (batch.column(i).to_numpy() for i in (0, 1))
    cuts = np.flatnonzero((block[1:] != block[:-1]) | (kind[1:] != kind[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def _scored(rows: pa.RecordBatch, texts: list[bytes], tables: dict, hashes: WordHashes, tokens: int,
            different: int) -> pa.RecordBatch:
    count = len(texts)

    def by_frequency(n: np.ndarray) -> tuple[np.ndarray, ...]:
        return np.ones(len(n)), n > 0, np.log10((n + 0.5) / (tokens + 0.5 * (different + 1)))

    n_tokens, n_known, base = _summed(word_hashes(texts, hashes), tables[_WORD], by_frequency, count)
    (found,) = _summed(grams(texts), tables[_GRAM], lambda held: (held,), count)
    return pa.RecordBatch.from_arrays(
        [rows.column(6), rows.column(4), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)),
         pa.array(np.full(count, tokens)), pa.array(base), pa.array(found)],
        ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
