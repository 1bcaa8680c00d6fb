"""Encoding texts into SentencePiece ids and back.

The vocabulary is one of merges: a text starts out as characters, and the two neighbours that make up
the best piece are merged until none are left. Merging keeps a property that allows a search from left to
right: whatever follows, a text's beginning has one last piece, and two pieces can stand side by
side exactly if merging them alone leaves the boundary between them open. So a Viterbi
search finds for each position the one piece that ends there after a piece it can stand next to. It
streams over the text: it keeps a window as long as the longest piece and hands out ids as soon as all paths
from there lead back to one boundary. Characters outside the vocabulary are spelled in bytes, and nothing is
normalised, so decoding restores every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NEVER = float("-inf")


class _Last(dict):
    """A piece as the last one of some text. Maps each piece to its own `_Last`, or to null if it cannot follow.

    Entries are found when first asked for.
    """

    __slots__ = ("piece", "size", "ids", "vocabulary")

    def __init__(self, piece: str, ids: list[int], vocabulary: "Pieces"):
        super().__init__()
        self.piece, self.size, self.ids, self.vocabulary = piece, len(piece), ids, vocabulary

    def __missing__(self, piece: str) -> "_Last | None":
        found = self[piece] = self.vocabulary.follow(self.piece, piece)
        return found


class Pieces:
    """A vocabulary of merges with encoder and decoder. Pieces are written with blanks for their word marks."""

    CHECK_EVERY = 64
    REMEMBERED = 500_000
    REMEMBERED_PAIRS = 2_000_000

    def __init__(self, scored: dict[str, tuple[float, int]], byte_ids: list[int]):
        """`scored`: piece -> (score, id), the best score being merged first; `byte_ids`: the ids of the 256 byte pieces."""
        self.scored, self.byte_ids = scored, byte_ids
        self.longest = max(map(len, scored), default=1)
        # Endings of pieces, and whether they are pieces themselves: a search backwards gives up at anything else.
        self._endings = {p[k:]: False for p in scored for k in range(1, len(p))} | dict.fromkeys(scored, True)
        self.spelled = {i: p.encode("utf-8") for p, (_, i) in scored.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Where no piece goes on after a word into the next blank, words can be encoded one by one.
        by_word = all(" " not in p.lstrip(" ") for p in scored)
        self._runs = re.compile(r" *[^ ]+| +" if by_word else r"(?s).+")
        self._known: dict[str, bytes] = {}
        self._built: dict[str, tuple | None] = {}
        self._lasts: dict[str, _Last] = {"": _Last("", [], self)}
        self._pairs = 0

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scored, bytes_ = {}, [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scored[piece.replace("▁", " ")] = (model.get_score(i), i)
        return cls(scored, bytes_)

    def _merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds `piece`: the score of each next merge, and the first and last symbol before it.

        Null for a piece that merging never arrives at.
        """
        if piece in self._built:
            return self._built[piece]
        symbols, scores, firsts, lasts = list(piece), [], [], []
        built = None
        while True:
            firsts.append(symbols[0])
            lasts.append(symbols[-1])
            if len(symbols) == 1:
                scores.append(_NEVER)
                built = scores, firsts, lasts
                break
            joined = [self.scored.get(a + b, (_NEVER,))[0] for a, b in zip(symbols, symbols[1:])]
            best = max(joined)
            if best == _NEVER:
                break
            at = joined.index(best)
            scores.append(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        self._built[piece] = built
        return built

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two pieces open; an empty `left` is the start of the text.

        Both sides are merged at once, the better merge first and the left one of equal merges, until
        they are whole or a merge across the boundary is due.
        """
        after = self._merges(right)
        if not left or not after:
            return after is not None
        (left_scores, _, lasts), (right_scores, firsts, _) = self._merges(left), after
        i = j = 0
        while True:
            across = self.scored.get(lasts[i] + firsts[j], (_NEVER,))[0]
            if across > left_scores[i] and across >= right_scores[j] and across > _NEVER:
                return False
            if left_scores[i] == right_scores[j] == _NEVER:
                return True
            if left_scores[i] >= right_scores[j]:
                i += 1
            else:
                j += 1

    def follow(self, left: str, piece: str) -> _Last | None:
        """`piece` as the last one of a text that ended in `left` before, or null if it cannot follow."""
        self._pairs += 1
        if not self.can_follow(left, piece):
            return None
        if piece not in self._lasts:
            ids = [self.scored[piece][1]] if piece in self.scored else [
                self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
            self._lasts[piece] = _Last(piece, ids, self)
        return self._lasts[piece]

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of `text` in parts, each handed out once all open paths share its end.

        `last` holds the last piece before each position since the agreed boundary. The piece before the next
        position often is the one before this position with a character more, so that is tried first.
        """
        if self._pairs >= self.REMEMBERED_PAIRS:
            self._forget()
        last, endings = [self._lasts[""]], self._endings
        for end in range(1, len(text) + 1):
            size = last[-1].size + 1
            piece = text[end - size:end]
            found = last[-size][piece] if endings.get(piece) and size <= len(last) else None
            size = 0
            while found is None:
                size += 1
                piece = text[end - size:end]
                whole = endings.get(piece)
                if whole or size == 1:
                    found = last[-size][piece]
                elif whole is None:
                    raise ValueError(f"no piece of the vocabulary ends at character {end}")
            last.append(found)
            if end % self.CHECK_EVERY == 0:
                agreed = self._agreed(last)
                if agreed:
                    yield self._trace(last[:agreed + 1])
                    del last[:agreed]
                if self._pairs >= self.REMEMBERED_PAIRS:
                    self._forget()
        if len(last) > 1:
            yield self._trace(last)

    def _forget(self) -> None:
        for last in self._lasts.values():
            last.clear()
        self._pairs = 0

    def _agreed(self, last: list[_Last]) -> int:
        """The last boundary on the paths to all positions at which a further piece can begin."""
        open_ends = set(range(max(0, len(last) - self.longest), len(last)))
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(furthest - last[furthest].size)
        return open_ends.pop()

    def _trace(self, last: list[_Last]) -> list[int]:
        """Ids on the path to the last position, back to front and turned around."""
        end, path = len(last) - 1, []
        while end:
            path.append(last[end].ids)
            end -= last[end].size
        path.reverse()
        return list(chain.from_iterable(path))

    def encode(self, text: str) -> np.ndarray:
        """Ids of `text`, which gets a leading blank so that its first word is like any other; empty: none."""
        if not text:
            return np.empty(0, "<i4")
        return np.frombuffer(b"".join(map(self._run, self._runs.findall(" " + text))), "<i4")

    def _run(self, run: str) -> bytes:
        ids = self._known.get(run)
        if ids is None:
            ids = b"".join(array("i", part).tobytes() for part in self.stream(run))
            if len(run) <= self.CHECK_EVERY:
                if len(self._known) >= self.REMEMBERED:
                    self._known.clear()
                self._known[run] = ids
        return ids

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that `encode` turned into `ids`."""
        found = b"".join(map(self.spelled.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))
        return found.decode("utf-8", "surrogatepass")[1:]


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def _in_this_process(shared: Broadcast) -> Pieces:
    """The vocabulary, kept with the words it has met for further tasks of this worker."""
    return Pieces(*shared.value)


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_ids`, `ids`, and `restored`, whether decoding gives the text back.

    A null text has null ids, an empty one none; both count as restored. The
    vocabulary travels with the tasks, so executors need no model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pieces.scored, pieces.byte_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _in_this_process(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py() for t in part.column(1)]
                made = [None if t is None else own.encode(t) for t in texts]
                sizes = np.array([0 if m is None else len(m) for m in made], np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                flat = np.concatenate([m for m in made if m is not None] or [np.empty(0, "<i4")]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(flat), mask=pa.array([m is None for m in made], pa.bool_()))
                fine = [t is None or (own.decode(m) if t else "") == t for t, m in zip(texts, made)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), ids, pa.array(fine, pa.bool_())],
                    ["doc_id", "n_ids", "ids", "restored"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_ids bigint, ids array<int>, restored boolean")
