"""Language identification by averaged subword embeddings and a linear softmax.

The character sequences (1 to 4 letters, with word edges) of a text are hashed to
rows of an embedding table; their average goes through a linear layer and a
softmax. The model is trained by stochastic gradient descent in numpy on a
bounded sample, and its scores are calibrated on a part of that sample that
the training does not see.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNDETERMINED = "und"
BUCKETS = 1 << 14
LENGTHS = (1, 2, 3, 4)
_BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    """Whether `text` holds a letter; number signs such as fractions and Roman numerals are none."""
    return any(map(str.isalpha, text))


@lru_cache(1)
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter, or a blank for anything that is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def _features(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the character sequences of `text`, block by block, so memory stays bounded."""
    for at in range(0, len(text), _BLOCK):
        piece = text[at:at + _BLOCK].encode("utf-32-le", "surrogatepass")
        codes = _letters()[np.frombuffer(piece, np.uint32)]
        codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
        held = codes != 32
        # A run of blanks says nothing, so sequences start or end at a letter's side.
        mixed = np.zeros(len(codes), np.uint32)
        for length in LENGTHS:
            if len(codes) < length:
                break
            count = len(codes) - length + 1
            mixed = mixed[:count] * np.uint32(0x9E3779B1) + codes[length - 1:] + np.uint32(length)
            useful = held[:count] | held[length - 1:]
            scrambled = mixed[useful] * np.uint32(0x85EBCA6B)
            yield (scrambled >> np.uint32(18)).astype(np.int64)


def _counts(text: str) -> np.ndarray:
    total = np.zeros(BUCKETS, np.float32)
    for buckets in _features(text):
        total += np.bincount(buckets, minlength=BUCKETS)
    return total


@dataclass
class LanguageModel:
    """`weights`: the embedding table times the linear layer, so one lookup gives a sequence's scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """`(language, score, rejected)`; a text without letters is undetermined, with score 0."""
        if not text or not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0, True
        total, seen = np.zeros(len(self.languages)), 0
        for buckets in _features(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            seen += len(buckets)
        chances = _softmax((total / max(seen, 1) + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.threshold)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _descend(shares: np.ndarray, labels: np.ndarray, classes: int, width: int, epochs: int,
             rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Embedding table times linear layer, and bias, after stochastic gradient descent."""
    rng = np.random.default_rng(7)
    table = rng.normal(0, 1 / width, (BUCKETS, width)).astype(np.float32)
    layer = np.zeros((width, classes), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    bias = np.zeros(classes, np.float32)
    steps, done = epochs * -(-len(shares) // 32), 0
    for _ in range(epochs):
        order = rng.permutation(len(shares))
        for at in range(0, len(order), 32):
            pick = order[at:at + 32]
            x = shares[pick]
            hidden = x @ table
            slope = _softmax(hidden @ layer + bias)
            slope[np.arange(len(pick)), labels[pick]] -= 1
            slope *= rate * (1 - done / steps) / len(pick)
            table_step = x.T @ (slope @ layer.T)
            layer -= hidden.T @ slope
            table -= 100 * table_step  # each sequence is a small share of a text, so its row takes larger steps
            bias -= slope.sum(axis=0)
            done += 1
    return table @ layer, bias


def train(docs: DataFrame, rows: int = 2000, width: int = 16, epochs: int = 12, rate: float = 2.0,
          keep: float = 0.999, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "lang") -> LanguageModel:
    """Fit a model on at most `rows` labelled rows of `docs`, those with the smallest hashed ids.

    Rows with a null label, and texts without letters, teach nothing. The driver
    receives a fixed-size count vector per sampled row, never a text. A fifth of the
    sample is held back: it sets the temperature that makes scores match how often
    they are right, and the threshold below which a prediction is rejected, which
    keeps a share `keep` of the right ones. Without labelled rows the model has no
    languages and finds every text undetermined.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(lang.as_py(), zlib.compress(_counts(text.as_py()).astype("<f4").tobytes(), 1))
                    for lang, text in zip(batch.column(0), batch.column(1)) if has_letter(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.binary())],
                ["label", "counts"])

    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    order = F.xxhash64(F.col(id_col))
    chosen = labelled.select(order.alias("place"), F.col(id_col).alias("id")).orderBy("place", "id").limit(rows)
    last = chosen.agg(F.max("place")).first()[0]
    sample = labelled.where(order <= F.lit(last).cast("bigint")).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text"))
    found = sorted(sample.mapInArrow(count, "label string, counts binary").limit(rows).collect())
    languages = sorted({r["label"] for r in found})
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    shares = np.stack([np.frombuffer(zlib.decompress(r["counts"]), "<f4") for r in found])
    shares /= shares.sum(axis=1, keepdims=True)
    labels = np.array([languages.index(r["label"]) for r in found])
    held = np.random.default_rng(3).random(len(found)) < 0.2
    if held.all() or not held.any() or len(set(labels[~held])) < len(languages):
        held[:] = False
    weights, bias = _descend(shares[~held], labels[~held], len(languages), width, epochs, rate)
    tested = held if held.any() else ~held
    temperature, threshold = _calibrate(shares[tested] @ weights + bias, labels[tested], keep)
    return LanguageModel(languages, weights.astype(np.float32), bias, temperature, threshold)


def _calibrate(scores: np.ndarray, labels: np.ndarray, keep: float) -> tuple[float, float]:
    """The temperature of the highest likelihood, and the score that a share `keep` of right answers reaches."""
    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    chances = _softmax(scores / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    sure = float(np.quantile(right, 1 - keep)) if len(right) else 0.0
    return float(temperature), min(sure, 1.5 / max(scores.shape[1], 1))


def identify(docs: DataFrame, model: LanguageModel, *keep: Column | str, text_col: str = "text") -> DataFrame:
    """The columns `keep` of `docs` with `lang_pred`, `score` (0 to 1) and `rejected`, one row per row.

    Whole texts are read. Null texts and texts without letters get `und`, score 0 and
    are rejected; the prediction depends on the text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shared.value.predict(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            lang, score, rejected = zip(*made) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())],
                [*batch.schema.names[:-1], "lang_pred", "score", "rejected"])

    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    schema = StructType(rows.schema.fields[:-1]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, schema)
