"""Tokenizer alignment, spelling variants and text scores, compared with plain Python over rows that the tests build."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxspark.llm import alignment, spelling, suffix_tree

SCHEMA = "doc_id bigint, text string, learned string, n int"
# Invented texts, odd ones among them.
TEXTS = [
    None, "", " ", "  two  blanks \n\t and\r\nbreaks ", "the cat sat on the mat, the cat sat", "Straße über Ärger",
    "▁ marks a blank in pieces", "<|endoftext|> and <s> are text here", "it's 12 345,67 €", "日本語のテキスト 😀",
    "nul \x00 inside", "é é ﬁ ½", "x" * 5000, " " * 700 + "y", "the cat sat on the mat, the cat sat", "a",
    "they're    spaced", "END the end",
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    syllables = ["the", "an", "ti", "on", "re", "é", "ver", "sch", "X", "."]
    return TEXTS + [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 90)))
                    for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4).cache()


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Both encodings by their own libraries, common ends through sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    table = alignment.byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json"))
    spelled = {i: token for token, i in table.items()}

    def piece(i: int) -> bytes:
        return (bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                else second.id_to_piece(i).replace("▁", " ").encode())

    found, times = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        if not text or not b"".join(map(spelled.get, a)) == b"".join(map(piece, b)) == (" " + text).encode():
            found.append(([], [], {}, {}))
            continue
        ends = []
        for ids, of in ((a, spelled.get), (b, piece)):
            at, own = 0, {}
            for place, i in enumerate(ids):
                at += len(of(i))
                own[at] = place
            ends.append(own)
        found.append((a, b, *ends))
        times.update((a[ends[0][e]], b[ends[1][e]]) for e in ends[0].keys() & ends[1].keys())
    highest = defaultdict(int)
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    rows = []
    for number, (a, b, ends_a, ends_b) in enumerate(found):
        common = sorted(ends_a.keys() & ends_b.keys())
        links = [(a[ends_a[e]], b[ends_b[e]]) for e in common]
        groups, at_a, at_b = [], 0, 0
        for e in common:
            groups.append(",".join(map(str, a[at_a:ends_a[e] + 1])) + "|" + ",".join(map(str, b[at_b:ends_b[e] + 1])))
            at_a, at_b = ends_a[e] + 1, ends_b[e] + 1
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        spans = [[(s, e) for s, e in zip([0, *sorted(own)], sorted(own))] for own in (ends_a, ends_b)]
        overlaps = sum(s < f and t < e for s, e in spans[0] for t, f in spans[1]) if len(a) < 3000 else None
        rows.append((number, len(a), len(b), len(common), len(links), sum(times[p] == highest[p[1]] for p in links),
                     sum(times[p] for p in links), digest, overlaps))
    return rows


def test_alignment_matches_plain_python(docs, texts):
    expected = plain_alignment(texts)
    actual = [tuple(r) for r in alignment.align(docs).orderBy("doc_id").collect()]
    assert [r[:8] for r in actual] == [r[:8] for r in expected]
    assert [r[8] for r, e in zip(actual, expected) if e[8] is not None] == [e[8] for e in expected if e[8] is not None]
    assert sum(r[1] == 0 for r in actual) == 3  # null, empty, and the text that holds the model's own mark for a blank


def test_alignment_of_repeated_null_and_no_rows(spark):
    made = spark.createDataFrame([(None, "a b", "", 1), (None, "a b", "", 1), (3, None, "", 1)], SCHEMA)
    assert sorted(tuple(r)[:4] for r in alignment.align(made).where("doc_id is null").collect()) == [(None, 2, 2, 2)] * 2
    assert alignment.align(made.limit(0)).collect() == []


def test_galloping_finds_what_bisection_finds():
    rng = np.random.default_rng(3)
    for _ in range(200):
        short, long = (np.unique(rng.integers(0, 400, rng.integers(0, n))) for n in (30, 300))
        assert alignment.gallop(short.tolist(), long.tolist()) == np.searchsorted(long, short).tolist()


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns one word into the other, by trying all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words: list[str | None]) -> list[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 6 and c >= 5}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(close[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("cell", [spelling.CELL, 7])
def test_variants_match_brute_force(spark, monkeypatch, cell):
    """Also with so small cells that most of them are sliced."""
    rng = random.Random(8)
    words: list[str | None] = [None, "", "short", "étéété"] * 9
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcjeih"]
    for steps, word in enumerate(chain):
        words += [word] * 5 ** (steps + 1)
    for _ in range(220):
        word = "".join(rng.choices("abnoé", k=rng.randint(5, 9)))
        words += [word] * rng.choice([4, 5, 6, 30, 31])
    words += ["z" * 90] * 5 + ["z" * 91] * 25 + ["oooooo"] * 30 + ["ooooon"] * 30 + ["oooooé"] * 6
    given = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    monkeypatch.setattr(spelling.near_words, "__defaults__", (cell,))
    actual = sorted((tuple(r) for r in spelling.variants(given).collect()), key=lambda r: r[0])
    expected = plain_variants(words)
    assert actual == expected
    assert ("abcdefg", "abcdefh", "abcjeih", 5, 1, 25) in actual


def test_near_words_count_once_in_a_deep_trie(spark, monkeypatch):
    """Letters of all groups, so that words look into many different cells."""
    rng = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(5):
            at = rng.randrange(7)
            words += [word[:at] + rng.choice("abcdefghijklmnopqrstuvwxyz") + word[at + 1:]] * rng.choice([5, 6, 30])
    monkeypatch.setattr(spelling.near_words, "__defaults__", (3,))
    actual = sorted((tuple(r) for r in spelling.variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()),
                    key=lambda r: r[0])
    assert actual == plain_variants(words)


@pytest.mark.parametrize("levels", range(1, spelling.GROUPS + 1))
def test_a_word_looks_into_each_cell_once(levels):
    _, reached = spelling._cells(spelling.Words(["abcdefghijkl"]), levels)
    assert len(set(reached[0].tolist())) == reached.shape[1]


def test_runs_are_letters_in_lower_case(spark):
    made = spark.createDataFrame([(1, "Ab-ÀB1cİx", "", 1), (2, None, "", 1), (3, "", "", 1)], SCHEMA)
    assert sorted(tuple(r) for r in spelling.word_runs(made).collect()) == [(1, "ab"), (1, "c"), (1, "x"), (1, "Àb")]
    assert spelling.variants(spelling.word_runs(made.limit(0))).collect() == []


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_scores(texts: list[str | None], learned: list[bool]) -> list[tuple]:
    """Word frequencies and a tree of plain dictionaries, one context at a time."""
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] for t in texts]
    counts = Counter(w for t, own in zip(tokens, learned) if own for w in [*t, None])
    total, rows = sum(counts.values()), []
    follow = defaultdict(Counter)
    spelled = [[*[-1] * 5, *" ".join(t).encode(), -2] for t in tokens]
    for text, own in zip(spelled, learned):
        for at in range(5, len(text) if own else 0):
            for depth in range(6):
                follow[tuple(text[at - depth:at])][text[at]] += 1
    kept = {}

    def chance(context: tuple, last: int) -> float:
        shorter = chance(context[1:], last) if context else 1 / 256
        seen = follow.get(context)
        if not seen:
            return shorter
        n = sum(seen.values())
        if context not in kept:
            gain = sum(c * math.log(c / n / (chance(context[1:], s) if context else 1 / 256)) for s, c in seen.items())
            kept[context] = gain > suffix_tree.DIVERGENCE * len(seen)
        return (seen[last] + len(seen) * shorter) / (n + len(seen)) if kept[context] else shorter

    for number, (words, text) in enumerate(zip(tokens, spelled)):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*words, None])
        tree = sum(math.log10(chance(tuple(text[at - 5:at]), text[at])) for at in range(5, len(text)))
        rows.append((number, learned[number], len(words) + 1, sum(w in counts for w in [*words, None]), total, base, tree))
    return rows


def test_scores_match_plain_python(docs, texts):
    learned = [i % 3 != 1 for i in range(len(texts))]
    actual = [tuple(r) for r in suffix_tree.score(docs, F.col("doc_id") % 3 != 1).orderBy("doc_id").collect()]
    for found, expected in zip(actual, plain_scores(texts, learned), strict=True):
        assert found[:5] == expected[:5]
        assert found[5:] == pytest.approx(expected[5:], rel=1e-9)


def test_scores_without_anything_learned(spark):
    made = spark.createDataFrame([(1, "ab", None, 1), (None, None, None, 1), (None, None, None, 1)], SCHEMA)
    rows = suffix_tree.score(made, F.lit(None).cast("boolean")).collect()
    assert sorted(r.score for r in rows) == pytest.approx([3 * math.log10(1 / 256), *[math.log10(1 / 256)] * 2])
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)}
    assert suffix_tree.score(made.limit(0), F.lit(True)).collect() == []


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = [b"", b"abcabcabd" * 20, b"x y", b"one two three four " * 9 + b"five"]
    whole = sorted((k, o) for keys, owners in suffix_tree.grams(texts) for k, o in zip(keys.tolist(), owners.tolist()))
    words = [sorted((k, o) for keys, owners in suffix_tree.word_hashes(texts, suffix_tree.WordHashes())
                    for k, o in zip(keys.tolist(), owners.tolist()))]
    for size in (7, 10, 180):
        monkeypatch.setattr(suffix_tree, "_CHUNK", size)
        assert whole == sorted((k, o) for keys, owners in suffix_tree.grams(texts)
                               for k, o in zip(keys.tolist(), owners.tolist()))
        words.append(sorted((k, o) for keys, owners in suffix_tree.word_hashes(texts, suffix_tree.WordHashes())
                            for k, o in zip(keys.tolist(), owners.tolist())))
    assert all(w == words[0] for w in words)


def test_word_hashes_tell_words_apart():
    rng = random.Random(3)
    words = ["a", "a\0", "\0", "\0\0", "é" * 64, "é" * 65, "b" * 129, "b" * 130]
    words += ["".join(rng.choices("ab\0é", k=rng.randint(1, 30))) for _ in range(3000)]
    texts = [" ".join(words[at:at + 7]).encode() for at in range(0, len(words), 7)]
    found = Counter(k for keys, _ in suffix_tree.word_hashes(texts, suffix_tree.WordHashes()) for k in keys.tolist())
    assert sorted(found.values()) == sorted([*Counter(words).values(), len(texts)])


def test_answers_take_one_row_per_block_and_kind():
    rows = [(block, kind, 10 * block + key, key / 2) for key in range(5) for block in (7, 3) for kind in (1, 0)]
    made = pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*rows)], ["block", "kind", "key", "value"])
    (packed,) = suffix_tree._packed(iter([made, made.slice(0, 0)]))
    assert [(r["block"], r["kind"]) for r in packed.to_pylist()] == [(3, 0), (3, 1), (7, 0), (7, 1)]
    for r in packed.to_pylist():
        assert np.frombuffer(r["keys"], np.int64).tolist() == [10 * r["block"] + key for key in range(5)]
        assert np.frombuffer(r["found"]).tolist() == [key / 2 for key in range(5)]
