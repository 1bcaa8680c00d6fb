"""Embeddings, web archives and SentencePiece ids, compared with plain Python and with exact round trips."""

from __future__ import annotations

import hashlib
import random
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxspark.llm import near_vectors, neighbours, pieces, warc
from rxspark.llm.components import components

VECTORS = "vec_id bigint, embedding array<float>, label int, leaf int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with families of near copies, equal and scaled copies, and unusable ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:10], 12, axis=0) + rng.normal(size=(120, 16)) * 0.12
    found = np.concatenate((base, near, base[:20], 3 * base[20:30], np.repeat(base[:1], 80, axis=0))).astype("f4").tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    rows = [(i, v, 1, 2, "x") for i, v in enumerate(odd + found)]
    return spark.createDataFrame(rows, VECTORS).repartition(4).cache(), {i: v for i, v, *_ in rows[len(odd):]}, len(odd)


@pytest.mark.parametrize("cell_rows", [40, 4096])
def test_near_vectors_match_all_pairs(vectors, cell_rows):
    table, known, odd = vectors
    ids, x = np.array(list(known)), np.array(list(known.values()), "f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    family = ids.copy()
    while True:
        new = np.where(linked, family, family.max()).min(axis=1)
        new = np.minimum(new, family)
        if (new == family).all():
            break
        family = new
    expected = {i: (int(n), int(f), bool(f == i)) for i, n, f in zip(ids.tolist(), linked.sum(1), family)}
    expected |= {i: (0, i, True) for i in range(odd)}
    got = near_vectors.near_duplicates(table, cell_rows=cell_rows).collect()
    assert {r["vec_id"]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("leaf_rows, opened, least", [(4096, 3.0, 1.0), (4096, 2.0, 0.9), (40, 9.0, 1.0), (40, 2.0, 0.9)])
def test_neighbours_are_found_and_ranked_exactly(vectors, leaf_rows, opened, least):
    table, known, _ = vectors
    ids, x = np.array(list(known)), np.array(list(known.values()), "f8")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, leaf_rows=leaf_rows, opened=opened).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == {i for i in known if i % 20 == 0}
    hits = []
    for query, ranked in got.items():
        scores = (x * x[ids == query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        found = [ranked[k + 1] for k in range(20)]
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits.append(len({int(ids[i]) for i in best} & {f[0] for f in found}) / 20)
        if least == 1.0:
            assert [f[0] for f in found] == ids[best].tolist()
            assert [f[1] for f in found] == pytest.approx(scores[best].tolist(), abs=1e-12)
    assert np.mean(hits) >= least


@pytest.mark.parametrize("rows", [2, 21, 60])
def test_small_tables_give_as_many_neighbours_as_they_hold(spark, rows):
    found = np.random.default_rng(rows).normal(size=(rows, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(found)), "vec_id bigint, embedding array<double>")
    assert neighbours.nearest(table, F.lit(True)).count() == rows * min(20, rows - 1)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, 1, ""), (2, [0.0, 0.0], 1, 1, "")]):
        table = spark.createDataFrame(rows, VECTORS)
        assert neighbours.nearest(table, F.lit(True)).count() == 0
        assert [r["n_links"] for r in near_vectors.near_duplicates(table).collect()] == [0] * len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {7: 7, 8: 8, 9: 8}
    assert got == expected


PAGES = [
    (1, "http://a.example/ü?q=1 2\r\nX: y", "<p>" + "é" * 600), (2, "http://b.example", "<p>" + "é" * 600),
    (3, None, "<p>" + "é" * 600), (4, "http://c.example", "small"), (5, "http://d.example", "small"),
    (6, "http://e.example", None), (7, "http://f.example", ""), (None, "http://g.example", "WARC/1.1\r\n\r\n" * 9),
    (8, "http://h.example", "x" * 1000), (9, "http://h.example", "long \r\n\r\n" * 300000), (8, "http://h.example", "x" * 1000),
]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    archives = warc.write_archives(pages, f"file://{tmp_path}/archives", archive_bytes=2000)
    assert archives.count() > 1
    got = warc.read_archives(spark, archives).collect()
    expected = sorted(((i or 0, hashlib.sha1((h or "").encode()).hexdigest(), len((h or "").encode()),
                        "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else None) for i, _, h in PAGES), key=str)
    assert sorted(((r["page_id"] or 0, r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"])
                   for r in got), key=str) == expected
    texts = {i: (h or "").encode() for i, _, h in PAGES}
    assert all(r["intact"] and (r["payload"] is None or bytes(r["payload"]) == texts[r["page_id"]]) for r in got)
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_damaged_records_are_noticed():
    import io
    import zlib
    data = warc.record(1, "http://a.example", b"payload", None, "2024-01-01T00:00:00Z")
    whole = next(warc.members(io.BytesIO(data)))
    assert warc.parse(whole)[-1] and not warc.parse(whole.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))[-1]
    with pytest.raises(ValueError):
        warc.parse(whole[:-5])
    with pytest.raises((ValueError, zlib.error)):
        list(warc.members(io.BytesIO(data[:-9])))


TEXTS = [None, "", " ", "  two  blanks ", "Hello world, naïve café.\nNext\tline", "▁mark ▁", "日本語のテキスト", "\x00\x01 nul",
         "😀 emoji🎉", "a" * 5000, "の" * 3000, "the cat sat on the mat " * 300]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces.load(pieces.model_path())


def test_ids_decode_to_the_text(spark, vocabulary):
    got = pieces.encode(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string"), vocabulary).collect()
    for r in got:
        text = TEXTS[r["doc_id"]]
        assert r["restored"] and (r["ids"] is None) == (text is None) and len(r["ids"] or []) == r["n_ids"]
        assert text is None or not text or vocabulary.decode(r["ids"]) == text


def test_ids_are_those_of_the_library(spark, vocabulary, sf001):
    """On all sample documents and on long, repetitive and unbroken texts. The library takes its own mark for a blank."""
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=pieces.model_path())
    rng = random.Random(2)
    texts = [t for t in TEXTS if t and "▁" not in t]
    texts += ["".join(rng.choices("abcdehinorst", k=rng.randint(50, 900))) for _ in range(60)]
    texts += ["".join(rng.choices("aA1 .-_=<>/\n", k=400)) for _ in range(60)]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() if r.text]
    assert all(vocabulary.encode(text).tolist() == library.encode(text) for text in texts)


def test_long_texts_are_handed_out_in_parts(vocabulary):
    for text in ("abracadabra" * 40, "aaaaaaaaaaab" * 30, "thethethe" * 50):
        parts = list(vocabulary.stream(text))
        assert len(parts) > 3 and max(map(len, parts)) < 2 * vocabulary.CHECK_EVERY


def test_repeated_vectors_take_one_place_among_the_nearest(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, 1.0])] * 30 + [(2, [8.0, float(i)]) for i in range(30)]
    rows += [(i, [1.0 / i, 1.0]) for i in range(3, 40)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == list(range(1, 21))


def test_foreign_archives_are_read_one_per_task(spark, tmp_path):
    """Archives as other programs write them, made up here: descriptions and requests among responses without digests."""
    import gzip

    def member(kind: str, block: bytes, name: str) -> bytes:
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    paths = []
    for i in range(5):
        page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>%d</p>" % i
        path = tmp_path / f"{i}.warc.gz"
        path.write_bytes(member("warcinfo", b"software: other\r\n", "a") + member("request", b"GET / HTTP/1.1\r\n\r\n", "b")
                         + member("response", page, "c"))
        paths.append((f"file://{path}",))
    records = warc.read_archives(spark, spark.createDataFrame(paths, "archive string"))
    assert records.rdd.getNumPartitions() == 5
    assert sorted(bytes(r.payload) for r in records.collect()) == [b"<p>%d</p>" % i for i in range(5)]
    assert {(r.page_id, r.record_type, r.payload_bytes, r.intact) for r in records.collect()} == {(None, "response", 8, True)}
