"""The corpus pipeline from documents to token ids, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F
from rxspark.llm import mixing, pieces

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row int, key int"


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(6)
    tongues = {"xx": ["ana", "bora", "cima", "dela"], "yy": ["wykk", "zorkh", "qux", "vyn"]}
    rows = []
    for i in range(120):
        lang = "xx" if i % 2 else "yy"
        text = " ".join("".join(rng.choices(tongues[lang], k=rng.randint(1, 3))) for _ in range(40))
        rows.append((i, text, lang, f"s{i % 3}", len(text), 77, i))
    rows += [(200 + i, rows[5][1], "xx", "s1", 1, 88, i) for i in range(4)]
    secret = "AKIA" + "Q7X2M9T4R8L1Z5W3"
    rows += [(300, f"{rows[7][1]} {secret} {rows[9][1]}", "xx", "s0", 1, 99, 0), (301, None, None, None, None, None, None),
             (302, "12 ½ --", "xx", "s0", 7, 1, 1)]
    spark.createDataFrame(rows, COLUMNS).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
    first, second, third, mix, ids = kept.values()
    assert {301, 302}.isdisjoint(r.doc_id for r in first) and len(first) > 110
    # Document 5 stands for its four copies; the caller's own columns come through.
    assert {200, 201, 202, 203}.isdisjoint(r.doc_id for r in second) and {5, 300} <= {r.doc_id for r in second}
    assert {r.doc_id: (r._row, r.key) for r in second}[5] == (77, 5)
    masked = {r.doc_id: r.text for r in third}
    assert len(masked) == len(second) and secret not in masked[300] and "[secret]" in masked[300]
    # Read in the order of their places, the ids are those of the mixed documents in training order.
    wanted = mixing.mixed(spark.read.parquet(f"{tmp_path}/secret scans")).select("doc_id").collect()
    placed = sorted(ids, key=lambda r: (r.place.file, r.place.row))
    assert [r.doc_id for r in placed] == [r.doc_id for r in wanted] and len(ids) == len(mix)
    encoder, texts = pieces.Pieces.load(pieces.model_path()), {r.doc_id: r.text for r in mix}
    assert all(r.ids == encoder.encode(texts[r.doc_id]).tolist() and r.restored for r in ids)
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == len(ids)
