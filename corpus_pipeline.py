"""Preparing a document corpus for training: from raw documents to token ids.

Each stage works on everything the one before it kept. `run` writes the result of
a stage to the shared folder and reads it back for the next, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm import language, mixing, pieces, secrets_scan, simhash
from rxspark.sources.store import materialize, new_run_root


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    found = language.identify(docs, language.train(docs), F.struct("*").alias("row"))
    return found.where(~F.col("rejected")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id; null ids come last.

    Rows are told apart by a key of their own, so null and repeated ids do no harm.
    """
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    texts = keyed.select("key", "row.text")
    groups = simhash.near_duplicates(texts, shingle=3, max_bits=2, id_col="key").withColumnRenamed("doc_id", "key")
    first = F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("key")))
    kept = groups.join(keyed, "key").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first.key"), "key", "left_semi").select("row.*")


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords in the texts; all documents stay."""
    found = secrets_scan.find_secrets(docs.withColumn("_row", F.struct("*")), id_col="_row")
    masked = found.select(F.col("doc_id").withField("text", F.col("masked")).alias("row")).select("row.*")
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into SentencePiece ids.

    Documents read from files keep the order in which these were written: `place` says where each stands,
    by file and then by row, since reading may mix files up.
    """
    encoder = pieces.Pieces.load(pieces.model_path())
    if not docs.inputFiles():
        return pieces.encode(docs, encoder)
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select(F.struct(F.col("doc_id"), place.alias("place")).alias("id"), "text")
    return pieces.encode(placed, encoder, id_col="id").select("doc_id.doc_id", "doc_id.place", "n_ids", "ids", "restored")


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("secret scans", masked_secrets),
    ("mixing sources to target weights", weighted_mix),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is that of the last stage."""
    folder = new_run_root(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
