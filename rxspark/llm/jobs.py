"""The corpus operations applied to the tables of a folder: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxspark.llm import (alignment, language, mixing, near_vectors, neighbours, passages, personal_data, pieces,
                         secrets_scan, simhash, suffix_tree, warc)
from rxspark.sources.store import new_run_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every embedding whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, in training order."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return mixing.in_order(plan.withColumn("position", F.get("positions", F.lit(0))), "position", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of embeddings with a cosine of at least 0.95, and how many links each embedding has."""
    return near_vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, "doc_id", held_out.alias("held_out"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), new_run_root(spark, "page_archives"))
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of documents whose SimHash fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    return pieces.encode(_table(spark, data_dir, "documents"), pieces.Pieces.load(pieces.model_path()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 or more words that occur earlier."""
    return passages.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    return secrets_scan.find_secrets(_table(spark, data_dir, "documents")).drop("masked")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, numbers and other identifiers of people in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two public vocabularies end together in every document, and how usual these pairs are."""
    return alignment.align(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document; a fifth of the documents is held out from what the model learns."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return suffix_tree.score(docs, ~held_out).withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out")
