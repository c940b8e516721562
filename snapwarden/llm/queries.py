"""One job per operator over the text tables of a folder: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwarden.llm import (bpe, decontamination, language_model, near_duplicates, neighbours,
                            quality, repeats, slots, token_files, toxicity)
from snapwarden.llm.learning import held_out
from snapwarden.llm.parts import save, work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both results."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"))
    decoded = bpe.decode_ids(encoded, tokenizer_file())
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one's tokens lie."""
    path = work_folder(spark, "tokens")
    token_files.write_token_files(read_documents(spark, data_dir), path, tokenizer_file(), END_ID)
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes."""
    text = F.encode("text", "UTF-8")
    records = save(read_documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        slots.slot_of("doc_id").alias("virtual_slot")), "records")
    maps = work_folder(spark, "slot-map")
    first = slots.initial_map(SHARDS)
    slots.store_map(spark, maps, 1, first)
    sizes = slots.slot_bytes(records, "size", "virtual_slot")
    slots.store_map(spark, maps, 2, slots.rebalance(first, sizes, SHARDS))
    return slots.place(records, slots.load_map(spark, maps), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the passages of 50 words that an earlier one has."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " "))
    return repeats.drop_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by links between near-equal sets of 4-word shingles."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return near_duplicates.groups(docs, words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return language_model.score(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learned from three quarters of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learned from three quarters of the labels; ``keep`` is 1
    for documents that are more likely good than not."""
    docs = read_documents(spark, data_dir)
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("keep"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontamination.find_leaks(read_documents(spark, data_dir),
                                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
