"""The document operators over whole tables, with the parameters used in production."""

from __future__ import annotations

import os
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (alignment, bpe, exact_search, line_dedup, neighbours, packing, phrases, quality,
                           records, secrets, simhash, substrings, token_counts)
from shelfwise.session import scratch_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return str(PurePosixPath(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(spark, _documents(spark, root), shingle_words=4, distance=4)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the strict policy."""
    book = quality.ledger(_documents(spark, root))
    return book.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.POLICIES["basic"])).alias("base_failed"),
        quality.passes(quality.POLICIES["strict"]).alias("kept"), "failed_rules")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    pieces = packing.document_pieces(spark, _documents(spark, root), vocabulary("word_bpe_49k.json"),
                                     end_id=1, capacity=4096)
    return packing.best_fit_pack(
        spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def token_id_records(spark: SparkSession, root: str) -> DataFrame:
    """Documents as token ids in binary record files, read back and summed up."""
    folder = scratch_path(spark, "records")
    files = records.write_records(spark, _documents(spark, root), vocabulary("byte_bpe_50k.json"),
                                  folder, end_id=2)
    return records.read_records(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(
        spark, spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 embeddings of largest inner product, in whole numbers, with every hundredth one."""
    return exact_search.largest_products(
        spark, spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without runs of three lines or 50 words that an earlier document has, and without boilerplate."""
    return line_dedup.remove_repeated_lines(spark, _documents(spark, root), window=3)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every value in the documents that looks like a secret, and whether it is one."""
    return secrets.find_secrets(spark, _documents(spark, root)).select(
        F.col("key").alias("doc_id"), "start", F.length("value").alias("length"), "probability", "is_secret")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without runs of 13 words that an earlier document has."""
    return substrings.remove_repeated_words(_documents(spark, root), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 4,096 tokens."""
    return token_counts.token_counts(
        spark, _documents(spark, root), vocabulary("piece_bpe_32k.model")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 4096).alias("over_limit"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(spark, _documents(spark, root), ranks).select("doc_id", "ids")
    return bpe.decode_ids(spark, encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary cover each other in every document."""
    return alignment.align_tokenizers(
        spark, _documents(spark, root), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
        "count_sum", "groups_sha256")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best fixed phrases of two to four words in each language."""
    return phrases.fixed_phrases(spark, spark.read.parquet(f"{root}/documents.parquet"), least=30, top=2000)
