"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the tables. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup, packing, quality, secrets, simhash
from shelfwise.llm.frames import numbered
from shelfwise.llm.queries import vocabulary
from shelfwise.session import written


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail no rule of the strict policy."""
    given, (text,) = numbered(docs, "text")
    book = quality.ledger(given, text=text)
    return book.filter(quality.passes(quality.POLICIES["strict"])).select(given.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without runs of three lines or 50 words that an earlier document has, and without boilerplate."""
    return _recounted(line_dedup.remove_repeated_lines(spark, docs, window=3).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates; documents without an id stay."""
    groups = simhash.near_duplicates(spark, docs, shingle_words=4, distance=4)
    later = groups.filter("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts with their secrets masked."""
    return _recounted(secrets.redact_secrets(spark, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096 tokens."""
    pieces = packing.document_pieces(spark, docs, vocabulary("word_bpe_49k.json"), end_id=1, capacity=4096)
    return packing.best_fit_pack(spark, pieces, capacity=4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)
