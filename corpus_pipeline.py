"""Preparing a text corpus for training: what to keep, without repeats, packed into sequences.

Every stage reads what the one before it kept. The first three return documents
with their columns; the last returns where each piece of text lies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.jaccard import near_duplicates
from salesmart.llm.lines import drop_lines, line_bitmaps
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality import judge
from salesmart.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; cutoffs come from the labelled ones among them.

    Null and empty texts have too few words and go; repeated rows are judged alike.
    """
    verdicts = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), columns=docs.columns)
    return verdicts.where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without any text go.

    Texts that lost nothing stay as they are, null and empty ones too. Rows that share an id keep the same lines.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    kept = drop_lines(docs.select("doc_id", "text", others), line_bitmaps(docs)).where(
        r"text is null or n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'"
    )
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, and one of rows with the same id and text.

    Null and empty texts are near-duplicates of nothing.
    """
    copies = near_duplicates(docs).where("is_copy").select("doc_id", "text_hash")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    kept = rows.join(copies, ["doc_id", "text_hash"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, writing each one's result before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
