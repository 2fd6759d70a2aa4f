"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what goes on: the
filtering and cleaning stages return the columns of ``docs``, the last one the
packed pieces with their token ids.  Between stages the rows are written as
Parquet to the shared folder and read again, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm import language_id, packing, secrets, simhash, toxicity
from cinepulse.llm.tokenizing import tokenizer_file
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier trained on the ``labels`` table does not call toxic."""
    return toxicity.keep_clean(docs, load_table(spark, data_dir, "labels"))


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the collection's languages."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced in the text and ``n_chars`` counted anew."""
    masked = secrets.mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table and return the packed pieces."""
    docs = load_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
