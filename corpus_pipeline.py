"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that returns documents with
the columns it got, but for the last, which returns packed pieces. ``run`` stores
the result of every stage as Parquet in the session's shared work folder and reads
it again for the next, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm import exact_dedup, near_dedup, packing, quality, secrets
from funnelspark.session import new_work_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that the quality network finds good, learnt from the labels in ``data_dir``.

    A null text is judged as an empty one. Repeated rows are judged alike. Without any
    label every document stays.
    """
    network = quality.learned(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.without_poor(spark, docs, network)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the largest ``doc_id``.

    Null and empty texts are equal. Of rows that share text and ``doc_id`` one stays;
    a row without a ``doc_id`` stays only where no other has the text.
    """
    return exact_dedup.without_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Null, empty and blank texts are one group. A row without a ``doc_id`` stays only
    where its whole group has none.
    """
    return near_dedup.without_near_duplicates(spark, docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps every document, with the secrets in its text replaced.

    Null and empty texts stay as they are. Where ``n_chars`` is given, it follows the new text.
    """
    clean = secrets.without_secrets(docs)
    if "n_chars" in docs.columns:
        changed = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
        return changed.select(*docs.columns)
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, cut and packed into sequences of 2048.

    A null or empty text is a piece with the end id alone. Pieces of equal length are
    placed in the order of their ids.
    """
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes the ``documents`` in ``data_dir`` through all stages and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_work_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        target = f"{path}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
