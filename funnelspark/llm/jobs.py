"""Runnable corpus jobs: each reads its tables from a folder and returns its result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm import (
    bpe, exact_dedup, language, near_dedup, packing, periodic, quality, repeats, secrets, token_files, top_k,
    url_filter, vector_codes,
)
from funnelspark.session import new_work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.stored_pieces(spark, _table(spark, data_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reports each document as read back from them."""
    return token_files.read_token_files(
        spark, token_files.write_token_files(spark, _table(spark, data_dir, "documents")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document and reports checksums of its ids and its decoded text."""
    return bpe.encoded_documents(spark, _table(spark, data_dir, "documents"), digests_only=True)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with an equal text."""
    found = exact_dedup.duplicates(spark, _table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document; the base ones are those of a known form."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    counts = [secrets.number_of("secrets", kind).alias(f"n_{kind}") for kind, *_ in secrets.KNOWN_FORMS]
    return found.select("doc_id", *counts, F.sha2(secrets.written(known), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its spelling."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judged(pages).select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, named by its smallest id."""
    return near_dedup.near_duplicates(spark, _table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages found earlier, and a checksum of what stays."""
    return repeats.repeated_passages(spark, _table(spark, data_dir, "documents"), digests_only=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document to be good, learnt from labels of documents that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    network = quality.learned(spark, docs, _table(spark, data_dir, "labels"))
    return quality.scored(spark, docs, network).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product."""
    return top_k.largest_products(spark, _table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as 16 indexes into codebooks of 64 entries, with its error and that of all with its label."""
    embeddings = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.learned_codebooks(spark, embeddings)
    path = new_work_path(spark, "vector-codes")
    vector_codes.compressed(spark, embeddings, books).write.parquet(path)
    codes = spark.read.parquet(path)
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(vector_codes.LARGEST)).cast("long")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def summarised_runs(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the longest one, and digests of all and of what they leave."""
    def number(run: Column, name: str) -> Column:
        return run[name].cast("string")

    line = F.transform("runs", lambda r: F.concat(number(r, "start"), F.lit(","), number(r, "length"), F.lit(","),
                                                  number(r, "period"), F.lit("\n")))
    # The greatest by length, then the first to start, then the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = periodic.periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents, chosen by a hash of their id."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language.learned(docs.where(~held_out))
    return (language.predicted(spark, docs, network)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))
