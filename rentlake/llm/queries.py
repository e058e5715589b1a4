"""The operations of this package over a folder with one Parquet table each of
``documents`` and ``pages``. Each takes ``(spark, folder)``."""

from __future__ import annotations

import os
import secrets
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import (language_id, license_scan, mixing, order_minhash, pseudonyms, quality, sampling, sharding,
                          simhash, token_alignment, url_filter, vector_search)
from rentlake.sinks.scratch import cut_lineage

SHARDS = 24
#: The secret that pseudonyms depend on. Without one in the environment, each
#: run draws its own, and its pseudonyms don't agree with those of other runs.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
#: Which sites to take: all of .com but the English part of one, and none of
#: the Spanish and French parts of .net.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, where it may not be
    installed, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shared:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="rentlake-"), "rentlake"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shared.add(context.applicationId)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def sentencepiece_model() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that was not learned from: the rows whose
    id's CRC-32 leaves 2 when divided by 4.
    """
    docs = documents(spark, folder).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    profiles = language_id.train_profiles(docs.where(~F.col("held_out")))
    return (language_id.identify_language(docs.select("doc_id", "held_out", "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_scan.scan_licenses(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by rule or by its host's standing."""
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, compared."""
    return order_minhash.compare_with_neighbours(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words
    takes, its sources weighted 5, 2, 1 in turn."""
    measured = cut_lineage(mixing.measure(documents(spark, folder)).select("doc_id", "source", "size", "key"))
    return mixing.mix_sources(measured).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document by its id, and with one shard more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, folder).select("doc_id", (F.length(text) + 8).cast("bigint").alias("size"),
                                           F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return (sharding.assign_shards(rows, SHARDS, "doc_id", grown_out="grown_shard")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, and whether it
    decodes to the same text."""
    docs = documents(spark, folder).select("doc_id", "text")
    return (sampling.encode(docs, sentencepiece_model(), F.col("doc_id"), lossless_out="lossless")
            .select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless"))


def pseudonymised(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return pseudonyms.pseudonymise(documents(spark, folder).select("doc_id", "text"), PSEUDONYM_KEY)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHashes of three-word shingles differ in at
    most three bits, directly or through others."""
    found = simhash.near_duplicates(documents(spark, folder), shingle_words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it is usual for its language and
    source."""
    return quality.judge_quality(documents(spark, folder))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one, by exact inner
    products of whole numbers, into which components are scaled by 256."""
    share_package(spark)
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole.alias("embedding"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    aligned = token_alignment.align_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                           sentencepiece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
