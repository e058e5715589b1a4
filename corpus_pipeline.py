"""From raw documents to token ids: language identification, near-duplicate
removal, pseudonyms, source mixing and SentencePiece encoding.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works
on. ``run`` writes each stage's result to the shared checkpoint folder and
reads it again, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import language_id, mixing, pseudonyms, sampling, simhash
from rentlake.llm.queries import PSEUDONYM_KEY, documents, sentencepiece_model
from rentlake.sinks.scratch import scratch_dir

#: A text of so many letters goes if it is less like every known language than
#: this, which few texts of random letters reach.
LEAST_SCORE, SURE_LETTERS = 0.1, 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those unlike all languages in
    ``lang``. The fewer letters a text has below ``SURE_LETTERS``, the lower a
    score will do; with 25 or fewer, any does."""
    profiles = language_id.train_profiles(docs)
    found = language_id.identify_language(docs, profiles, lang_out="_lang", score_out="_score")
    # letters are counted only where the score alone does not do
    letters = F.greatest(F.regexp_count("text", F.lit(r"\p{L}")), F.lit(1))
    doubt = F.greatest(1 / F.sqrt(letters) - 1 / SURE_LETTERS ** 0.5, F.lit(0.0))
    known = (F.col("_score") >= LEAST_SCORE) | (F.col("_score") + doubt >= LEAST_SCORE)
    return found.where((F.col("_lang") != language_id.UNDETERMINED) & known).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY, count_out=None).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    mixed = mixing.mix_sources(mixing.measure(docs))
    return (mixed.where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return sampling.encode(docs, sentencepiece_model(), F.col("doc_id")).select("doc_id", "source", "lang", "pieces")


STAGES = [("language_id", keep_known_languages), ("near_duplicates", keep_one_of_each_group),
          ("pseudonyms", replace_personal_data), ("source_mix", mix), ("sentencepiece", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
