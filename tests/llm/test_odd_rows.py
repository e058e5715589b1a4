"""Every operation on empty tables, nulls, repeated rows and clashing names."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentlake.llm import (language_id, license_scan, mixing, order_minhash, pseudonyms, quality, sampling, sharding,
                          simhash, url_filter)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, shard string, size string"
LONG = "the quick brown fox jumps over a lazy dog again and again " * 20_000


def rows():
    # made up: nulls in each column, an empty text, white space, a very long
    # text, and rows that repeat
    base = [(1, "The cat sat on the mat.", "en", "a"), (1, "The cat sat on the mat.", "en", "a"),
            (2, None, "en", "a"), (3, "", None, None), (None, "Der Hund schläft im Garten.", "de", "b"),
            (None, None, None, None), (4, " \n\t ", "de", "b"), (5, "12345 !!!", "de", None), (6, LONG, "en", "b")]
    return [(*r, None, "x", "y", "z") for r in base]


OPERATIONS = {
    "language": lambda d: language_id.identify_language(d, language_id.train_profiles(d)),
    "mix": lambda d: mixing.mix_sources(mixing.measure(d)),
    "fingerprint": lambda d: order_minhash.add_fingerprint(d),
    "neighbours": order_minhash.compare_with_neighbours,
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "key"),
    "quality": quality.judge_quality,
    "pieces": lambda d: sampling.encode(d, MODEL, F.col("doc_id"), lossless_out="same"),
    "shards": lambda d: sharding.assign_shards(d, 5, "doc_id"),
    "groups": simhash.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_one_row_for_each_document(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = OPERATIONS[name](docs)
    assert len(out.columns) == len(set(out.columns))
    found = sorted(str(r.doc_id) for r in out.select("doc_id").collect())
    assert found == sorted(str(r[0]) for r in rows())
    assert OPERATIONS[name](docs.limit(0)).count() == 0


def test_operations_that_select(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert license_scan.scan_licenses(docs).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # the repeated row counts once, and the texts without words as one
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "5", "6", "None"]
    pages = spark.createDataFrame([(1, None, None), (2, "no scheme", ""), (None, "http://a.com", None)],
                                  "page_id bigint, url string, html string")
    out = url_filter.filter_urls(pages, [("com", "/", "block")]).collect()
    assert sorted((r.host, r.path, r.verdict) for r in out) == [("", "", "allow"), ("", "", "allow"), ("a.com", "", "allow")]
    assert url_filter.filter_urls(pages.limit(0), []).count() == 0


def test_pipeline_stages_follow_each_other(spark):
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([r[:5] for r in rows()], columns)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").cache()
        if name != "sentencepiece":
            assert docs.columns == before.columns
    assert {r.doc_id for r in docs.collect()} <= {None, 1, 6}
    assert all(r.pieces for r in docs.collect())


def test_texts_in_unknown_languages_are_dropped(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    # made up: a text in a script without a profile, its first sentence alone, and random letters
    foreign = ("Договор аренды заключается в письменной форме и вступает в силу со дня подписания. Арендатор обязан вернуть "
               "автомобиль в исправном состоянии не позднее указанного срока, иначе он платит за каждый день просрочки.")
    rng = random.Random(4)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(350))
    added = spark.createDataFrame([(-1, foreign), (-2, foreign[:83]), (-3, noise)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(added, allowMissingColumns=True), "")
    assert ({r.doc_id for r in kept.select("doc_id").collect()}
            == {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").select("doc_id").collect()})
