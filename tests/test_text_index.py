"""Any term finds what a plain search finds, and files that can't match stay closed."""

from __future__ import annotations

import pytest

from rentlake.sinks import text_index
from rentlake.sinks.scratch import scratch_dir


def test_search_opens_only_files_that_can_match(spark):
    path = scratch_dir(spark, "t-texts")
    # made up: a file for each of these pairs
    files = [("contrato de risco", "risco, risco e RISCO"), ("50% (sem) risc o", None), ("ação ação", "aaaaa"), ("😀x😀 .*", "")]
    for pair in files:
        spark.createDataFrame([(t,) for t in pair], "t string").coalesce(1).write.mode("append").parquet(path)
    text_index.index_texts(spark, path, "t")
    text_index.index_texts(spark, path, "t")
    assert len(text_index.files_to_search(spark, path, "risco")) == 1
    assert len(text_index.files_to_search(spark, path, "nowhere")) == 0
    texts = [t for pair in files for t in pair if t]
    for term in ("risco", "ris", "a", "ão", "aa", "aaa", "50% (sem)", ".*", "😀x😀", "nowhere", " "):
        got = sorted((r.t, r.occurrences) for r in text_index.search_texts(spark, path, "t", term).collect())
        assert got == sorted((t, t.count(term)) for t in texts if term in t)
    # what comes later is found before it is indexed
    spark.createDataFrame([("nowhere else",)], "t string").coalesce(1).write.mode("append").parquet(path)
    assert text_index.search_texts(spark, path, "t", "nowhere").count() == 1
    with pytest.raises(ValueError):
        text_index.search_texts(spark, path, "t", "")
