"""Quality rules whose limits follow the corpus.

Documents are measured once. Quantile sketches of each measure, one per
language and source, give the range that is usual there, and documents far
outside are dropped. Sketches merge, so a language's sketch is the sum of its
sources', and new data can be added to old sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.words import let, words
from rentlake.sinks.scratch import cut_lineage

#: Measures and the least distance of their upper limit from the usual value.
RATES = {"symbol_rate": 0.02, "dup_line_rate": 0.3, "repeat_rate": 0.2, "word_length": 2.0}
WINDOW_WORDS = 8
#: Limits are set this many times the middle half's width above it.
REACH = 3.0
#: A source's own limit weighs as its documents, its language's as so many.
PRIOR_DOCS = 200
SKETCH_SIZE = 400


def repeated_words(found: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of ``window`` words that occur at least
    twice in an array of words, first occurrences included."""
    def windows(hashed: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashed) - window + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, window)))

    def counted(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, covered))

    def covered(placed: Column) -> Column:
        def repeats(x: Column, k: Column) -> Column:
            return (F.get(placed, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(placed, k + 1)["h"].eqNullSafe(x["h"]))
        starts = F.array_sort(F.transform(F.filter(placed, repeats), lambda x: x["i"]))
        # each window adds what reaches beyond the one before it
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda i, k: F.least(F.lit(window), i - F.coalesce(F.get(s, k - 1), F.lit(-window)))),
            F.lit(0), lambda a, b: a + b))

    return F.when(F.size(found) < window, F.lit(0)).otherwise(
        let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: let(windows(h), counted)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules need, over whole texts (null: none):
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines`` (equal to an earlier
    line), and ``n_repeat_words`` (see ``repeated_words``)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).cast("bigint").alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    return (docs.withColumns({"_counts": counts, "_lines": line_counts,
                              "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint")})
            .withColumns({"n_words": F.col("_counts.n_words"), "word_chars": F.col("_counts.word_chars"),
                          "n_lines": F.col("_lines.n_lines"), "n_dup_lines": F.col("_lines.n_dup_lines"),
                          "n_repeat_words": F.col("_counts.n_repeat_words")})
            .drop("_counts", "_lines"))


def base_failed() -> Column:
    """The fixed part of the rules: under 20 words, or over 30 % repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def quality_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each rate per language and source: ``lang, source``, and
    one column for each of ``RATES``.

    The limit lies ``REACH`` times the width of the middle half above its upper
    end, but at least the rate's least distance. A source with few documents
    leans on its language's limit, in proportion to their number. Documents
    that fail the base rules don't count.
    """
    names = list(RATES)
    sketches = cut_lineage(measured.where(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(F.col(n), F.lit(SKETCH_SIZE)).alias(n) for n in names]))

    def limit(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(REACH * (high - low), F.lit(least))

    own = sketches.select("lang", "source", "docs", *[limit(n, RATES[n]).alias(n) for n in names])
    shared = (sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(n) for n in names])
              .select(F.col("lang").alias("_lang"), *[limit(n, RATES[n]).alias(f"_{n}") for n in names]))
    return (own.join(shared, F.col("lang").eqNullSafe(F.col("_lang")))
            .select("lang", "source", *[((F.col(n) * F.col("docs") + F.col(f"_{n}") * PRIOR_DOCS)
                                         / (F.col("docs") + PRIOR_DOCS)).alias(n) for n in names]))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its id, the counts of ``measure``,
    ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and none of its rates is
    above the limit of its language and source. Null languages and sources are
    groups like any other. Null and empty texts have no words and fail.
    """
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rates = {"symbol_rate": F.col("n_symbols") / chars, "dup_line_rate": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
             "repeat_rate": F.col("n_repeat_words") / n, "word_length": F.col("word_chars") / n}
    measured = cut_lineage(measure(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                               F.col(source_col).alias("source"), F.col(text_col).alias("_text")), "_text")
                           .drop("_text"))
    rated = measured.withColumns(rates)
    limits = quality_limits(rated).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                          *[F.col(n).alias(f"_{n}") for n in RATES])
    usual = F.lit(True)
    for name in RATES:
        usual = usual & (F.col(name) <= F.col(f"_{name}"))
    return (rated.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"),
                    (~base_failed() & F.coalesce(usual, F.lit(True))).alias("kept")))
