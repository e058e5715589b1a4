"""Mixing sources to target weights.

Each source gets a share of the words wanted in all. The share is taken as
complete passes over the source first, and the rest by weighted sampling
without replacement (Efraimidis and Spirakis): every document draws an
exponential key divided by its quality weight, and the documents with the
smallest keys are taken until their words fill the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.words import count_words
from rentlake.sinks.scratch import cut_lineage

#: Bins of keys for the running totals, for each factor of e between keys. No
#: bin gets more than 1 in 2.7 * ``BINS`` of the documents of equal weight, so
#: tasks see a small part of a source.
BINS = 512
#: Smaller keys, which are next to impossible, share the first bin.
LEAST_KEY = 1e-18
#: Up to so many sources, their few numbers are sent to every task.
BROADCAST_SOURCES = 100_000


def quality_weight(text: Column) -> Column:
    """Sampling weight from 0.25 to 1, falling with the share of digits and
    symbols among a text's characters. Null or empty: 0.25."""
    length = F.length(text)
    odd = length - F.length(F.regexp_replace(text, "[0-9#*$%&|<>=+_@^~]+", ""))
    return F.when(length > 0, F.greatest(F.lit(0.25), F.pow(1 - odd / length, 4))).otherwise(F.lit(0.25))


def measure(docs: DataFrame, seed: str = "mix", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add what the mix needs to know of a document: its ``size`` in words and
    its sampling ``key``.

    The key is -ln(u) / weight, where u follows from a hash of the id and the
    text, so that reruns agree. A null text has size 0.
    """
    # one of 2^53 equally likely numbers above 0
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) + 0.5) / float(1 << 53)
    return docs.withColumns({"size": count_words(F.col(text_col)),
                             "key": -F.log(drawn) / quality_weight(F.col(text_col))})


def _bin(key: Column) -> Column:
    return F.floor(F.log(F.greatest(key, F.lit(LEAST_KEY))) * BINS).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``. The sources, by
    code point and null last, get the ``weights`` in turn, and divide
    ``share`` times all words by them. None gets more than ``most`` times its
    size; what is over goes to the others by weight until nobody exceeds that.
    If all are full, less than the total is given out.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    place = (F.row_number().over(order) - 1) % len(weights)
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    full = (sizes.withColumn("weight", given)
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("total", F.sum("source_size").over(everything) * share))
    # sources fill up in the order of limit per weight. Where the first k are
    # full, the others get level * weight, and the level must not exceed the
    # next source's limit per weight
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    levels = full.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (levels.withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(measured: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, source_col: str = "source") -> DataFrame:
    """Add how often each measured document enters the mix.

    New columns, in place of any of the same names: ``source_size`` and ``target`` of its source in words, the
    number of whole ``copies`` that are used, and ``taken``, the words these
    copies have. See ``source_targets`` for the shares and ``measure`` for the
    input. Each source's sum of ``taken`` differs from its target by at most
    half the document at the border.

    Null sources form a source of their own. Documents without words enter in
    complete passes only. Rows equal in id and text have one key and are taken
    or left together.

    The border is found in two steps, words per source and bin of keys first,
    then the one bin in which the words run out. So no task sees a whole
    source, and documents are compared with their source's border only.
    """
    sized = measured.select(F.col(source_col).alias("source"), _bin(F.col("key")).alias("_bin"), "key", "size")
    bins = cut_lineage(sized.groupBy("source", "_bin").agg(F.sum("size").alias("words")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = cut_lineage(targets.withColumn("passes", passes.cast("int"))
                          .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    upto = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    running = bins.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    last = (running.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select(F.col("r.source").alias("_source"), F.col("_bin").alias("_last"), "before", "rest"))
    within = Window.partitionBy("_source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    # a document at the border is taken if more than half of it fits
    middle = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    border = (sized.join(_sent_along(last), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_last")))
              .withColumn("fits", middle < F.col("rest"))
              .groupBy("_source", "_last").agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("_border")))
    plan = cut_lineage(targets.join(border, F.col("source").eqNullSafe(F.col("_source")), "left")
                       .select(F.col("source").alias("_source"), "source_size", "target", "passes", "_last", "_border"))
    docs, plan = measured.drop("source_size", "target", "copies", "taken"), _sent_along(plan)
    again = (docs["size"] > 0) & ((_bin(docs["key"]) < plan["_last"]) | (docs["key"] <= plan["_border"]))
    copies = plan["passes"] + F.coalesce(again, F.lit(False)).cast("int")
    return (docs.join(plan, docs[source_col].eqNullSafe(plan["_source"]))
            .select(*[docs[f"`{c}`"] for c in docs.columns], plan["source_size"], plan["target"], copies.alias("copies"),
                    (copies * docs["size"]).cast("bigint").alias("taken")))


def _sent_along(per_source: DataFrame) -> DataFrame:
    """A table with a row per source, marked for broadcast if it is short."""
    short = per_source.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(per_source) if short else per_source
