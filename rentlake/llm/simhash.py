"""SimHash fingerprints and a Hamming self-join by pairwise trie descent.

A document's fingerprint has 64 bits, each the majority vote of its shingles'
hashes. Two documents are linked if their fingerprints differ in a few bits,
and links are followed to any length.

All fingerprints form a binary trie. The join walks down pairs of its nodes,
starting with the root paired with itself: it adds up the bits in which the
two paths differ and gives a pair up once they exceed the budget. Whatever
two fingerprints differ in, one half of their bits holds at most half of it,
so the walk runs twice, once with either half on top, and the upper half gets
only half the budget. That keeps the pairs of nodes on each level near the
number of fingerprints.

Spark deals the node pairs of one upper level out to tasks, which finish the
walk with numpy. A node with too many fingerprints is cut into blocks, and
every pair of blocks becomes a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.clusters import connected_components
from rentlake.sinks.scratch import cut_lineage

BITS = 64
#: Seed of the shingle hash.
HASH_SEED = 42
#: Most fingerprints of a node that one task gets; more are cut into blocks.
BLOCK = 8192
#: Node pairs held at a time; more are worked through in parts.
FRONTIER = 1 << 18


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text: bit i is set if it is set in more than
    half of the hashes of all shingles, repeats included. A-Z are lowered and
    words end at ASCII white space. A text with fewer words than a shingle is
    one shingle; without words the fingerprint is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - k] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[k - 1:].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprint(docs: DataFrame, shingle_words: int = 5, text_col: str = "text",
                    out: str = "fingerprint") -> DataFrame:
    """Add each text's SimHash as a bigint with the same 64 bits."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, fingerprints.asNondeterministic()(F.col(text_col)))


def close_pairs(left: np.ndarray, right: np.ndarray | None, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) with left[i] and right[j] at most ``distance`` bits apart
    and at most half of it in the upper half; ``right=None`` joins left with
    itself. Both sides are ascending and distinct uint64."""
    alone = right is None
    sides = (left, left if alone else right)
    # how many of the first i values have a 0 at a bit: splits any node there
    zeros: dict[tuple[int, int], np.ndarray] = {}

    def split(side: int, bit: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        if (side, bit) not in zeros:
            unset = (sides[side] >> np.uint64(BITS - 1 - bit)) & np.uint64(1) == 0
            zeros[side, bit] = np.concatenate([[0], np.cumsum(unset)]).astype(np.int32)
        z = zeros[side, bit]
        return lo + z[hi] - z[lo]

    whole = [np.array([x], np.int32) for x in (0, len(sides[0]), 0, len(sides[1]), 0)]
    stack = [(0, whole)] if len(sides[0]) and len(sides[1]) else []
    while stack:
        bit, (alo, ahi, blo, bhi, diff) = stack.pop()
        if bit == BITS:
            yield (alo, blo)
            continue
        if len(alo) > FRONTIER:
            for part in range(0, len(alo), FRONTIER // 2):
                stack.append((bit, [x[part:part + FRONTIER // 2] for x in (alo, ahi, blo, bhi, diff)]))
            continue
        amid = split(0, bit, alo, ahi)
        bmid = split(0 if alone else 1, bit, blo, bhi)
        budget = distance // 2 if bit < BITS // 2 else distance
        mixed = diff < budget
        # a node paired with itself has its two children as one pair, not two
        again = mixed & (alo != blo) if alone else mixed
        below = [np.concatenate(x) for x in (
            (alo, amid, alo[mixed], amid[again]), (amid, ahi, amid[mixed], ahi[again]),
            (blo, bmid, bmid[mixed], blo[again]), (bmid, bhi, bhi[mixed], bmid[again]),
            (diff, diff, diff[mixed] + 1, diff[again] + 1))]
        full = (below[0] < below[1]) & (below[2] < below[3])
        if full.any():
            stack.append((bit + 1, [x[full] for x in below]))


def spanning_links(values: np.ndarray, other: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``close_pairs`` connects, one for each value
    but the first of a group: (first value of the group, value)."""
    every = values if other is None else np.concatenate([values, other])
    root = np.arange(len(every))
    for i, j in close_pairs(values, other, distance):
        j = j if other is None else j + len(values)
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            root[np.maximum(a, b)] = np.minimum(a, b)
            while (root[root] != root).any():
                root = root[root]
    member = np.flatnonzero(root != np.arange(len(root)))
    return every[root[member]], every[member]


def hamming_links(fingerprints: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect every two of
    them at most ``distance`` bits apart, directly or through others.
    Nulls are ignored."""
    prints = cut_lineage(fingerprints.select(F.col(column).alias("f")).dropna().distinct())
    total = prints.count()
    depth = max(1, min(24, math.ceil(math.log2(max(total, 1) / (BLOCK // 2) + 1))))
    half = BITS // 2
    # the walk's two orders of the bits
    turned = F.shiftleft("f", half).bitwiseOR(F.shiftrightunsigned("f", half))
    walks = prints.select(F.explode(F.array(
        F.struct(F.lit(0).alias("walk"), F.col("f").alias("f")),
        F.struct(F.lit(1).alias("walk"), turned.alias("f")))).alias("x")).select("x.*")
    walks = walks.withColumn("node", F.shiftrightunsigned("f", BITS - depth).cast("int"))
    large = cut_lineage(walks.groupBy("walk", "node").count().where(F.col("count") > BLOCK)
                        .select("walk", "node", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # at most one node in BLOCK fingerprints is large; send the list along only while it is short
    small_list = large.count() <= 100_000
    listed = F.broadcast(large) if small_list else large

    own = (walks.join(listed, ["walk", "node"], "left")
           .withColumn("block", F.pmod(F.xxhash64("f"), F.coalesce("blocks", F.lit(1))).cast("int"))
           .drop("blocks"))
    # the nodes that the walk can have reached together with a given one
    flips = [sum(1 << i for i in bits) for n in range(distance // 2 + 1) for bits in combinations(range(depth), n)]
    partners = (own.withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
                .withColumn("partner", F.col("node").bitwiseXOR(F.col("flip"))))
    partners = (partners.join(listed.withColumnRenamed("node", "partner"), ["walk", "partner"], "left")
                .withColumn("partner_block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))))
    here, there = F.struct("node", "block"), F.struct(F.col("partner").alias("node"), F.col("partner_block").alias("block"))
    pairs = partners.select("f", "walk", F.least(here, there).alias("low"), F.greatest(here, there).alias("high"),
                            (here <= there).alias("first"))

    def walk_down(group: pd.DataFrame) -> pd.DataFrame:
        alone = group["low"].iloc[0] == group["high"].iloc[0]
        values = group["f"].to_numpy().view(np.uint64)
        first = group["first"].to_numpy()
        a, b = spanning_links(np.sort(values[first]), None if alone else np.sort(values[~first]), distance)
        if group["walk"].iloc[0]:
            a, b = ((x << np.uint64(half)) | (x >> np.uint64(half)) for x in (a, b))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    keyed = pairs.select("f", "walk", "first", F.concat_ws(":", "low.node", "low.block").alias("low"),
                         F.concat_ws(":", "high.node", "high.block").alias("high"))
    return keyed.groupBy("walk", "low", "high").applyInPandas(walk_down, "a bigint, b bigint")


def components(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, component`` for each distinct fingerprint, where linked
    ones share a component."""
    distinct = cut_lineage(prints.select("fingerprint").distinct())
    linked = connected_components(hamming_links(distinct, distance))
    return (distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits. Null and empty texts have fingerprint zero
    and are linked like any other. Rows with a null id are kept; a component
    of nothing else has a null id. Equal fingerprints count as one in the
    join, so copies cost nothing there.
    """
    prints = cut_lineage(add_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")),
                                         shingle_words, "_text").drop("_text"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = cut_lineage(components(prints, distance).join(first, "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, distance: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id,
    nulls last, and among rows with equal ids any one, the same on each run.
    All columns are returned as they were."""
    mark = max(docs.columns, key=len) + "_"  # longer than all names in use
    row = docs.withColumn(mark, F.xxhash64(*docs.columns))
    known = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(mark).alias("row"))
    prints = cut_lineage(add_fingerprint(row.select(known.alias("known"), F.col(text_col).alias("_text")),
                                         shingle_words, "_text").drop("_text"))
    first = prints.groupBy("fingerprint").agg(F.min("known").alias("known"))
    kept = (components(prints, distance).join(first, "fingerprint")
            .groupBy("component").agg(F.min("known").alias("known")).select(F.col("known.row").alias(mark)))
    # rows that are equal in every column share a hash; the last step leaves one
    return row.join(kept.distinct(), mark, "left_semi").dropDuplicates([mark]).select(*docs.columns)
