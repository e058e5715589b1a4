"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table of
ranges or nodes is kept. When a shard is appended, each row either stays or
moves into the new shard, and only one row in (new number of shards) moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage

#: Multiplier of the 64-bit linear congruential generator behind the jumps.
MULTIPLIER = 2862933555777941757
#: A row jumps about ln(shards) times. That one jumps this often has a chance
#: far below 1e-60 for any number of shards; it would keep its last place.
MOST_JUMPS = 200


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key (a bigint; its bits count)."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    # products of two 64-bit numbers need 38 decimal digits
    wrap = F.lit(str(1 << 64)).cast("decimal(20,0)")
    unsigned = F.when(key < 0, key.cast("decimal(20,0)") + wrap).otherwise(key).cast("decimal(20,0)")
    start = F.struct(unsigned.alias("key"), F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        key = ((state["key"] * F.lit(MULTIPLIER).cast("decimal(19,0)") + 1).cast("decimal(38,0)") % wrap).cast("decimal(20,0)")
        high = F.floor(key / F.lit(1 << 33).cast("decimal(10,0)")).cast("bigint") + 1
        onward = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / high)).cast("bigint")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(key.alias("key"), state["next"].alias("at"), onward.alias("next")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump,
                       lambda s: s["at"].cast("int"))


def assign_shards(rows: DataFrame, shards: int, key_col: str, shard_out: str = "shard",
                  slot_out: str | None = "slot", grown_out: str | None = None) -> DataFrame:
    """Add each row's shard, its slot there (0, 1, 2, ... without a gap) and, in
    ``grown_out``, the shard it would have with one more.

    Rows with equal keys share a shard, whatever the other columns hold; so do
    all rows with a null key. The order of a shard's
    rows is open. A shard is numbered in pieces that are counted first, so no
    task sees a whole shard, not even if all rows have one key. Existing columns of the new names are replaced.
    """
    digest = F.xxhash64(F.col(key_col).cast("string"))
    out = rows.withColumn(shard_out, jump_hash(digest, shards))
    if grown_out:
        out = out.withColumn(grown_out, jump_hash(digest, shards + 1))
    return number_rows(out, shard_out, slot_out) if slot_out else out


def number_rows(rows: DataFrame, group_col: str, out: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, each input
    partition's rows of a group as one piece."""
    pieces = cut_lineage(rows.withColumn("_piece", F.spark_partition_id()))
    counts = pieces.groupBy(group_col, "_piece").count()
    before = Window.partitionBy(group_col).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group_col, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group_col, "_piece").orderBy(F.lit(0))
    return (pieces.join(starts, [group_col, "_piece"])
            .withColumn(out, F.col("_start") + F.row_number().over(within) - 1).drop("_piece", "_start"))
