"""Work on groups of equal keys that leaves rows without an equal in place."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.sinks.scratch import scratch_dir

#: With fewer rows for each task, shuffling them all costs less than telling them apart.
LEAST_TASK_ROWS = 50_000
#: More hashes that occur several times than this are not looked up: their map would be too large to broadcast.
MOST_SHARED = 1 << 26
#: Bits of a row's hash: at least so many, and so many more than the number of rows has.
HASH_BITS, SPARE_HASH_BITS = 40, 10
#: Least bits of a key map for each key, and the bits in each of its rows.
KEY_MAP_BITS, KEY_MAP_ROW_BITS = 16, 1 << 15


def mark_keys(rows: DataFrame, known: DataFrame, keys: Sequence[str], count: int, name: str) -> DataFrame:
    """Add the boolean ``name``: true for every row whose key is among the
    ``count`` keys of ``known``, and for a few others.

    Each known key sets one bit of a map, by its hash. The map takes two to four
    bytes a key and is broadcast, so rows are looked up where they are read.
    """
    bits = 1 << max(KEY_MAP_ROW_BITS.bit_length(), (KEY_MAP_BITS * count - 1).bit_length())
    place = F.xxhash64(*keys).bitwiseAND(F.lit(bits - 1))
    row, bit = F.shiftright(place, KEY_MAP_ROW_BITS.bit_length() - 1), place.bitwiseAND(F.lit(KEY_MAP_ROW_BITS - 1))
    key_map = known.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    byte = F.ascii(F.decode(F.substring("_map", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = F.getbit(byte, F.col("_bit").bitwiseAND(F.lit(7)).cast("int")) == 1
    return (rows.withColumns({"_row": row, "_bit": bit}).join(F.broadcast(key_map), "_row", "left")
            .select(*rows.columns, F.coalesce(found, F.lit(False)).alias(name)))


def short_hash(keys: Sequence[str], rows: int) -> F.Column:
    """A hash just long enough that hardly any of ``rows`` different keys share
    theirs. Hashes don't compress, so each byte less is one less to shuffle."""
    bits = min(63, max(HASH_BITS, rows.bit_length() + SPARE_HASH_BITS))
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << bits) - 1))


def by_group(df: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame],
             single: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``combine(df)``, where ``combine`` treats each group of rows with equal
    ``keys`` by itself and ``single`` gives the same for groups of one row.

    Of a large table, only hashes of the keys are shuffled at first. Rows whose
    hash occurs once have no equal and stay in the tasks that read them; the
    others go through ``combine``. So memory and shuffled bytes follow the rows
    that have equals, and the order in which rows were stored is mostly kept.
    """
    rows = df.count()
    if rows < LEAST_TASK_ROWS * df.rdd.getNumPartitions():
        return combine(df)
    path = scratch_dir(df.sparkSession, "shared-keys")
    hashed = df.withColumn("_hash", short_hash(keys, rows))
    hashed.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(path)
    shared = df.sparkSession.read.parquet(path)
    count = shared.count()
    if count > MOST_SHARED:
        return combine(df)
    if not count:
        return single(df)
    marked = mark_keys(hashed, shared, ["_hash"], count, "_shared")
    alone, together = (marked.where(c).select(*df.columns) for c in (~F.col("_shared"), F.col("_shared")))
    return single(alone).unionByName(combine(together))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, NULLs equal, that shuffles little but repeated rows."""
    return by_group(df, df.columns, DataFrame.distinct)
