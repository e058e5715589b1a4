"""Partition-aware Parquet and JSON writers for the lake layers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.operators.history import align, check_schema, new_rows
from rentlake.sinks import compaction
from rentlake.sinks.groups import distinct_rows, mark_keys
from rentlake.sinks.scratch import list_names, path_exists
from rentlake.specs import CODEC, INGEST_DATE


def compact(df: DataFrame, files: int | None = None, *by: str) -> DataFrame:
    """Shape the output files of a write.

    ``files=None`` asks adaptive execution to rebalance into evenly sized
    partitions, hashed by the columns ``by`` when given (the write's
    partition columns) so that each output directory is written by few
    tasks. A large directory value, such as an initial full load, is split
    across tasks instead of landing on one. An explicit number coalesces to
    that many files (1 only when a single file is required).
    """
    if files is None:
        return df.hint("rebalance", *by)
    return df.coalesce(files)


#: A value that has this many rows for each task fills files of its own.
OWN_FILE_ROWS = 50_000


def deal_by(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each value of ``column`` together, so that a write
    partitioned by it leaves few files.

    A value with so many rows that every task can fill a file with them, such
    as an initial full load, gains nothing from that. Its rows stay in the
    tasks that read them and aren't shuffled.
    """
    least = OWN_FILE_ROWS * df.rdd.getNumPartitions()
    large = [r[0] for r in df.groupBy(column).count().where(F.col("count") >= least).collect() if r[0] is not None]
    if not large:
        return compact(df, None, column)
    alone = F.coalesce(F.col(column).isin(large), F.lit(False))
    return df.where(alone).unionByName(compact(df.where(~alone), None, column))


LEGACY_CONF = "spark.sql.parquet.writeLegacyFormat"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session within this block only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_days(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block a task keeps the files of a few days open instead of
    sorting its rows by day first, which takes disk if there are many."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4")


def parquet_format(spark: SparkSession, legacy: bool) -> AbstractContextManager[None]:
    """Within this block the session writes Parquet in the legacy layout, which
    old readers need, or in the standard one."""
    return session_setting(spark, LEGACY_CONF, str(legacy).lower())


def write_snapshot(df: DataFrame, path: str, partition_col: str = INGEST_DATE,
                   files: int | None = None, legacy_parquet: bool = False) -> None:
    """Replace the days present in ``df`` and keep every other day.

    Dynamic partition overwrite touches only the partitions being written, so
    rerunning a day replaces it instead of doubling it.
    """
    writer = ((deal_by(df, partition_col) if files is None else compact(df, files)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col))
    if legacy_parquet:
        with parquet_format(df.sparkSession, legacy=True):
            writer.parquet(path)
    else:
        writer.parquet(path, compression=CODEC)


def empty_partitions(df: DataFrame, path: str, values: Sequence[str],
                     partition_col: str = INGEST_DATE) -> None:
    """Replace stored partitions that have no rows any more by empty ones.

    Overwriting by partition leaves those alone that get no row. ``df`` is the
    table's new content for ``values``.
    """
    stored = set(list_names(df.sparkSession, path))
    stale = {v for v in values if f"{partition_col}={v}" in stored}
    if stale:
        stale -= {r[0] for r in df.select(partition_col).distinct().collect()}
    for v in sorted(stale):
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={v}")


def write_table(df: DataFrame, path: str, files: int | None = None,
                legacy_parquet: bool = False, codec: str | None = CODEC) -> None:
    """Replace a whole table. ``df`` must not read from ``path`` itself. Its
    rows are written where they are, in ``files`` files if given. Without
    ``codec``, the session's own compression is used."""
    writer = (compact(df, files) if files else df).write.mode("overwrite")
    if legacy_parquet:
        with parquet_format(df.sparkSession, legacy=True):
            writer.parquet(path)
    else:
        writer.parquet(path, compression=codec)


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored history at ``path``, by its newest manifest if it was
    compacted; an empty table when the path is missing.

    Only a missing path falls back to empty; a history whose columns or types
    differ from ``schema`` raises, and columns are matched by name.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path)
    check_schema(schema, stored.schema)
    stored = compaction.read_table(spark, path, stored.schema)
    return stored.select(*[f.name for f in schema.fields])


# Today's distinct keys are broadcast to narrow the stored history before the
# comparison only up to this many keys; beyond it, a map of their hashes is.
KEY_FILTER_MAX_KEYS = 2_000_000


def history_candidates(today: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History rows that could equal one of today's rows: those whose key
    occurs today. An equal row shares every column, the key included, so no
    match is lost. The filter is a broadcast semi join, or for many keys a
    broadcast map of them that lets some other rows through: history is scanned
    but not shuffled, and only the candidates reach the comparison."""
    today_keys = today.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    count = today_keys.count()
    if count > KEY_FILTER_MAX_KEYS:
        return mark_keys(history, today, keys, count, "_known").where("_known").drop("_known")
    cond = [history[k].eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return history.join(F.broadcast(today_keys), cond, "left_semi")


def append_new_rows(today: DataFrame, path: str, files: int | None = None,
                    keys: Sequence[str] | None = None) -> None:
    """Append to the history at ``path`` the distinct rows of ``today`` that it
    does not hold yet.

    Nothing stored is rewritten or deleted, so a failed run leaves the
    history as it was, a rerun adds nothing, and the stored set is the same
    whatever order days are merged in. Columns are matched by name and a
    changed schema raises. With ``keys``, only history rows sharing a key
    with today's rows are compared (see ``history_candidates``), so a daily
    merge shuffles the day and its matching history, not all history.
    Assumes one writer per table.
    """
    spark = today.sparkSession
    exists = path_exists(spark, path)
    history = read_history(spark, path, today.schema)
    today = align(today, history.schema)
    if not exists:
        fresh = distinct_rows(today)
    else:
        candidates = history_candidates(today, history, keys) if keys else history
        fresh = new_rows(today, candidates)
    # the comparison has dealt out the rows already
    (compact(fresh, files) if files else fresh).write.mode("append").parquet(path, compression=CODEC)
