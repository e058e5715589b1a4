"""Latest versions: the rows of each key's most recent extract day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import ingest_day
from rentlake.sinks.groups import by_group
from rentlake.specs import INGEST_DATE


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str = INGEST_DATE,
                null_keys: bool = False) -> DataFrame:
    """Rows whose ``order_col`` is the greatest for their key.

    ``order_col`` holds fixed-width digit text (``yyyyMMdd`` days, zero-padded
    batch ids); it is compared as an integer so the maximum runs as a hash
    aggregation. The maximum per key is a partial aggregation (one row per
    key leaves each map task), and rows are kept by a left-semi join on the
    key alone: the day test is ``>=`` the maximum, which is the same as
    equality but keeps the day out of the join keys, so the aggregate's hash
    partitioning is reused and only the rows themselves are shuffled. A hot
    key is one skewed join partition at most, which adaptive execution
    splits; no key's rows are ever gathered into one window. ``null_keys``
    makes NULL keys one group (NULL-safe equality).
    """
    order = F.col(order_col).try_cast("bigint")
    latest = df.groupBy(*keys).agg(F.max(order).alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_latest")
    if null_keys:
        cond = [df[k].eqNullSafe(latest[f"_key{i}"]) for i, k in enumerate(keys)]
    else:
        cond = [df[k] == latest[f"_key{i}"] for i, k in enumerate(keys)]
    cond.append(df[order_col].try_cast("bigint") >= latest["_latest"])
    return df.join(latest, cond, "left_semi")


def current_view(raw: DataFrame, keys: Sequence[str], clean, columns: Sequence[str]) -> DataFrame:
    """Current state of every key: latest extract day, cleaned, projected to
    ``columns`` plus ``updated`` (that day as a date), exact repeats once.

    ``clean`` keeps every row and its key. It comes first, since typed rows
    without unused columns are much smaller to shuffle. Keys with one row are
    current as they are and aren't shuffled."""
    result = [*columns, ingest_day(INGEST_DATE).alias("updated")]

    def single(rows: DataFrame) -> DataFrame:
        return rows.dropna(subset=list(keys)).where(F.col(INGEST_DATE).try_cast("bigint").isNotNull()).select(*result)

    return by_group(clean(raw).select(*columns, INGEST_DATE), keys,
                    lambda rows: latest_rows(rows, keys).select(*result).distinct(), single)
