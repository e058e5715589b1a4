"""Find the keys of tables, and the columns that refer to other tables.

Both allow for exceptions, since extracts hold errors: up to ``PER_THOUSAND``
rows in a thousand may contradict a key or a reference.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.specs import INGEST_DATE

PER_THOUSAND = 5
#: Most columns in a key.
WIDEST = 3
#: Sketches of 2^14 registers err by 0.8 %; a set of columns is ruled out only
#: if it misses by six times that.
SKETCH_BITS, SKETCH_ERROR = 14, 0.05
#: About as many rows are grouped by one task.
ROWS_TOGETHER = 1_000_000


def _few(exceptions: int, rows: int) -> bool:
    return 1000 * exceptions <= PER_THOUSAND * rows


def _values(columns: Sequence[str]) -> Column:
    """One number for a row's values in ``columns``; nulls count by place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def key_exceptions(rows: DataFrame, sets: Sequence[tuple[str, ...]], total: int, leading: Sequence[str],
                   day: str = INGEST_DATE) -> dict[tuple[str, ...], int]:
    """For each set of columns, how many of the ``total`` distinct rows share
    its values and the day with another row.

    Rows that share the values of a set share each of them. So the rows are
    dealt out once by the first of the ``leading`` columns that a set has, and
    all sets with that column are then grouped where the rows are. One such
    copy is on disk at a time.
    """
    found: dict[tuple[str, ...], int] = {}
    for lead in leading:
        led = [s for s in sets if lead == next(c for c in leading if c in s)]
        if not led:
            continue
        together = rows.select(day, *sorted({c for s in led for c in s}))
        if len(led) > 1:
            together = together.repartition(max(8, total // ROWS_TOGETHER), day, lead).persist(StorageLevel.DISK_ONLY)
        counts = [together.groupBy(day, *columns).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("exceptions"))
                  .select(F.lit(i).alias("i"), "exceptions") for i, columns in enumerate(led)]
        found |= {led[r.i]: r.exceptions for r in reduce(DataFrame.unionByName, counts).collect()}
        if len(led) > 1:
            together.unpersist(blocking=True)
    return found


def discover_keys(rows: DataFrame, total: int, day: str = INGEST_DATE) -> dict[tuple[str, ...], int]:
    """The smallest sets of up to ``WIDEST`` columns that tell the rows of a day
    apart, with their exceptions.

    ``rows`` are ``total`` distinct rows. Sets are tried by size, leaving out
    those that contain a key. Of each size, one pass over the table sketches
    how many different values all sets have. With fewer values than rows, at
    least the difference are exceptions, so most sets end there and only the
    likely ones are counted exactly.
    """
    columns = sorted(c for c in rows.columns if c != day)
    keys: dict[tuple[str, ...], int] = {}
    leading = columns
    for width in range(1, min(WIDEST, len(columns)) + 1) if total else ():
        sets = [s for s in combinations(columns, width) if not any(set(k) <= set(s) for k in keys)]
        if not sets:
            break
        sketched = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_values((day, *s)), F.lit(SKETCH_BITS))).alias(str(i))
                              for i, s in enumerate(sets)]).first()
        if width == 1:
            leading = [c for _, c in sorted(zip(sketched, columns), reverse=True)]
        least = total * (1 - PER_THOUSAND / 1000) * (1 - SKETCH_ERROR)
        likely = [s for s, values in zip(sets, sketched) if values >= least - 1]
        keys |= {s: n for s, n in key_exceptions(rows, likely, total, leading, day).items() if _few(n, total)}
    return keys


def discover_references(tables: dict[str, DataFrame], totals: dict[str, int], keys: dict[str, list[str]],
                        day: str = INGEST_DATE) -> list[tuple[str, str, str, str, int]]:
    """Columns whose values occur in a key column of another table:
    ``(table, column, key's table, key column, rows without a match)``.

    ``keys`` names the single-column keys of each table. The values of all
    columns are counted first and then brought together once, by value. A value
    has at most one count per column then, however many rows share it.
    """
    places = [(t, c, df.schema[c].dataType.simpleString()) for t, df in tables.items() if totals[t]
              for c in df.columns if c != day]
    targets = [i for i, (t, c, _) in enumerate(places) if c in keys.get(t, ())]
    pairs = [(i, k) for i, (t, _, kind) in enumerate(places) for k in targets if places[k][0] != t and places[k][2] == kind]
    involved = sorted({i for pair in pairs for i in pair})
    if not pairs:
        return []
    counted = []
    for table, rows in tables.items():
        values = [F.struct(F.lit(places[i][2]).alias("type"), F.col(places[i][1]).cast("string").alias("value"),
                           F.lit(i).alias("place")) for i in involved if places[i][0] == table]
        if values:
            counted.append(rows.select(F.explode(F.array(*values)).alias("held")).select("held.*")
                           .where(F.col("value").isNotNull())
                           .groupBy("type", "value", "place").agg(F.count(F.lit(1)).alias("n")))
    held = F.collect_set(F.when(F.col("place").isin(targets), F.col("place")))
    by_value = (reduce(DataFrame.unionByName, counted).groupBy("type", "value")
                .agg(held.alias("keys"), F.collect_list(F.struct("place", "n")).alias("uses")))
    uses = by_value.select("keys", F.explode("uses").alias("use")).select("keys", "use.*")
    # rows with a value, under -1, and rows whose value a key column holds
    sums = (uses.select("place", "n", F.explode(F.concat(F.array(F.lit(-1)), "keys")).alias("key"))
            .groupBy("place", "key").agg(F.sum("n").alias("n")).collect())
    matched = {(r.place, r.key): r.n for r in sums}
    found = []
    for i, k in pairs:
        missing = matched.get((i, -1), 0) - matched.get((i, k), 0)
        if _few(missing, totals[places[i][0]]):
            found.append((*places[i][:2], *places[k][:2], missing))
    return found
