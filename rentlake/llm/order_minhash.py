"""Order MinHash fingerprints of documents.

A plain MinHash tells which pieces of text two documents share, but not in
which order. Here each piece (a run of ``K`` code points) carries the number of
its occurrence, and each slot of the fingerprint takes the few pieces with the
smallest hashes, puts them back into the order of the text and hashes that
sequence. Moved, doubled or missing passages then change the fingerprint, and
the share of equal slots follows the edit distance.

Each piece is hashed once. A slot ranks all pieces anew by multiplying their
hashes with an odd number of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage

#: Code points in a piece, slots of a fingerprint, pieces in a slot.
K, SLOTS, PIECES = 8, 64, 2
PLACE_BITS = 24
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
PRIME = 0x100000001B3
#: Ranks that are worked out at a time.
RANKS = 1 << 14
#: Text of a partition when sorting all texts.
PART_BYTES = 512 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sorted_with_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """40-bit values in ascending order, equal ones in order of place, and their places."""
    places = np.arange(len(values), dtype=np.uint64)
    if len(values) >> PLACE_BITS:
        order = np.argsort(values, kind="stable")
        return values[order], places[order]
    both = np.sort(values << np.uint64(PLACE_BITS) | places)
    return both >> np.uint64(PLACE_BITS), both & np.uint64((1 << PLACE_BITS) - 1)


FACTORS = _mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The places of each slot's ``PIECES`` smallest hashes, one row a slot;
    fewer if there are no more hashes."""
    out = np.empty((SLOTS, min(PIECES, len(hashes))), np.int64)
    step = max(1, RANKS // len(hashes))
    for slot in range(0, SLOTS, step):
        ranks = hashes * FACTORS[slot:slot + step, None]
        for i in range(out.shape[1]):
            least = ranks.argmin(axis=1)
            out[slot:slot + step, i] = least
            ranks[np.arange(len(ranks)), least] = np.iinfo(np.uint64).max
    return out


def signature(text: str) -> np.ndarray:
    """The fingerprint's slots as 16-bit numbers, all 0 for an empty text. A
    text shorter than a piece is one piece."""
    out = np.zeros(SLOTS, np.uint16)
    if not text:
        return out
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    h, width = points * GOLDEN, 1
    while width < min(K, len(points)):
        step = min(width, min(K, len(points)) - width)
        h = h[:-step] * np.uint64(PRIME + 2 * width) + h[step:]
        width += step
    pieces, places = _sorted_with_places(_mix(h) >> np.uint64(24))
    index = np.arange(len(pieces))
    begins = np.ones(len(pieces), bool)
    begins[1:] = pieces[1:] != pieces[:-1]
    occurrence = (index - np.maximum.accumulate(np.where(begins, index, 0))).astype(np.uint64)
    numbered = (pieces | occurrence << np.uint64(40)) * GOLDEN
    numbered = (numbered ^ numbered >> np.uint64(32)) * GOLDEN
    chosen = _smallest(numbered)
    # back into the order of the text
    back = np.argsort(places[chosen], axis=1)
    mixed = np.zeros(SLOTS, np.uint64)
    for column in np.take_along_axis(numbered[chosen], back, 1).T:
        mixed = _mix(mixed * GOLDEN + column)
    return (mixed % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; 1 if neither
    text has a piece."""
    filled = (a != 0) | (b != 0)
    return float(((a == b) & filled).sum() / filled.sum()) if filled.any() else 1.0


def as_bytes(slots: np.ndarray) -> bytes:
    return slots.astype(">u2").tobytes()


def as_text(slots: np.ndarray) -> str:
    return as_bytes(slots).hex()


def add_fingerprint(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as lower-case hex, four digits a
    slot. Null counts as empty; equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(signature(t or "")) for t in texts], dtype=object)
    return docs.withColumn(out, fingerprints(F.col(text_col)))


#: Hashes stay binary until the result, at half the size.
HASHES = ("edited_sha256", "fingerprint", "edited_fingerprint")
RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")


def compare_with_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint reacts to a large edit and to another document.

    The next document is the one with the next larger id, for the last one the
    first. Each text is edited by replacing its last half with as much of the
    next text's beginning. Returns the text's and the edited text's
    fingerprints and the likeness of the text to its edited form and to the
    next text. Null texts count as empty; null ids come first, and rows with
    equal ids follow each other in the order of their texts' hashes.

    Texts are sorted over all partitions and shuffled once. A partition's last
    document needs the first of the next partition: each partition also
    returns its two outermost texts, and one small task joins those up.
    """
    def compare(doc_id: int | None, text: str, own: np.ndarray, follower: str, next_own: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        other = own if edited == text else signature(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(), as_bytes(own),
                as_bytes(other), likeness(own, other), likeness(own, next_own))

    names = [c.split()[0] for c in RESULT.split(", ")]
    numbers, text, hashed = pa.int64(), pa.string(), pa.binary()
    result = pa.schema(list(zip(names, (numbers, numbers, hashed, hashed, hashed, pa.float64(), pa.float64()))))
    seam = pa.schema([*result, ("part", pa.int32()), ("first_text", text), ("last_text", text)])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        return (batch.to_pylist() for batch in batches)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for rows in rows_of(batches):
            done = []
            for row in rows:
                now = (row["doc_id"], row["text"], signature(row["text"]))
                if last:
                    done.append(dict(zip(names, compare(*last, *now[1:]))))
                first, last = first or row, now
            yield pa.RecordBatch.from_pylist(done, seam)
        if last:
            yield pa.RecordBatch.from_pylist([{"part": first["part"], "first_text": first["text"],
                                               "last_text": last[1], "doc_id": last[0]}], seam)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = before = None
        for rows in rows_of(batches):
            for row in rows:
                follower = (row["first_text"], signature(row["first_text"]))
                start = start or follower
                if before:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, compare(*before, *follower)))], result)
                before = (row["doc_id"], row["last_text"], signature(row["last_text"]))
        if before:
            yield pa.RecordBatch.from_pylist([dict(zip(names, compare(*before, *start)))], result)

    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text")))
    size = ordered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    ordered = (ordered.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    done = cut_lineage(ordered.mapInArrow(within, RESULT + ", part int, first_text string, last_text string"))
    # one row per partition
    seams = done.where(F.col("part").isNotNull()).select("part", "doc_id", "first_text", "last_text")
    joined = seams.repartition(1).sortWithinPartitions("part").select("doc_id", "first_text", "last_text").mapInArrow(between, RESULT)
    whole = done.where(F.col("part").isNull()).select(*names).unionByName(joined)
    return whole.withColumns({c: F.lower(F.hex(c)) for c in HASHES})
