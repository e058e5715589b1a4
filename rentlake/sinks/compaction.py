"""Merge a table's small files while others read and append.

Daily and streaming appends leave one or more files each. Compaction copies
small files into fewer large ones and then writes a manifest, a short list of
what now makes up the table. Readers follow the newest manifest and add what was
appended after it. Nothing is deleted or changed, so a compaction that stops
midway leaves no trace but unused files, and a stream that repeats its last
batch writes into a folder that the manifest already covers.

Everything lies in ``<table>/_compacted``, which plain Parquet readers skip:

* ``<id>/part-*.parquet``: merged files, with the partition columns in them
* ``manifest-<number>.json``: ``files``, the merged files in use, ``covered``,
  the entries of the table's folder whose rows they hold, and ``merged_bytes``,
  the size of what was merged into each file
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.sinks.scratch import entries, read_text, write_once
from rentlake.specs import CODEC

FOLDER = "_compacted"
#: Aimed-at size of a merged file. Files of at least half of it stay as they are.
TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class Manifest:
    number: int = 0
    files: tuple[str, ...] = ()
    covered: frozenset[str] = frozenset()
    merged_bytes: dict[str, int] = field(default_factory=dict)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The newest manifest of a table; an empty one if it was never compacted."""
    numbers = [int(e.name.removeprefix("manifest-").removesuffix(".json")) for e in entries(spark, f"{path}/{FOLDER}")
               if e.name.startswith("manifest-")]
    if not numbers:
        return Manifest()
    found = json.loads(read_text(spark, f"{path}/{FOLDER}/manifest-{max(numbers):08d}.json"))
    return Manifest(max(numbers), tuple(found["files"]), frozenset(found["covered"]), found.get("merged_bytes", {}))


def _appended(spark: SparkSession, path: str, manifest: Manifest) -> list[str]:
    """Names of the files and partition folders that the manifest doesn't cover."""
    return [e.name for e in entries(spark, path) if not e.name.startswith(("_", ".")) and e.name not in manifest.covered]


def _read(spark: SparkSession, path: str, schema: T.StructType | str, merged: list[str], appended: list[str]) -> DataFrame:
    reader = spark.read.schema(schema)
    parts = [reader.parquet(*[f"{path}/{FOLDER}/{f}" for f in merged])] if merged else []
    if appended:
        parts.append(reader.option("basePath", path).parquet(*[f"{path}/{name}" for name in appended]))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` by its newest manifest and what came after it."""
    manifest = read_manifest(spark, path)
    if not manifest.number:
        return spark.read.schema(schema).parquet(path)
    return _read(spark, path, schema, list(manifest.files), _appended(spark, path, manifest))


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Files and sizes that ``read_table`` reads. Merged ones begin with the
    name of the folder that holds them all."""
    manifest = read_manifest(spark, path)
    found = []
    for name in {f.split("/")[0] for f in manifest.files}:
        found += [(f"{FOLDER}/{name}/{e.name}", e.bytes) for e in entries(spark, f"{path}/{FOLDER}/{name}")
                  if f"{name}/{e.name}" in manifest.files]
    waiting = _appended(spark, path, manifest)
    for e in entries(spark, path):
        if e.name in waiting:
            inside = entries(spark, f"{path}/{e.name}") if e.folder else [e]
            found += [(f"{e.name}/{x.name}" if e.folder else x.name, x.bytes) for x in inside if not x.name.startswith(("_", "."))]
    return found


def compact_table(spark: SparkSession, path: str, schema: T.StructType | str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge the table's small files into as few of ``target_bytes`` as hold
    them. Partition folders are merged too; ``schema`` names their columns.

    Merged files are only merged again while they are small, so each row is
    copied a few times at most, however often this runs. Where it would save no
    file, nothing happens. One compaction may run at a time: of two, the second
    to finish fails and changes nothing.
    """
    manifest = read_manifest(spark, path)
    appended = _appended(spark, path, manifest)
    sizes = dict(data_files(spark, path))
    # a file that shrank when it was merged is as large as what went into it
    merged = {f: max(sizes[f"{FOLDER}/{f}"], manifest.merged_bytes.get(f, 0)) for f in manifest.files}
    large = [f for f, size in merged.items() if 2 * size >= target_bytes]
    small = [f for f in merged if f not in large]
    # what is appended counts as covered only as a whole, so large files are copied once
    moved = len(small) + sum(not f.startswith(f"{FOLDER}/") for f in sizes)
    total = sum(merged[f] for f in small) + sum(size for f, size in sizes.items() if not f.startswith(f"{FOLDER}/"))
    wanted = max(1, math.ceil(total / target_bytes))
    if moved <= wanted:
        return
    name = uuid.uuid4().hex[:12]
    _read(spark, path, schema, small, appended).coalesce(wanted).write.parquet(f"{path}/{FOLDER}/{name}", compression=CODEC)
    new = [f"{name}/{e.name}" for e in entries(spark, f"{path}/{FOLDER}/{name}") if not e.name.startswith(("_", "."))]
    write_once(spark, f"{path}/{FOLDER}/manifest-{manifest.number + 1:08d}.json",
               json.dumps({"files": large + new, "covered": sorted(manifest.covered | set(appended)),
                           "merged_bytes": {f: merged[f] for f in large} | {f: total // len(new) for f in new}}))
