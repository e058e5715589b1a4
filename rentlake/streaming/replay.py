"""Process messages again that the lake already holds, replacing what they left.

Stored rows stay where they are. A replay lands the messages once more, in
batches of its own, and then adds one small file to the list of replays: from
which offset up to which it covers each partition. Readers leave out rows that a
listed replay covers and that it did not write itself, and rows of replays that
are not listed. So all three layers change at the same moment, a replay that
stops midway changes nothing, and messages that arrive meanwhile are kept.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sinks.scratch import list_names, path_exists, read_text, write_once

PREFIX = "replay"
RANGE_SCHEMA = "topic string, partition int, start_offset bigint, end_offset bigint"


@dataclass(frozen=True)
class Replay:
    number: int
    run: str
    #: topic, partition, first offset, offset after the last
    ranges: tuple[tuple[str | None, int, int, int], ...]


def offsets_since(messages: DataFrame, since: datetime) -> DataFrame:
    """Where to start and end in each partition to repeat all from a moment on:
    at the smallest offset with that timestamp or a later one, or behind the
    last message if there is none, up to the last message."""
    after = F.max("offset") + 1
    first = F.min(F.when(F.col("timestamp") >= F.lit(since), F.col("offset")))
    return (messages.groupBy("topic", "partition").agg(F.coalesce(first, after).alias("start_offset"), after.alias("end_offset")))


def within(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages of a batch or stream within each partition's range of offsets.
    ``ranges`` has a row per partition of the topic and is sent to all tasks."""
    r = F.broadcast(ranges.select(F.struct("topic", "partition").alias("_place"), "start_offset", "end_offset"))
    here = F.struct("topic", "partition").eqNullSafe(F.col("_place"))
    return messages.join(r, here & (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")), "left_semi")


def starting_offsets(ranges: DataFrame) -> str:
    """The same starts as the ``startingOffsets`` option of a Kafka source, which
    then reads nothing before them."""
    found: dict[str, dict[str, int]] = {}
    for r in ranges.collect():
        found.setdefault(r.topic, {})[str(r.partition)] = r.start_offset
    return json.dumps(found, sort_keys=True)


def _folder(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/_replays"


def plan_replay(messages: DataFrame, lake_root: str, run: str, since: datetime) -> DataFrame:
    """The ranges that a run repeats. They are fixed when it first starts, so
    that a restart repeats the same messages."""
    spark, path = messages.sparkSession, f"{_folder(lake_root)}/planned-{run}.json"
    if not path_exists(spark, path):
        write_once(spark, path, json.dumps([list(r) for r in offsets_since(messages, since).collect()]))
    return spark.createDataFrame([tuple(r) for r in json.loads(read_text(spark, path))], RANGE_SCHEMA)


def listed(spark: SparkSession, lake_root: str) -> list[Replay]:
    """Finished replays, oldest first."""
    found = []
    for name in list_names(spark, _folder(lake_root)):
        if name.startswith("done-"):
            number, run = name.removeprefix("done-").removesuffix(".json").split("-", 1)
            ranges = json.loads(read_text(spark, f"{_folder(lake_root)}/{name}"))
            found.append(Replay(int(number), run, tuple(tuple(r) for r in ranges)))
    return sorted(found, key=lambda r: r.number)


def finish(spark: SparkSession, lake_root: str, run: str) -> None:
    """List a replay, from which moment on readers see its rows. Repeating this
    changes nothing."""
    before = listed(spark, lake_root)
    if all(r.run != run for r in before):
        planned = read_text(spark, f"{_folder(lake_root)}/planned-{run}.json")
        number = before[-1].number + 1 if before else 1
        write_once(spark, f"{_folder(lake_root)}/done-{number:06d}-{run}.json", planned)


def current(rows: DataFrame, replays: list[Replay]) -> DataFrame:
    """Rows of a layer that no later replay has replaced. ``rows`` have the
    ``topic``, ``partition`` and ``offset`` of their message and their ``batch``."""
    run = F.substring_index("batch", "-", 1)
    if not replays:
        return rows.where(~run.startswith(PREFIX))
    numbers = F.create_map(*[F.lit(x) for r in replays for x in (r.run, r.number)])
    written = F.when(run.startswith(PREFIX), numbers[run]).otherwise(F.lit(0))
    replaced = rows.sparkSession.createDataFrame(
        [(r.number, (topic, partition), start, end) for r in replays for topic, partition, start, end in r.ranges],
        "_number int, _place struct<topic: string, partition: int>, _start bigint, _end bigint")
    covered = (F.struct("topic", "partition").eqNullSafe(F.col("_place")) & (F.col("offset") >= F.col("_start"))
               & (F.col("offset") < F.col("_end")) & (written < F.col("_number")))
    return rows.where(written.isNotNull()).join(F.broadcast(replaced), covered, "left_anti")
