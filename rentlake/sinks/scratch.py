"""The shared scratch area and lineage cutting.

Intermediate tables live under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), never on a machine-local disk, so that a lost
executor or a restarted driver still finds them. Only in local mode, when no
checkpoint directory is configured, a private temporary directory is made.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared directory (HDFS, object store) "
                "for checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="rentlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique directory path under the shared checkpoint root."""
    return f"{_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint directory: the result is
    materialised once and later plans start from the stored files."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


@dataclass(frozen=True)
class Entry:
    name: str
    bytes: int
    folder: bool


def entries(spark: SparkSession, path: str) -> list[Entry]:
    """The files and folders directly under ``path``, by name (none when absent)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((Entry(s.getPath().getName(), s.getLen(), s.isDirectory()) for s in fs.listStatus(p)), key=lambda e: e.name)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    return [e.name for e in entries(spark, path)]


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all. It must not
    exist yet."""
    p, fs = _fs(spark, path)
    made = p.suffix(f".{uuid.uuid4().hex[:8]}.tmp")
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.getParent(), "_" + made.getName())
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(p) or not fs.rename(hidden, p):
        raise FileExistsError(path)


def data_files(spark: SparkSession, path: str):
    """The data files directly under ``path``, as a JVM list of file statuses."""
    p, fs = _fs(spark, path)
    found = spark.sparkContext._jvm.java.util.ArrayList()
    for status in fs.listStatus(p):
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            found.add(status)
    return found
