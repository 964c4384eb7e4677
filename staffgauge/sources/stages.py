"""Materialised stages: replaceable results laid out for keyed reads.

A stage is written as a new version folder under ``<root>/<name>/`` and read back
from that folder.  Readers of a stage see only its newest complete version, so
writing again replaces the earlier copy entirely, yet nothing is ever deleted
from a folder this run did not create.  Each write is atomic because Spark's
committer publishes a version only when every task has finished, which also
makes a stage survive the loss of executors mid-write.

The root defaults to a ``staffgauge`` folder inside the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.functions.joins import release_sides


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session with no folder configured gets a fresh temporary one,
    since there every task runs on this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="staffgauge-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def stage_root(spark: SparkSession) -> str:
    return checkpoint_base(spark) + "/staffgauge"


def new_version() -> str:
    """Version folder name; sorts by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Complete version folders under ``location``, oldest first."""
    fs, p = _hadoop_path(spark, location)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            marker = spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
            if fs.exists(marker):
                names.append(child.getName())
    return sorted(names)


#: Bytes of stored files that one task sorts at most; well compressed rows take many times that in memory.
SORTED_BYTES = 16 << 20


@contextmanager
def small_sorts(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read files in small parts, so that tasks sort their rows in memory instead of on disk."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(name, str(min(size, SORTED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StageStore:
    """Writes and reads named stages under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or stage_root(spark)).rstrip("/")
        self.written: list[str] = []

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Store ``df`` as the new version of stage ``name`` and read it back.

        Rows are sorted within each file by ``keys`` so that readers filtering on
        those keys skip row groups through Parquet min/max statistics.
        """
        path = f"{self.location(name)}/{new_version()}"
        out = df.sortWithinPartitions(*keys) if keys else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with small_sorts(self.spark) if keys else nullcontext():
            writer.parquet(path)
        release_sides()
        self.written.append(path)
        return self.spark.read.parquet(path)

    def reusable(self, name: str) -> DataFrame | None:
        """What may stand for building stage ``name`` again; nothing, as inputs may have changed."""
        return None

    def read(self, name: str) -> DataFrame:
        """Newest complete version of stage ``name``."""
        versions = committed_versions(self.spark, self.location(name))
        if not versions:
            raise FileNotFoundError(f"no stored version of stage {name} under {self.root}")
        return self.spark.read.parquet(f"{self.location(name)}/{versions[-1]}")


def content_key(tables: Sequence[DataFrame], settings: str = "") -> str:
    """A key that changes with any row of ``tables`` or with ``settings``, not with the order of rows."""
    digest = hashlib.sha256(settings.encode())
    for table in tables:
        columns = [F.col(f"`{c}`") for c in table.columns]
        row = F.xxhash64(*columns, *(c.isNull() for c in columns))
        sums = table.agg(F.count("*"), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()
        digest.update(repr((table.dtypes, *sums)).encode())
    return digest.hexdigest()[:32]


class RunStore(StageStore):
    """Stages of one run, which a later run on the same inputs reads instead of building them.

    The inputs are known by their content.  One pass over them tells whether they changed.
    """

    def __init__(
        self, spark: SparkSession, inputs: Sequence[DataFrame], settings: str = "", root: str | None = None
    ):
        super().__init__(spark, f"{root or stage_root(spark)}/runs/{content_key(inputs, settings)}")

    def reusable(self, name: str) -> DataFrame | None:
        return self.read(name) if committed_versions(self.spark, self.location(name)) else None


#: Versions of replaceable stages that this process has written, oldest first.
_replaced: dict[str, list[str]] = {}


def materialize_stage(
    df: DataFrame, path: str, keys: Sequence[str] = ("associate", "work_type")
) -> DataFrame:
    """Store ``df`` as a replaceable stage at ``path``, sorted within files by ``keys``.

    Returns the stage read back.  Writing again to the same path publishes a new
    version that replaces the earlier one for every reader.  The version before it stays for readers
    that are still at work; those that it had replaced in turn are deleted if this process wrote them.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    store = StageStore(spark, parent)
    stored = store.write(df, name, keys=keys)
    versions = _replaced.setdefault(store.location(name), [])
    versions += store.written
    while len(versions) > 2:
        fs, old = _hadoop_path(spark, versions.pop(0))
        fs.delete(old, True)
    return stored
