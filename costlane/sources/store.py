"""Stored tables under the cluster's shared checkpoint folder.

Each stored table lives at ``<root>/<dataset>/<name>/``. A write goes to a
fresh ``run-<stamp>-<uuid>`` folder; only after Spark has committed it is a
one-line marker written under ``_published/``. Readers take the newest marker,
so they never see a half-written table, a stopped write leaves only an
unpublished folder, and a rerun replaces the table by publishing a new run.
Markers and folders use Spark's own file sources, so the root may be any
Hadoop-compatible file system.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

ROOT_NAME = "costlane"


def _code_digest() -> str:
    """Digest of this package's source, so tables stored by other code
    versions are never read back as current."""
    import os
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode() + b"\0" + fh.read())
    return digest.hexdigest()[:12]


CODE_DIGEST = _code_digest()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). When neither is set, a local session uses a folder under
    its warehouse directory; on a cluster, whose machines wouldn't share that
    folder, it is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/costlane-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short stable name for the folder of raw inputs a table derives from."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


class Workspace:
    """Stored tables derived from one folder of raw inputs."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        base = (root or shared_root(spark)).rstrip("/")
        self.root = f"{base}/{ROOT_NAME}/{CODE_DIGEST}/{dataset_key(data_dir)}"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_run(self, name: str) -> tuple[str, str]:
        """(run id, folder) for a new, not yet published run of ``name``."""
        run = f"run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        return run, f"{self.table_dir(name)}/{run}"

    def mark_published(self, name: str, run: str, fmt: str) -> None:
        """Make ``run`` the current content of ``name`` (after it is complete)."""
        marker = self.spark.createDataFrame([(run, fmt)], "run string, fmt string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.table_dir(name)}/_published/{run}")

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
        """Write ``df`` as a new run of table ``name`` and publish it."""
        run, path = self.new_run(name)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.mark_published(name, run, fmt)
        return path

    def latest(self, name: str) -> tuple[str, str] | None:
        """(path, format) of the newest published run of ``name``, if any."""
        try:
            markers = (self.spark.read.schema("run string, fmt string")
                       .json(f"{self.table_dir(name)}/_published/*/part-*"))
            row = markers.orderBy(markers.run.desc()).limit(1).collect()
        except AnalysisException:
            return None
        if not row:
            return None
        return f"{self.table_dir(name)}/{row[0].run}", row[0].fmt

    def read(self, name: str) -> DataFrame | None:
        """The newest published run of ``name``, or None."""
        found = self.latest(name)
        if found is None:
            return None
        path, fmt = found
        return self.spark.read.format(fmt).load(path)

    def read_or_build(self, name: str, build) -> DataFrame:
        """Read ``name`` if published, else publish ``build()`` and read it."""
        df = self.read(name)
        if df is None:
            self.publish(build(), name)
            df = self.read(name)
        return df
