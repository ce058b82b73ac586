"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because load times are
stored as UTC wall-clock values and event times carry no zone at all.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can
reach and which survives the loss of any one machine.  Only when a session
has no checkpoint folder at all (a local run or a test) is a private one
created for it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # a table kept by load period has many folders; by default each is listed by a task of its own
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # the JVM never compiles methods above this size, and typing a quote row makes larger ones
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # a task's memory is bounded by what it reads, so that is kept the same however large the tables are
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    # an update writes whole load periods again, so most of what a run writes is stored rows; this makes them smaller
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC zone, adaptive execution)."""
    for key, value in _SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


class CheckpointFolderMissing(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a private folder; a cluster session
    must name a shared one in ``spark.checkpoint.dir``, since a folder on
    one machine is not visible to the executors and is lost with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise CheckpointFolderMissing("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="quoteflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_WORKSPACES: set[str] = set()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    path = f"{checkpoint_root(spark)}/quoteflow/{label}-{uuid.uuid4().hex[:12]}"
    _WORKSPACES.add(path)
    return path


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Delete a workspace of this run; any other folder is refused."""
    if path not in _WORKSPACES:
        raise ValueError(f"{path} is no workspace of this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _WORKSPACES.remove(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read back.

    Unlike a checkpoint this also resets Spark's estimate of the table's
    size, which joins multiply from round to round.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_EXPRESSIONS: dict = {}


def built_once(name, build: Callable):
    """Build a Column expression (or a tuple of them) once per Spark context.

    Column expressions are immutable and can be reused in any number of
    plans; the typing expressions alone take a few hundred calls into the
    JVM to build, and every plan over raw quotes uses them.
    """
    context = SparkContext._active_spark_context
    built = _EXPRESSIONS.get(name)
    if built is None or built[0] is not context:
        built = _EXPRESSIONS[name] = (context, build())
    return built[1]
