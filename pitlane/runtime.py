"""Session helpers: a configured SparkSession and the shared folder jobs write into.

Jobs that persist tables (pace tables, ingest stores, stream checkpoints) write under
the folder the cluster names in ``spark.checkpoint.dir``, in a fresh sub-folder per
run, so a rerun never touches another run's files. A machine-local temporary folder
is only used when no checkpoint folder is configured and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # reliable checkpoints (iterative learners, lap-store merges) are removed once unused
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (newest version per lap) lives in RocksDB on local disk with its
    # changes checkpointed, not in executor heap, so it can grow with the archive
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the rows of the state would look up every key once more
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


STATE_CONF = {k: v for k, v in DEFAULT_CONF.items() if ".stateStore." in k}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on local disk, also in a session that :func:`build_session` did not make."""
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def build_session(master: str = "local[*]", app_name: str = "pitlane", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with adaptive execution (runtime broadcast and skew-join splitting) on."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitlane-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/pitlane/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run pandas code on executors (grouped state, per-group model fits) call
    this; where the package is installed on every node it is harmless.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pitlane-lib-"), "pitlane.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame, name: str = "stage", path: str | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table and read it back.

    The table goes to a new folder under the shared checkpoint folder, or replaces the
    stage table at ``path`` (for a step that reruns often, such as a stream's
    micro-batch, so old stages do not pile up). The returned plan starts at the written
    files, so the work behind ``df`` runs once and its lineage is cut (a lost executor
    rereads files instead of recomputing), and later reads still prune columns and push
    filters into the scan. Nothing is cached.
    """
    spark = df.sparkSession
    if path is None:
        path = run_folder(spark, name)
        df.write.parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_state(spark: SparkSession, path: str) -> tuple | None:
    """Size, file count and change times of a stored table; None where there is none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(where):
        return None
    total = fs.getContentSummary(where)
    return total.getLength(), total.getFileCount(), tuple(f.getModificationTime() for f in fs.listStatus(where))


_STORED: dict[tuple, str] = {}


def materialize_once(df: DataFrame, name: str, source: str) -> DataFrame:
    """Like :func:`materialize`, but one application stores ``df`` once for each state of its ``source`` table.

    ``name`` tells apart the tables made from one source. A stored table that has been
    removed, or whose source has changed since, is made anew.
    """
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, name, source, table_state(spark, source))
    if key not in _STORED or table_state(spark, f"{_STORED[key]}/_SUCCESS") is None:
        path = run_folder(spark, name)
        df.write.parquet(path)
        _STORED[key] = path
    return spark.read.schema(df.schema).parquet(_STORED[key])


def parallelism(spark: SparkSession) -> int:
    """Partition count for stages that must not be coalesced (Python group work)."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
