"""Spark session and shared-storage helpers.

Durable intermediate results (checkpoints, written tables, job outputs) go
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage; a machine-local fallback is only taken in local mode.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, splits skewed join partitions, and
# converts a join to a broadcast join only once the measured side is small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
    # Streaming state lives on disk beside the executor, not on its heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "crawlens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    base = _configured_dir(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="crawlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return sc._jsc.sc().getCheckpointDir().get()


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write tables and outputs."""
    base = _configured_dir(spark)
    if base is None:
        ensure_checkpoint_dir(spark)
        base = _configured_dir(spark)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of one job, under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def epoch_seconds() -> int:
    """The suffix shared by the outputs of one run."""
    return int(time.time())


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to flag completed steps).

    The text is written under a temporary name first, so that a marker is
    either whole or absent.  A marker that exists already stays as it is.
    """
    hpath, fs = _fs(spark, path)
    draft, _ = _fs(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        if not fs.exists(hpath):
            raise OSError(f"cannot write {path}")


def ensure_python_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, once per SparkContext.

    Operators that run Python inside tasks (Arrow-batched functions) call
    this, so workers can import the helpers they reference.
    """
    sc = spark.sparkContext
    if getattr(sc, "_crawlens_shipped", False):
        return
    import crawlens
    root = os.path.dirname(os.path.abspath(crawlens.__file__))
    folder = tempfile.mkdtemp(prefix="crawlens-zip-")
    archive = shutil.make_archive(os.path.join(folder, "crawlens"), "zip",
                                  os.path.dirname(root), "crawlens")
    sc.addPyFile(archive)
    sc._crawlens_shipped = True


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a small marker file, or None when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def durable(df):
    """Checkpoint ``df`` to the shared checkpoint folder (eagerly).

    Cuts lineage, so a lost executor costs a re-read of the checkpoint rather
    than a recomputation of everything before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
