"""Session-level helpers: where jobs keep intermediate tables, and shipping
this package to the Python workers that run the HTML step.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so
    they survive the loss of any executor.  Only when the session names no
    folder (a local test session) is a fresh one created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = tempfile.mkdtemp(prefix="folio-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/folio/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target))


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give a finished file or folder its final name, in one step; ``path`` must be free."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, path))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {written} to {path}")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the cluster's file system, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(path))


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df):
    """Spread a scan over the cluster when it yields fewer partitions than cores.

    Large tables already scan in many splits and are left alone (no
    shuffle); a small file that scans as one split would otherwise run a
    CPU-heavy Python step in a single task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ship_package(spark: SparkSession) -> None:
    """Make ``folio`` importable on the Python workers (once per context).

    Executors that already have the package installed ignore the copy.
    """
    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="folio-pyfiles-")
    archive = os.path.join(archive_dir, "folio.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for fname in files:
                if fname.endswith(".py") or fname.endswith(".sql"):
                    full = os.path.join(folder, fname)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(ident)
