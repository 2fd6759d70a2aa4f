"""Where jobs keep the files they write: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a folder of its own;
    a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="cinepulse-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, purpose)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Operators that run pandas code inside tasks reference their functions by
    module, so executors need the package.  It is zipped on the driver and
    handed to ``addPyFile``, which serves the archive to every executor itself;
    clusters that install the package on every node can skip this by setting
    ``cinepulse.shipped=true``.
    """
    if spark.conf.get("cinepulse.shipped", "false") == "true":
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="cinepulse-pkg-")
    archive = os.path.join(folder, "cinepulse.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("cinepulse.shipped", "true")
