"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Months are UTC calendar months, so the session clock must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app: str = "monthcast", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions are coalesced or split at
    run time, and skewed joins are split.  Arrow carries batches to the grouped
    pandas jobs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job state under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; it must be on storage every
    executor can reach.  A unique leaf keeps concurrent runs apart.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that keep state"
        )
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")
    return path


_SHIPPED_KEY = "spark.monthcast.packageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers that did not start with it.

    Jobs with grouped pandas steps call this once per session.  When the
    package is already installed on the executors (the usual cluster setup),
    set ``spark.monthcast.packageShipped=true`` and nothing is shipped;
    otherwise the package is zipped in memory, written to the shared
    checkpoint folder through the Hadoop file system and added with
    ``addPyFile``, which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    path = shared_dir(spark, "package") + "/monthcast.zip"
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(path)
    spark.conf.set(_SHIPPED_KEY, "true")
