"""Where jobs keep their outputs.

Jobs that write tables, models or streaming checkpoints put them below the shared
folder the cluster names in ``spark.checkpoint.dir``.  The library reads that
setting and never invents a machine-local folder: on a cluster every executor and
a restarted driver must see the same files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Stable output folder of a job run over ``data_dir``.

    The same data folder always maps to the same place, so a rerun overwrites
    its earlier output and a restarted stream finds its checkpoint.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "versecraft", tag, *parts])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job wrote earlier in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def ship_package(spark: SparkSession) -> str:
    """Make ``versecraft`` importable on executors and return the archive shipped.

    Python UDFs and saved pipelines that hold custom stages are unpickled on the
    executors, which need the package.  Clusters normally install it or pass it
    with ``--py-files``; this helper zips the imported package on the driver and
    registers the archive with ``SparkContext.addPyFile`` once per application.
    """
    import os
    import tempfile
    import zipfile

    import versecraft

    sc = spark.sparkContext
    shipped = _SHIPPED.get(id(sc))
    if shipped:
        return shipped
    root = os.path.dirname(os.path.abspath(versecraft.__file__))
    folder = tempfile.mkdtemp(prefix="versecraft-")
    archive = os.path.join(folder, "versecraft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED[id(sc)] = archive
    return archive


_SHIPPED: dict[int, str] = {}
