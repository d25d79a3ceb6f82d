"""Session settings and the shared work folder jobs write to.

Jobs that write tables, stream checkpoints or cut lineage put their files
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a fresh private folder, which is
then also registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  In
    local mode without either, creates a private folder and registers it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="parkwatch-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the work root as the context's checkpoint folder if none is set, for ``checkpoint()``."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/parkwatch/{job}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Only the few Python-side operators (notifiers, text operators) need it;
    when the package is installed on the cluster this adds a copy that shadows
    nothing else.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_parkwatch_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="parkwatch-pkg-"), "parkwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._parkwatch_shipped = True
