"""Session helpers: a tuned SparkSession and a shared work folder.

Jobs that write tables (typed copies, the feature table, models, stream
state) write below a work root. On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; only a local session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_WORK_ROOT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "intensiva", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and
    the session runs in local mode, a new temporary folder is created and
    registered; a cluster session without the setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_WORK_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their "
                "tables and checkpoints below it")
        root = tempfile.mkdtemp(prefix="intensiva-work-")
        spark.conf.set(_WORK_ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def work_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A path below the work root, kept apart per source folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(system.makeQualified(path).toString().encode()).hexdigest()[:12]
    return os.path.join(work_root(spark), "intensiva", tag, *parts)
