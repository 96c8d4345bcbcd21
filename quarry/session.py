"""Session construction and the shared working folder.

Jobs that write tables, checkpoints or exports put them under the folder the
cluster names in ``spark.checkpoint.dir``; every executor can reach it, so a
lost executor never takes job output with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  Only a local-mode session without one gets a
    fresh folder of its own; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (not created)."""
    return "/".join([checkpoint_root(spark), "quarry", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing path below the shared folder, unique per call."""
    return shared_dir(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
