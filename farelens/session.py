"""Session helpers: sane defaults and a shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

from farelens import __version__

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_local_dirs: dict[str, str] = {}


def build_session(app_name: str = "farelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs rely on.

    On a cluster the master and the sizing come from spark-submit; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that checkpoints, exports and stream state live under.

    This is the cluster's ``spark.checkpoint.dir``, a folder every executor
    can reach. Only a local-mode session without that setting gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _local_dirs:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        _local_dirs[app] = tempfile.mkdtemp(prefix="farelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(_local_dirs[app], "checkpoints"))
    return _local_dirs[app]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a job's export."""
    return "/".join([shared_dir(spark), f"farelens-{__version__}", *parts])


def root_key(root: str) -> str:
    """A short, readable folder name that differs between data roots."""
    name = re.sub(r"[^A-Za-z0-9._-]", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "root"
    return f"{name}-{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:10]}"


def job_path(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of a job run over ``root``: stable across reruns
    on the same root, so reruns replace exports and resume streams."""
    return output_path(spark, job, root_key(root))
