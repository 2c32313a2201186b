"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every framesift job expects. AQE re-plans joins and coalesces
# shuffle partitions at run time; skew-join splitting handles hot join keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-frame Python stages are CPU-bound: keep small post-shuffle inputs in
    # more than a handful of partitions (large inputs exceed this anyway).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Frames are ~1 MB at full size: bound Arrow batches by rows and by bytes
    # so a batch of payloads never dominates a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "framesift",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with framesift's defaults.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    if master and master.startswith("local"):
        # Local Python workers import the package from this checkout; on a
        # cluster, ship it with --py-files or SparkContext.addPyFile instead.
        here = str(Path(__file__).resolve().parents[1])
        inherited = os.environ.get("PYTHONPATH")
        settings.setdefault("spark.executorEnv.PYTHONPATH", here + (os.pathsep + inherited if inherited else ""))
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh private
    folder; a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="framesift-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/framesift-{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` beside the checkpoints, the same in every session that shares ``spark.checkpoint.dir``."""
    own = checkpoint_dir(spark)
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or own).rstrip('/')}/framesift-{name}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Local workers start in the caller's working folder, which need not hold
    the package; the package is zipped once per context and added with
    ``addPyFile``.  On a cluster, ship it with ``--py-files`` instead.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_framesift_shipped", False):
        return
    root = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix="framesift-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "framesift"), "zip", root_dir=root, base_dir="framesift")
    sc.addPyFile(archive)
    sc._framesift_shipped = True
