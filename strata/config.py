"""Session settings and the shared work folder jobs write into.

Jobs never pick a machine-local temporary folder. Their outputs, step tables
and streaming checkpoints go below the shared folder the cluster names in
``spark.checkpoint.dir`` (or below an explicit ``out_dir`` given by the
caller), so that a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. They are all runtime SQL settings, so a
# caller may apply them to an existing session with ``tune_session``.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_SQL_CONF` to ``spark`` and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. When only
    ``SparkContext.setCheckpointDir`` was called, Spark keeps a per-context
    sub-folder; its parent is the folder the user chose, which stays stable
    across restarts and is therefore the one returned.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir for the session "
            "or pass out_dir explicitly"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below :func:`shared_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_root(spark), "rdd"))


def work_dir(spark: SparkSession, *parts: str, out_dir: str | None = None) -> str:
    """Folder for a job's outputs: ``out_dir`` if given, else below the shared root."""
    base = out_dir.rstrip("/") if out_dir else posixpath.join(shared_root(spark), "strata")
    return posixpath.join(base, *parts) if parts else base
