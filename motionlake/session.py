"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this library assumes.

    * Times are UTC: window bounds, hours and days, and the ISO receive time
      are all defined in UTC whatever the cluster's default zone is.
    * JSON read into ``VARIANT`` keeps the last value of a repeated key, as the
      upload service's JSON reader does.
    * Aggregates that keep a sketch per group hold up to 1,024 groups in memory
      before a task sorts its rows instead.
    * Adaptive execution re-plans joins and shuffles from runtime sizes.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    conf.set("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "1024")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session (a
    single machine, as in tests) may fall back to a fresh folder of its own;
    a cluster session without the setting is an error, since state written to
    one machine's disk does not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # Named in the session only: register it so checkpoint() can use it.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="motionlake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
