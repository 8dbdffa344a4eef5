"""Session settings and shared scratch locations for the jobs."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: event times are UTC epoch values, and the planner
# may re-plan joins and split skewed partitions once it sees real sizes.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume (UTC clock, adaptive execution)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only when neither is set, as in a local
    session, a private folder is created and registered; on a cluster that is an error,
    because each executor would write to a disk of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/starmart/{label}-{uuid.uuid4().hex[:12]}"
