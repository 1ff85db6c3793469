"""Session settings the jobs are written for, and where scratch tables live."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: exact ANSI casts, UTC wall clock, adaptive
# execution (coalescing, skew-join splitting, runtime broadcast decisions).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from the running session: the SparkContext's checkpoint directory, or
    the ``spark.checkpoint.dir`` setting.  Jobs never invent a machine-local
    folder; callers that run without a cluster setting must configure one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "or pass an explicit location")
