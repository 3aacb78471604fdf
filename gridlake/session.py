"""A SparkSession configured the way the jobs are designed to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics and splits skewed join partitions; dates and
# timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "gridlake", master: str | None = None, **conf: str) -> SparkSession:
    """Gets or creates a session with ``RECOMMENDED_CONF`` plus ``conf``.

    ``spark.checkpoint.dir`` should name a folder every executor can reach;
    jobs write their tables and checkpoints under it."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
