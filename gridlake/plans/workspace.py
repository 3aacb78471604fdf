"""Where jobs write their tables and checkpoints.

On a cluster every executor must see the same folder, so jobs write under
the shared folder that the session names in ``spark.checkpoint.dir``.  Only
when a local session has none is a private folder created and set as the
checkpoint folder.  Each run that replaces a table gets a new sub-folder, so
a job never overwrites or removes a folder it did not make in the same run;
jobs that only add to their tables go on in the same folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder; set to a private one only for local sessions without it."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="gridlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/gridlake/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of the job ``name`` over ``source`` shares,
    for tables that are only ever added to and for the progress of a stream."""
    return f"{shared_root(spark)}/gridlake/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df, spark: SparkSession | None = None):
    """Cuts the lineage of an input that iterative work reuses many times.

    Uses a reliable checkpoint in the shared folder, so a lost executor
    costs a re-read, not a recomputation of the whole plan."""
    spark = spark or df.sparkSession
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
