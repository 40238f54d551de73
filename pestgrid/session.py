"""Where jobs keep the datasets they write when the caller names no location.

Jobs that must write (curated datasets, extracts, stream checkpoints, models)
place their output under the shared folder the cluster names in
``spark.checkpoint.dir``. Each call takes a fresh sub-folder, so concurrent or
repeated runs never overwrite each other's results while a lazy DataFrame still
points at them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``); a local-mode
    session without one gets a fresh temporary folder, registered as its
    checkpoint folder, since there all executors share the one machine."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pestgrid-local-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pestgrid/{purpose}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a fresh shared location and read back, so that steps built on them start
    from a plain scan of known size and no lost executor repeats earlier steps."""
    path = fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
