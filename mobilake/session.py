"""Session settings the jobs rely on and the shared folder for intermediate tables.

All instants (weather hours, audit and load times) are UTC, so every job pins the session time
zone to UTC before it builds a plan. Trip times stay New York wall-clock values
(``TIMESTAMP_NTZ``) and are converted explicitly where an instant is needed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_ZONE = "UTC"
TRIP_ZONE = "America/New_York"

# Settings that suit the jobs at any scale; callers may override them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": SESSION_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def pin_utc(spark: SparkSession) -> None:
    """Make UTC the session zone, which every date and hour key assumes."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder must be visible to every executor. When the session names none and runs in
    local mode, a fresh folder is made and registered, since a single machine is then the whole
    cluster. On a real cluster an unset folder is an error rather than a silent local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="mobilake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, for results that several steps use."""
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
