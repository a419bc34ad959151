"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every parley job expects: adaptive execution re-plans joins and
# shuffle sizes at run time, skewed join partitions are split, and time
# values are read and written as UTC wall-clock.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of materialized intermediates are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "parley",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with parley's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every
    executor can read them and a lost executor does not lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no other machines to share with.
        path = tempfile.mkdtemp(prefix="parley-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; parley needs a shared folder "
            "for job outputs and checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it, cutting its lineage.

    Used for intermediates that several later stages read, so they are
    computed once and a lost executor does not force recomputing them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, resolved against the default file system as Spark's own writers do."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/parley/{name}-{uuid.uuid4().hex[:12]}"
