"""Session construction and the shared folders that jobs write to.

Jobs that persist tables (dimension stores, typed hourly tables, ledgers) need
a folder every executor can reach.  On a cluster that folder is the one named
by ``spark.checkpoint.dir``; the library reads it from the running session and
only creates a private folder when the session runs in local mode and none is
configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # repeated object names are valid JSON
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "tidemark.output.dir"


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up only where none is set.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a private
    temporary folder is used only when the session runs in local mode.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``tidemark.output.dir`` or a child of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tidemark-output"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
