"""Session settings and the shared work folder.

The library never picks a machine-local folder for its writes.  Intermediate
tables, versioned outputs and streaming checkpoints go under the folder the
cluster names in ``spark.checkpoint.dir`` (read from the running session), or
under a folder the caller passes explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; see README "Running at scale".
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName("snapgate")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir on the cluster "
            "or call spark.sparkContext.setCheckpointDir(<shared path>)."
        )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/snapgate/{purpose}-{uuid.uuid4().hex[:12]}"
