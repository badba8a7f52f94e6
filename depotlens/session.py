"""Session settings the reports are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions and
# coalesces small shuffle outputs; timestamps are zone-less so the session
# zone only affects streaming watermarks.
SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "depotlens", **conf: str) -> SparkSession:
    """A session with :data:`SCALE_CONF` plus any overrides (``spark.sql.shuffle.partitions`` etc.)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**SCALE_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster this must be a folder every executor reaches; it is read
    from the session. Only when the session names none (a local test run) is
    a fresh temporary folder made and set as the context's checkpoint folder;
    any other master without a shared folder is an error, since executors would
    write to their own disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for state and staged tables."""
    return os.path.join(checkpoint_dir(spark), name)
