"""Spark session settings and the shared output folder.

Jobs never pick a machine-local folder for their outputs: anything they write
(published results, upsert targets, streaming checkpoints) lives under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tickerlake import __version__

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[8]",
    shuffle_partitions: int | None = None,
    app_name: str = "tickerlake",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster the master comes from spark-submit; pass ``master=None`` there.
    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle fits comfortably in executor memory (about 128-256 MB each). Without
    it, a local session uses 8 and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions or (master or "").startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Raises when it is unset: outputs must go to storage every executor and the
    Spark driver can reach, never to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, GCS, ...) before running jobs that write"
        )
    return folder.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "dashboard")``.

    Paths carry the package version: stored tables, stream checkpoints and
    state written by one version are never mixed with another version's layout.
    """
    return os.path.join(shared_dir(spark), "tickerlake", __version__, *parts)
