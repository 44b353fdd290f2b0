"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces shuffle
# partitions at runtime.  Joins with the player-sized tables (profiles,
# dimension) are broadcast only when their measured size after the shuffle
# stage is under the adaptive threshold; above it they stay sort-merge joins
# whose skewed partitions (a very common name) AQE splits.  Timestamps stay
# zone-free.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session key holding the folder this library writes below (set once resolved).
WORK_DIR_KEY = "courtline.work.dir"


def build_session(master: str | None = None, app_name: str = "courtline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` unless the session names its
    own folder under ``courtline.work.dir``.  Only when neither is set does
    the library fall back to a folder below the session's warehouse (where
    the cluster keeps tables anyway).  A checkpoint folder is registered
    below it when the context has none, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_courtline"
        root = root.rstrip("/")
        spark.conf.set(WORK_DIR_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return "/".join([work_root(spark), "courtline", *parts])


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for tables derived from one input folder, named by a hash of its path."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "datasets", tag, *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for intermediate tables that several branches of a job read (the
    profile table, a window's played rows): each is computed once, and a lost
    executor re-reads the files instead of recomputing the lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
