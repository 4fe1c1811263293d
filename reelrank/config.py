"""Session-level settings the jobs share: where lake tables and checkpoints live."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "spark.reelrank.lake.root"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def lake_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.reelrank.lake.root`` wins when set; otherwise the tables go under
    the session's warehouse directory. On a cluster every machine must reach
    that folder under the same path, as object storage or a shared mount; the
    path alone does not tell whether a folder is mounted.
    """
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reelrank"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (and no checkpoint directory was set on the
    context), a folder under the lake root is registered as the checkpoint
    directory so ``DataFrame.checkpoint`` and ALS have durable storage.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        root = lake_root(spark) + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """A short stable tag for an input location, used to key stream state."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def build_session(app_name: str = "reelrank", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
