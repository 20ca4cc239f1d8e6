"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# and splits skewed partitions (the placeholder patient holds a tenth of all
# rows), and the UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests and timing)."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("cohortspark")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session; ``fallback`` is applied only when
    the cluster names none (as in local tests).
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return None


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
