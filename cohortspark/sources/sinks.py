"""Writers: whole tables replace earlier ones; snapshots are one dataset
partitioned by horizon so a reader loads only the horizons it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", null: str = "") -> str:
    """Writes ``df`` to ``path``, replacing any earlier table there.  ``null`` is
    the text that stands for null in a CSV."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # Values are written as they are: spaces at their ends and
        # microseconds stay.
        instant = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        writer.options(header=True, escape='"', quoteAll=True, nullValue=null,
                       ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False,
                       timestampFormat=instant, timestampNTZFormat=instant).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_snapshots(df: DataFrame, path: str, horizon: str = "horizon") -> str:
    """One output per horizon, as Parquet partitions ``horizon=<h>``."""
    df.write.mode("overwrite").partitionBy(horizon).parquet(path)
    return path


def read_snapshots(spark: SparkSession, path: str, horizons=None,
                   horizon: str = "horizon") -> DataFrame:
    """Loads the chosen horizons; the filter prunes partitions at the scan."""
    df = spark.read.parquet(path)
    if horizons is not None:
        df = df.where(F.col(horizon).isin(list(horizons)))
    return df
