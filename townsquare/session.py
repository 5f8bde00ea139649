"""Session settings the jobs rely on.

All stored times are zoneless UTC values; the session time zone is pinned to
UTC so that date functions that consult it (``date_trunc``, ``timestampdiff``,
``date_format`` on instants) agree with the stored values.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job expects to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a shared file system path and is used as
    is.  When it is unset, a folder inside the warehouse is used: executors and
    the driver both reach the warehouse, which a machine's own temporary folder
    would not guarantee.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def scratch_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, and read back.

    Like a checkpoint it cuts the lineage, so a lost executor costs none of the
    work before it; being columnar and compressed, it takes less room.
    """
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
