"""Spark session settings and shared scratch locations.

Jobs never pick a machine-local folder on their own: intermediate tables and
checkpoints go to the shared folder named by ``spark.checkpoint.dir``.  Only
when that setting is missing and Spark runs on one machine does :func:`ensure_checkpoint_dir`
make a private temporary folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "wortlaut_row_key"

# Settings that every job in this package relies on.  The session time zone is
# pinned to UTC because crawl instants are stored and reported in UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "wortlaut", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering a private one if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="wortlaut-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/wortlaut/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once
    (a reliable checkpoint of an unpersisted plan runs it twice).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` written once, with a number of its own for each row in the column ``ROW_KEY``.

    Decisions about single rows join on it, since ids can be null or repeated.
    """
    return materialize(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")
