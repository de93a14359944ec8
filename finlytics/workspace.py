"""Where jobs keep what they write: stored tables, fitted models, stream checkpoints.

Everything lives under the shared folder that the cluster names in ``spark.checkpoint.dir``
(or that the application set with ``SparkContext.setCheckpointDir``). The setting is read from
the session; the library never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


#: Prefix of a source that is a database of the catalog instead of a folder.
CATALOG = "catalog:"


class WorkspaceNotConfigured(RuntimeError):
    """Raised when neither spark.checkpoint.dir nor a SparkContext checkpoint dir is set."""


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by the session (``spark.checkpoint.dir``)."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:  # the key may be unknown to the SQL conf
            conf_dir = None
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def area(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder, e.g. ``area(spark, "models", "loan_lr")``."""
    return "/".join([shared_dir(spark), "finlytics", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def source_tag(spark: SparkSession, path: str) -> str:
    """Short stable tag of a source location, so state for different inputs never mixes.

    The location is qualified by its file system, so it is the same from any working directory
    unless the path itself is relative to one. A table of the catalog has its name as location.
    """
    if path.startswith(CATALOG):
        return hashlib.sha1(path.encode()).hexdigest()[:12]
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(system.makeQualified(location).toString().encode()).hexdigest()[:12]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder, computed once; the result reads the files.

    An eager checkpoint counts the rows in one job and writes them in a second one. The rows
    are cached in between, so the second job reads the cache instead of recomputing the input.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Unlike a checkpoint, the result has a size that the planner can go by when it chooses joins.
    """
    path = area(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
