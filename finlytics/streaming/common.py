"""Stream sources, checkpointed runs and the latest-version read of update logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from finlytics.sources.tables import SOURCE_SCHEMAS, source_path
from finlytics.workspace import CATALOG, area, source_tag


def read_feed(spark: SparkSession, base: str, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """The source table below ``base`` as a stream with the declared schema.

    A micro-batch takes up to ``files_per_trigger`` new files, so a long backlog is worked off
    in few batches of bounded size.

    The table may be one Parquet file (``<table>.parquet``, picked out of ``base`` by name) or
    a folder of that name that the feed keeps appending files to.
    """
    reader = (spark.readStream.schema(SOURCE_SCHEMAS[table])
              .option("maxFilesPerTrigger", files_per_trigger))
    path = source_path(base, table)
    if path.startswith(CATALOG):
        return reader.table(path.removeprefix(CATALOG))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_area(spark: SparkSession, base: str, table: str, job: str) -> str:
    """Folder for one job's checkpoint and sink, keyed by the source location."""
    return area(spark, "streams", job, source_tag(spark, source_path(base, table)))


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run (or resume) a checkpointed query until all available input is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def versioned_batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each micro-batch's rows go to ``out/batch_id=<id>`` in overwrite mode.

    A batch replayed after a failure rewrites the same folder, so the log is exactly-once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """From an update log, the last written row per key (largest ``order`` values)."""
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_log(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Read an update log written by ``versioned_batch_writer`` (empty when nothing was written)."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(out)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path) or not any(
            s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(fs_path)):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")
