"""Catalog writes: replace a stored table, and merge a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlytics.sources.tables import source_path
from finlytics.workspace import CATALOG, path_exists, source_tag


def publish(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Create or replace catalog table ``name`` with ``df`` and return the stored rows.

    With ``path`` the table is external at that location, which keeps a rerun in a new session
    from tripping over data a previous session left in the warehouse. Overwrite mode means a
    second run leaves one copy, never two.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_sources(spark: SparkSession, base: str, names: Iterable[str]) -> str:
    """Enter the source tables of a folder into a catalog database, and return that as a base.

    The data stay where they are. A base that is a database already is returned as it is.
    """
    if base.startswith(CATALOG):
        return base
    database = f"sources_{source_tag(spark, base)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=source_path(base, name), source="parquet")
    return f"{CATALOG}{database}"


#: Folders that a merged table is spread over, and the column that names them.
KEY_PARTITIONS = 64
PARTITION = "key_partition"


class DuplicateKeyInBatch(ValueError):
    """The batch given to a merge holds one key more than once."""


def merge_by_key(spark: SparkSession, batch: DataFrame, target_path: str, key: str) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``target_path`` keyed by ``key``.

    Batch rows replace target rows with the same key, new keys are added, nothing is deleted.
    A batch holding one key twice fails before anything is written. The table is stored in
    ``KEY_PARTITIONS`` folders by a hash of the key; only folders that the batch has keys for
    are rewritten. Returns the merged table.
    """
    dupes = batch.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyInBatch(f"key {key}={dupes[0][key]!r} occurs more than once in the batch")
    placed = batch.withColumn(PARTITION, F.pmod(F.xxhash64(key), F.lit(KEY_PARTITIONS)).cast("int"))
    touched = [row[0] for row in placed.select(PARTITION).distinct().collect()]
    merged = placed
    if path_exists(spark, target_path):
        # Spark stages the new folders and swaps them in at the end, so they may be read here.
        target = spark.read.parquet(target_path).filter(F.col(PARTITION).isin(touched))
        merged = target.join(batch.select(key), on=key, how="left_anti").unionByName(placed)
    (merged.repartition(PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(target_path))
    return spark.read.parquet(target_path).select(batch.columns)
