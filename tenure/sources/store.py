"""Committed table versions, CSV exchange files and snapshot partitions.

A table is a folder of versions. A version becomes visible only once Spark's
commit has written its ``_SUCCESS`` marker, and readers take the newest committed
version, so a run that dies half-way leaves the previous table readable and the
next run simply commits a newer version. Nothing here deletes files.

A table that grows by upserts is kept in blocks of neighbouring integer keys. A version
then holds only the blocks that changed, and readers take each block from the newest
version that has it. Keys handed out in order keep most upserts within the last blocks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.columns import is_latest
from tenure.sources.tables import read_typed

SUCCESS_MARKER = "_SUCCESS"
#: Keys per block; a block is written by one task, so this also bounds that task's rows.
BLOCK_KEYS = 1_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _committed_versions(spark: SparkSession, table: str) -> list[str]:
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
        ):
            names.append(name)
    return sorted(names)


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of ``table`` and return its folder."""
    version = f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of ``table``."""
    versions = _committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")


def has_version(spark: SparkSession, table: str) -> bool:
    return bool(_committed_versions(spark, table))


def _block_of(key: str, block_keys: int) -> Column:
    return F.floor(F.col(key) / F.lit(block_keys)).cast("long")


def touched_blocks(keys: DataFrame, key: str, block_keys: int = BLOCK_KEYS) -> list[int]:
    """Numbers of the blocks that hold ``keys``."""
    return [r["block"] for r in keys.select(_block_of(key, block_keys).alias("block")).distinct().collect()]


def read_blocks(spark: SparkSession, table: str, key: str, blocks: list[int] | None = None) -> DataFrame | None:
    """The newest committed state of all or some blocks of ``table``, or None if it has none of them."""
    newest = {}
    for version in _committed_versions(spark, table):
        fs, folder = _fs(spark, f"{table.rstrip('/')}/{version}")
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("block="):
                newest[int(name.removeprefix("block="))] = status.getPath().toString()
    paths = [path for block, path in newest.items() if blocks is None or block in blocks]
    return spark.read.parquet(*paths).where(F.col(key).isNotNull()) if paths else None


def write_blocks(
    df: DataFrame, table: str, key: str, blocks: list[int], block_keys: int = BLOCK_KEYS, latest_by: str | None = None
) -> None:
    """Commit new contents for ``blocks``; ``df`` holds all their rows, each with a unique ``key``.

    With ``latest_by``, a key may have several rows, and the one with the greatest value there is
    kept. That takes no shuffle of its own, as all rows of a key are in one block.
    Every block also gets one row of NULLs, so a block that lost its last row replaces the older one.
    """
    marks = df.sparkSession.createDataFrame([(b,) for b in blocks], "block long")
    rows = df.withColumn("block", _block_of(key, block_keys)).unionByName(marks, allowMissingColumns=True)
    # With several partitions per block, few tasks get more than one block.
    rows = rows.repartition(4 * max(1, len(blocks)), "block")
    if latest_by:
        rows = rows.withColumn("_latest", is_latest(["block", key], latest_by)).where("_latest").drop("_latest")
    write_version(rows, table, ["block"])


#: NULL, empty text, outer spaces, quotes, backslashes and line breaks all survive a round trip.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; timestamps keep their microseconds."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` with an explicit schema; malformed rows fail the job."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="", mode="FAILFAST", multiLine=True).csv(path)


def overwrite_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


__all__ = [
    "has_version",
    "overwrite_partition",
    "path_exists",
    "read_blocks",
    "read_csv",
    "read_latest",
    "read_typed",
    "touched_blocks",
    "write_blocks",
    "write_csv",
    "write_version",
]
