"""Shared steps of the corpus operators: input columns, Arrow access, stored tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.session import run_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def texts(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id`` and ``text`` (NULL: empty) of the rows that have a ``doc_id``.

    Only these columns are read, so extra columns of the caller cannot clash
    with those that an operator adds. A row without ``doc_id`` cannot be named
    in a result and is left out.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    Later jobs start from the stored rows: they neither repeat the work nor
    depend on executors that may be gone by then.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A key with at least this share of the rows, one in so many, counts as heavy.
HEAVY = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of ``rows`` with a stored ``table`` that has one row for each key.

    ``weight`` is a column of ``table``: how many rows have the key. There can be no
    more than ``HEAVY`` keys with a share of one in ``HEAVY``; these are broadcast, so
    their rows stay where they are. All others are shuffled.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * HEAVY >= total
    common = F.broadcast(table.where(heavy))
    rest = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(table.where(~heavy), key))


def full_path(spark: SparkSession, path: str) -> str:
    """A path with the file system that the cluster resolves it to."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path and the folder's path there, for use in tasks."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and its row offsets."""
    if pa.types.is_string(column.type):
        column = column.view(pa.binary())
    elif pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size
            else np.empty(0, np.uint8)), offsets


def byte_rows(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, row by row."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]
