"""Warehouse writes: partitioned attack tables, hour folders, report tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import hour_from_parts
from ..schemas import ATTACK_SCHEMA, TIME_PARTS
from .batches import BatchTable, one_of


#: Rows of one (year, month, day, hour) that compaction puts into one file at most.
FILE_ROWS = 5_000_000


def attack_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 published: str | None = None) -> BatchTable:
    """The attack table at ``path``: a folder for each batch, and below it the hours that rows name themselves."""
    return BatchTable(spark, path, schema or ATTACK_SCHEMA, TIME_PARTS, published)


def store_attacks(table: BatchTable, rows: DataFrame, batch: str) -> None:
    """Store a batch of attack rows without publishing it.

    Rows are first clustered by hour (a ``rebalance``, which splits an hour that grows
    too large), so each folder gets few, large files.
    """
    table.write(rows.hint("rebalance", *TIME_PARTS), batch)


def append_attacks(df: DataFrame, path: str, batch: str | None = None) -> None:
    """Add attack rows to the warehouse table.

    Writing the same batch again replaces its rows and nothing else; without a name the
    batch is new.
    """
    table, batch = attack_table(df.sparkSession, path), batch or f"append-{uuid.uuid4().hex}"
    store_attacks(table, df, batch)
    table.publish(batch)


def read_attacks(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of an attack table, whose columns are typed unless another ``schema`` is given."""
    return attack_table(spark, path, schema).read().drop("batch")


def attack_files(table: BatchTable) -> DataFrame:
    """``rows``, data ``files`` and ``batches`` of each (year, month, day, hour), and its ``key``."""
    return (table.read().groupBy(*TIME_PARTS, table.key.alias("key"))
            .agg(F.count("*").alias("rows"), F.count_distinct("_metadata.file_path").alias("files"),
                 F.collect_set("batch").alias("batches")))


def compact_attacks(table: BatchTable) -> None:
    """Merge the files of every hour but the latest, which the ingest still writes to.

    The rows of an hour that has more files than it needs are written anew in one file
    (or one for each ``FILE_ROWS`` rows), which then takes the place of the others. Rows
    don't change. Batches may be added meanwhile and later, also to merged hours. A job that
    stopped has changed nothing and can be run again.
    """
    changes, batches = len(table.replacements()), table.batches()
    if not batches:
        return
    files = attack_files(table).withColumn("wanted", F.ceil(F.col("rows") / FILE_ROWS).cast("int"))
    hour = F.unix_seconds(hour_from_parts(*TIME_PARTS)).alias("hour")
    hours = files.select("key", "files", "wanted", "batches", hour).collect()
    latest = max((h.hour for h in hours if h.hour is not None), default=None)
    split = {h.key: h.wanted for h in hours if h.files > h.wanted and (h.hour is None or h.hour != latest)}
    if not split:
        return
    spark, merged = table.spark, f"merged-{uuid.uuid4().hex}"
    rows = table.read().where(one_of("batch", batches)).withColumn("key", table.key).where(one_of("key", split))
    wanted = spark.createDataFrame(list(split.items()), "key string, wanted int")
    columns = [c for c in rows.columns if c not in ("batch", "key")]
    piece = F.pmod(F.xxhash64(*columns), F.col("wanted"))
    rows = rows.join(F.broadcast(wanted), "key").repartition("key", piece)
    table.write(rows.select(columns), merged)
    kept = {batch for h in hours if h.key not in split for batch in h.batches} & batches
    table.replace(merged, changes, gone=batches - kept, within=kept, keys=list(split))


def replace_hours(table: BatchTable, rows: DataFrame) -> None:
    """Put ``rows`` in the place of all rows of the hours that they name; other hours stay as they are."""
    changes, batches = len(table.replacements()), table.batches()
    batch = f"backfill-{uuid.uuid4().hex}"
    store_attacks(table, rows, batch)
    keys = table.stored_rows({batch}).select(table.key.alias("key")).distinct().collect()
    table.replace(batch, changes, gone=set(), within=batches, keys=[row.key for row in keys])


def append_hour_directory(df: DataFrame, roots: list[str], year: int, month: int, day: int,
                          hour: int) -> list[str]:
    """Append to ``root/Y/M/D/H/`` (numbers unpadded) under each distinct root.

    The folder is chosen by the run time the caller passes, not by event time.
    Returns the folders written.
    """
    written = []
    for root in dict.fromkeys(r.rstrip("/") for r in roots):
        path = f"{root}/{year}/{month}/{day}/{hour}"
        df.write.mode("append").parquet(path)
        written.append(path)
    return written


#: Stands for empty text in a partition's name, where Spark would make it NULL.
EMPTY = "__EMPTY__"
TAXONOMY_KEYS = ["category", "subcategory"]


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """A taxonomy table written by :func:`save_taxonomy`."""
    rows = spark.read.schema("id string, catdesc string, subdesc string, category string, subcategory string").parquet(path)
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in TAXONOMY_KEYS})


def save_taxonomy(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append the taxonomy to a table partitioned by category and subcategory."""
    df = df.withColumns({c: F.when(F.col(c) == "", EMPTY).otherwise(F.col(c)) for c in TAXONOMY_KEYS})
    writer = df.write.mode("append").partitionBy("category", "subcategory").format("parquet")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)


def overwrite_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the contents of an existing catalog table, matching columns by name."""
    target = spark.table(table).columns
    df.select(*[F.col(f"`{c}`") for c in target]).write.insertInto(table, overwrite=True)


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append to an existing catalog table, matching columns by name."""
    target = spark.table(table).columns
    df.select(*[F.col(f"`{c}`") for c in target]).write.insertInto(table, overwrite=False)
