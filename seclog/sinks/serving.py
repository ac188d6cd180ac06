"""The relational serving side: attack rows, report exports and period counters.

Two interchangeable stores:

* :class:`JdbcServingStore` writes to a relational database through Spark's
  JDBC writer (every partition writes in parallel) and merges counters in
  one transaction per batch.
* :class:`FileServingStore` keeps the same tables as Parquet folders under a
  shared root, for deployments (and tests) without a database.

Both are replay-safe: a batch that is published again counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import day_from_parts, hour_from_parts
from ..schemas import METRICS, TIME_PARTS
from ..sources.jdbc import JdbcTarget, append_jdbc, execute_statements
from .batches import BatchTable

LEDGER = "applied_batches"
HOURLY, DAILY = "hour_metrics", "day_metrics"
# Counts that one batch adds; one of the two times is set.
CHANGES = T.StructType([T.StructField("business_sys", T.StringType()), T.StructField("time_hour", T.TimestampType()),
                        T.StructField("time_day", T.DateType()), T.StructField("delta", T.LongType())])
#: Batches of counts that are kept apart; beyond these they are added up into one.
UNFOLDED = 200


def counter_deltas(attacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-batch attack counts by hour and by day, from the producer's time parts.

    Parts that do not form a valid hour are left out of the hourly deltas; a
    valid date with a NULL or bad hour still counts for its day. One
    aggregation at (year, month, day, hour) grain feeds both.
    """
    by_parts = attacks.groupBy(*TIME_PARTS).agg(F.count(F.lit(1)).alias("n"))
    hourly = (by_parts.select(hour_from_parts(*TIME_PARTS).alias("time_hour"), "n")
              .filter(F.col("time_hour").isNotNull())
              .groupBy("time_hour").agg(F.sum("n").alias("delta")))
    daily = (by_parts.select(day_from_parts("year", "month", "day").alias("time_day"), "n")
             .filter(F.col("time_day").isNotNull())
             .groupBy("time_day").agg(F.sum("n").alias("delta")))
    return hourly, daily


def merge_counters(current: DataFrame, deltas: DataFrame, time_col: str, system) -> DataFrame:
    """Add ``deltas`` to the ``attack`` counter of ``system``'s periods.

    An existing (system, period) row gets ``coalesce(attack, 0) + delta``; a
    new period is inserted with ``attack = delta`` and the other metrics NULL;
    every other row is unchanged. Implemented as a union and one aggregation on
    the period key (each key holds at most one current row and one delta), so
    there is no join and no skew.
    """
    nul = F.lit(None).cast("bigint")
    cur = current.select("business_sys", time_col, *METRICS,
                         F.lit(True).alias("_e"), nul.alias("_d"))
    sys_col = system if not isinstance(system, str) else F.lit(system)
    new = deltas.select(sys_col.alias("business_sys"), time_col, *[nul.alias(m) for m in METRICS],
                        F.lit(None).cast("boolean").alias("_e"),
                        F.col("delta").cast("bigint").alias("_d"))
    g = (cur.unionByName(new).groupBy("business_sys", time_col)
         .agg(*[F.max(m).alias(m) for m in METRICS], F.max("_e").alias("_e"),
              F.sum("_d").alias("_d")))
    attack = (F.when(F.col("_d").isNull(), F.col("attack"))
              .when(F.col("_e"), F.coalesce(F.col("attack"), F.lit(0)) + F.col("_d"))
              .otherwise(F.col("_d")))
    return g.select("business_sys", time_col,
                    *[(attack if m == "attack" else F.col(m)).alias(m) for m in METRICS])


class FileServingStore:
    """Serving tables as Parquet folders under ``root``.

    Each batch adds a folder of its own to a table. An ingest stores a batch in all its
    tables before it publishes it. Counters are the tables at the start plus the counts of
    every batch. ``published`` is the folder that lists published batches; the ingest names the
    list of its attack table here, so that both show a batch together.
    """

    def __init__(self, spark: SparkSession, root: str, published: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published = published or f"{self.root}/published"
        self._changes = self._table("counters/changes", CHANGES)

    def _table(self, name: str, schema: T.StructType | None = None) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", schema, published=self._published)

    def publish(self, key: str) -> None:
        """Let readers see what a batch stored in any of the tables."""
        self._changes.publish(key)
        self.fold_counters()

    # -- plain tables
    def append(self, df: DataFrame, table: str) -> None:
        """Add rows in a folder of their own, beside those of the batches."""
        self.append_batch(df, table, f"append-{uuid.uuid4().hex}")

    def read(self, table: str) -> DataFrame:
        return self._table(table).read().drop("batch")

    def append_batch(self, df: DataFrame, table: str, key: str, publish: bool = True) -> None:
        """Write one batch's rows under their own folder; writing the same
        batch again replaces them. Without ``publish``, readers see them after :meth:`publish`."""
        self._table(table).write(df, key)
        if publish:
            self.publish(key)

    # -- counters
    def ensure_counters(self) -> None:
        """Start empty counters unless there are some already."""
        if not self._changes.published("start"):
            metrics = ", ".join(f"{m} bigint" for m in METRICS)
            self.init_counters(
                self.spark.createDataFrame([], f"business_sys string, time_hour timestamp, {metrics}"),
                self.spark.createDataFrame([], f"business_sys string, time_day date, {metrics}"))

    def init_counters(self, hourly: DataFrame, daily: DataFrame) -> None:
        """Start the counters from existing hourly and daily tables.

        They count as started once both are written, so a set-up that stopped can be run again.
        """
        hourly.write.mode("overwrite").parquet(f"{self.root}/counters/{HOURLY}")
        daily.write.mode("overwrite").parquet(f"{self.root}/counters/{DAILY}")
        self._changes.write(self.spark.createDataFrame([], CHANGES), "start")
        self._changes.publish("start")

    def counters(self) -> tuple[DataFrame, DataFrame]:
        """Current hourly and daily counters: the tables at the start plus all batches."""
        changes = self._changes.read()
        return tuple(merge_counters(self.spark.read.parquet(f"{self.root}/counters/{table}"),
                                    changes.where(F.col(time).isNotNull()), time, F.col("business_sys"))
                     for table, time in ((HOURLY, "time_hour"), (DAILY, "time_day")))

    def apply_batch(self, hourly_deltas: DataFrame, daily_deltas: DataFrame, system: str, batch_id: str,
                    publish: bool = True) -> None:
        """Store one batch's counts of both grains in a single write; the same batch
        again replaces them, so it counts once."""
        changes = hourly_deltas.unionByName(daily_deltas, allowMissingColumns=True)
        self._changes.write(changes.select(F.lit(system).alias("business_sys"), "time_hour", "time_day",
                                           F.col("delta").cast("bigint").alias("delta")).coalesce(1), batch_id)
        if publish:
            self.publish(batch_id)

    def fold_counters(self, most: int = UNFOLDED) -> None:
        """Add up the counts of all batches into one, if there are more than ``most``.

        Readers then open one folder for them. A folded batch that is stored again adds nothing.
        """
        changes, batches = len(self._changes.replacements()), self._changes.batches()
        if len(batches) > most:
            folded = f"folded-{uuid.uuid4().hex}"
            sums = self._changes.stored_rows(batches).groupBy("business_sys", "time_hour", "time_day")
            self._changes.write(sums.agg(F.sum("delta").alias("delta")).coalesce(1), folded)
            self._changes.replace(folded, changes, gone=batches)


def _text(value: str) -> str:
    """A MySQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "''") + "'"


def _if_new(batch: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {LEDGER} WHERE batch_id = {_text(batch)})"


def table_statements(hourly_table: str, daily_table: str) -> list[str]:
    """Create the counter tables and the ledger of applied batches where they are absent."""
    metrics = ", ".join(f"{m} BIGINT" for m in METRICS)
    return [f"CREATE TABLE IF NOT EXISTS {table} (business_sys VARCHAR(255), {time} {kind}, {metrics}, "
            f"PRIMARY KEY (business_sys, {time}))"
            for table, time, kind in ((hourly_table, "time_hour", "DATETIME"), (daily_table, "time_day", "DATE"))
            ] + [f"CREATE TABLE IF NOT EXISTS {LEDGER} (batch_id VARCHAR(255) PRIMARY KEY)"]


def merge_statement(table: str, stage: str, time: str, system: str, batch: str) -> str:
    """Add staged counts to a counter table, unless the batch is in the ledger."""
    return (f"INSERT INTO {table} (business_sys, {time}, attack) "
            f"SELECT {_text(system)}, {time}, delta FROM {stage} WHERE {_if_new(batch)} "
            f"ON DUPLICATE KEY UPDATE attack = COALESCE(attack, 0) + VALUES(attack)")


class JdbcServingStore:
    """Serving tables in a MySQL database reached over JDBC.

    Rows are staged in parallel; the statements that publish a batch and enter it
    in the ledger form one transaction, so a batch counts once.
    """

    def __init__(self, spark: SparkSession, db: JdbcTarget, hourly_table: str = "hourly_stat",
                 daily_table: str = "dayly_stat"):
        self.spark, self.db = spark, db
        self.hourly_table, self.daily_table = hourly_table, daily_table

    def append(self, df: DataFrame, table: str) -> None:
        append_jdbc(df, self.db, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.db.url, table, properties=self.db.properties())

    def ensure_counters(self) -> None:
        """Create the counter tables and the ledger where they are absent."""
        execute_statements(self.spark, self.db, table_statements(self.hourly_table, self.daily_table))

    def init_counters(self, hourly: DataFrame, daily: DataFrame) -> None:
        """Start the counters from existing hourly and daily tables."""
        self.ensure_counters()
        self.append(hourly, self.hourly_table)
        self.append(daily, self.daily_table)

    def counters(self) -> tuple[DataFrame, DataFrame]:
        """Current hourly and daily counters."""
        return self.read(self.hourly_table), self.read(self.daily_table)

    def publish(self, key: str) -> None:
        """Nothing to do: each of a batch's transactions shows its rows by itself."""

    def append_batch(self, df: DataFrame, table: str, key: str, publish: bool = True) -> None:
        """Insert one batch's rows; a batch already in the ledger inserts nothing."""
        stage, batch = f"stage_rows_{uuid.uuid4().hex[:12]}", f"{table}:{key}"
        append_jdbc(df, self.db, stage)
        columns = ", ".join(df.columns)
        execute_statements(self.spark, self.db, [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {stage} WHERE {_if_new(batch)}",
            f"INSERT IGNORE INTO {LEDGER} (batch_id) VALUES ({_text(batch)})",
            f"DROP TABLE {stage}"])

    def apply_batch(self, hourly_deltas: DataFrame, daily_deltas: DataFrame, system: str, batch_id: str,
                    publish: bool = True) -> None:
        """Merge one batch's counts of both grains; a batch in the ledger changes nothing."""
        tag = uuid.uuid4().hex[:12]
        append_jdbc(hourly_deltas, self.db, f"stage_hour_{tag}")
        append_jdbc(daily_deltas, self.db, f"stage_day_{tag}")
        execute_statements(self.spark, self.db, [
            merge_statement(self.hourly_table, f"stage_hour_{tag}", "time_hour", system, batch_id),
            merge_statement(self.daily_table, f"stage_day_{tag}", "time_day", system, batch_id),
            f"INSERT IGNORE INTO {LEDGER} (batch_id) VALUES ({_text(batch_id)})",
            f"DROP TABLE stage_hour_{tag}, stage_day_{tag}"])
