"""Bursts of login attempts, reported while the attempts stream in.

Attempts of one address on one host belong to a burst while each follows the one before within
a gap. Each micro-batch stores the stretches that its own attempts form. Two stretches with no
more than the gap between them are one, whichever came first, so readers join the stretches of
all batches: an attempt may arrive late by any time and still extends or joins the
bursts that it belongs to. No state is kept in the stream, and nothing is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import parse_event_time
from ..sinks.batches import BatchTable

GAP = 60
#: A burst has more attempts than this.
ATTEMPTS = 2
#: Batches whose stretches are kept apart; beyond these they are joined and stored as one.
UNJOINED = 200
PAIR = ["src_ip", "dst_ip"]
STRETCHES = T.StructType([T.StructField(c, T.StringType()) for c in PAIR]
                         + [T.StructField(c, T.TimestampType()) for c in ("started", "ended")]
                         + [T.StructField(c, T.LongType()) for c in ("attempts", "failures")])


def attempts_by_second(logins: DataFrame) -> DataFrame:
    """Each second with attempts of an address on a host, as the shortest possible stretch."""
    time = parse_event_time("collecttime")
    failed = ~F.coalesce(F.col("loginresult").isin("4624", "success"), F.lit(False))
    return (logins.select(F.col("srcip").alias("src_ip"), F.col("destip").alias("dst_ip"), time.alias("started"), failed.alias("failed"))
            .where("src_ip is not null and dst_ip is not null and started is not null")
            .groupBy(*PAIR, "started").agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
            .select(*PAIR, "started", F.col("started").alias("ended"), "attempts", "failures"))


def join_stretches(stretches: DataFrame, gap: int = GAP) -> DataFrame:
    """Join stretches of a pair that lie no more than ``gap`` seconds apart."""
    pair = Window.partitionBy(*PAIR).orderBy("started", "ended")
    until = F.max("ended").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_seconds("started") - F.unix_seconds(until) > gap
    return (stretches.withColumn("first", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("first").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PAIR, "number").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                          F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
            .drop("number"))


class BurstReport:
    """Bursts of the login attempts streamed so far, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP):
        self.table, self.gap = BatchTable(spark, path, STRETCHES), gap

    def add(self, logins: DataFrame, batch: str) -> None:
        """Add a batch of attempts; one that was added before changes nothing."""
        if not self.table.published(batch):
            self.table.write(join_stretches(attempts_by_second(logins), self.gap), batch)
            self.table.publish(batch)
            self.tidy()

    def tidy(self, most: int = UNJOINED) -> None:
        """Store the joined stretches of all batches as one, if there are more than ``most``."""
        changes, batches = len(self.table.replacements()), self.table.batches()
        if len(batches) > most:
            joined = f"joined-{uuid.uuid4().hex}"
            self.table.write(join_stretches(self.table.stored_rows(batches).drop("batch"), self.gap), joined)
            self.table.replace(joined, changes, gone=batches)

    def bursts(self) -> DataFrame:
        """``src_ip``, ``dst_ip``, ``started``, ``ended``, ``attempts`` and ``failures`` of each burst up to now."""
        return join_stretches(self.table.read().drop("batch"), self.gap).where(F.col("attempts") > ATTEMPTS)


def start_burst_report(logins: DataFrame, report: BurstReport, checkpoint: str, trigger: dict | None = None):
    """Keep a burst report from a stream of login events; it can be read at any time."""
    return (logins.writeStream.foreachBatch(lambda df, batch: report.add(df, f"logins-{batch:012d}"))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start())
