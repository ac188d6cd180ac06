"""Streaming-native publishing for the stateless feeds.

Web, IDS and labelled-alert records depend only on each message (and the
static taxonomy), so they can stay a streaming DataFrame end to end:

* :func:`stateless_records` decodes, detects, enriches (stream-static
  broadcast join) and normalises the three feeds;
* :func:`write_records` appends them to the attack table, each micro-batch under its own
  name, so a repeated one adds nothing. (Spark's file sink would hide all rows that
  other writers put into the table.)
* :func:`running_counts` keeps per-period totals as Structured Streaming
  state. There is no watermark, so a late record always updates its original
  hour and day; the state holds one row per distinct (year, month, day, hour),
  which grows with time covered, not with data volume.

Brute-force logins are counted within each micro-batch and therefore go
through ``seclog.streaming.ingest`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import day_from_parts, day_start_utc, hour_from_parts
from ..operators import enrich, records
from ..schemas import TIME_PARTS
from ..sinks.tables import append_attacks
from ..sources import messages as msgs


def stateless_records(messages: DataFrame, taxonomy: DataFrame | None = None) -> DataFrame:
    """Attack records of the web, labelled-alert and (given a taxonomy) IDS topics."""
    parts = [records.web_attack_records(msgs.decode_web(messages)),
             records.feed_attack_records(msgs.decode_alerts(messages).drop("feed"))]
    if taxonomy is not None:
        parts.append(records.ids_attack_records(enrich.enrich_ids(msgs.decode_ids(messages),
                                                                  taxonomy)))
    return records.merge_feeds(*parts)


def write_records(recs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str = "records"):
    """Append streamed records to the attack table at ``path``. ``name`` tells this stream's
    batches from those of other writers; a new checkpoint needs a new one."""
    return (recs.writeStream.foreachBatch(lambda df, batch: append_attacks(df, path, f"{name}-{batch:012d}"))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def period_rows(part_counts: DataFrame) -> DataFrame:
    """``(grain, period, attack)`` rows from counts per (year, month, day, hour).

    Parts that do not form a valid hour give no hourly row; a valid date with
    a bad or NULL hour still counts for its day.
    """
    hourly = (part_counts.select(hour_from_parts(*TIME_PARTS).alias("period"), "n")
              .filter(F.col("period").isNotNull())
              .groupBy("period").agg(F.sum("n").cast("bigint").alias("attack"))
              .select(F.lit("hour").alias("grain"), "period", "attack"))
    daily = (part_counts.select(day_from_parts("year", "month", "day").alias("d"), "n")
             .filter(F.col("d").isNotNull())
             .groupBy("d").agg(F.sum("n").cast("bigint").alias("attack"))
             .select(F.lit("day").alias("grain"), day_start_utc("d").alias("period"), "attack"))
    return hourly.unionByName(daily)


def running_counts(recs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep running totals per period and publish them to ``path`` after each batch.

    The streaming aggregation runs in complete mode: every trigger emits the
    full (small, time-bounded) table of part counts, which is rolled up to
    hours and days and written over the previous snapshot.
    """
    counts = recs.groupBy(*TIME_PARTS).agg(F.count(F.lit(1)).alias("n"))

    def publish(df: DataFrame, batch_id: int) -> None:
        period_rows(df).write.mode("overwrite").parquet(path)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
