"""Brute-force login detection by repetition.

A login attempt that appears more than ``threshold`` times with identical
fields is one brute-force record. The grouping is a plain hash aggregate:
partial counts are combined on the map side before the shuffle, so even an
attacking address that holds a third of all rows reaches each reducer as at
most one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_event_time
from ..schemas import TIME_PARTS
from .records import _record, login_record_columns

# Fields that identify one repeated login attempt in an archive.
OFFLINE_KEYS = [
    "loginresult", "collecttime", "srcip", "destip", "collectequpip",
    "srccountrycode", "srccountry", "srccity", "srclatitude", "srclongitude",
    "destcountrycode", "destcountry", "destcity", "destlatitude", "destlongitude",
]
# A streamed batch also keys on the producer's time parts.
STREAM_KEYS = OFFLINE_KEYS + TIME_PARTS

DEFAULT_THRESHOLD = 2


def _repeated(logins: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    return (logins.groupBy(*keys).agg(F.count(F.lit(1)).alias("_attempts"))
            .filter(F.col("_attempts") > threshold))


def brute_force_records(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One attack record per group of identical logins (all 19 fields) seen more
    than ``threshold`` times. Time parts are kept."""
    return _repeated(logins, STREAM_KEYS, threshold).select(
        *_record(login_record_columns(), with_parts=True))


def brute_force_offline(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """As :func:`brute_force_records` over an archive, ignoring the time parts;
    records carry no partition columns."""
    return _repeated(logins, OFFLINE_KEYS, threshold).select(
        *_record(login_record_columns(), with_parts=False))


def brute_force_by_target(records: DataFrame) -> DataFrame:
    """Brute-force records per targeted host, with the number of distinct sources."""
    return (records.groupBy("dst_ip")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("src_ip").alias("sources")))


# Login fields that identify an attempt apart from its time.
ATTEMPT_KEYS = [k for k in OFFLINE_KEYS if k != "collecttime"]


def near_misses(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Bursts the exact-time rule misses.

    Attempts agree in every login field except the time. Those of the 60 seconds
    from an attempt on are a near miss when there are more than ``threshold`` of
    them while no exact-second group among them (same raw time text) has so many.
    Each UTC minute in which such bursts start gives one row, with the largest.
    Identical attempts are combined map-side first, so a hot attacking address
    brings at most one row per second and login to the window.
    """
    t = parse_event_time("collecttime")
    by_second = (logins.select(*ATTEMPT_KEYS, "collecttime", F.unix_seconds(t).alias("_s"))
                 .filter(F.col("_s").isNotNull())
                 .groupBy(*ATTEMPT_KEYS, "_s", "collecttime")
                 .agg(F.count(F.lit(1)).alias("_n")))
    minute = Window.partitionBy(*ATTEMPT_KEYS).orderBy("_s").rangeBetween(0, 59)
    bursts = by_second.select(
        *ATTEMPT_KEYS, F.date_trunc("minute", F.timestamp_seconds("_s")).alias("minute"),
        F.struct(F.sum("_n").over(minute).alias("attempts"),
                 F.count(F.lit(1)).over(minute).alias("distinct_seconds")).alias("_burst"),
        F.max("_n").over(minute).alias("_peak"))
    by_minute = (bursts.filter((F.col("_burst.attempts") > threshold) & (F.col("_peak") <= threshold))
                 .groupBy(*ATTEMPT_KEYS, "minute").agg(F.max("_burst").alias("_burst"))
                 .select("*", "_burst.attempts", "_burst.distinct_seconds"))
    return by_minute.select(F.col("srcip").alias("src_ip"), F.col("destip").alias("dst_ip"),
                            "loginresult", "minute", "attempts", "distinct_seconds")
