"""Jobs over the raw message log: topic reads, decoding, quarantine, re-delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ..functions.times import ntz_to_utc
from ..schemas import ALERT_FIELDS, IDS_FIELDS, LOGIN_FIELDS, TOPICS, WEB_FIELDS
from ..session import run_dir
from ..sources import messages
from ..tables import FEED_MESSAGES, read_table


def _log(spark, root) -> DataFrame:
    return utc_arrival(read_table(spark, root, FEED_MESSAGES))


def utc_arrival(log: DataFrame) -> DataFrame:
    """Arrival times stored without a zone are UTC instants."""
    if isinstance(log.schema["ts"].dataType, T.TimestampNTZType):
        return log.withColumn("ts", ntz_to_utc("ts"))
    return log


def read_feed_topics(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Messages of the chosen topics (default all six), values as text."""
    return messages.read_feed_topics(_log(spark, root), topics)


def decode_web_messages(spark: SparkSession, root: str) -> DataFrame:
    """Web-request messages decoded into typed rows."""
    return messages.decode_web(_log(spark, root))


def decode_login_messages(spark: SparkSession, root: str) -> DataFrame:
    """Login messages decoded into typed rows."""
    return messages.decode_logins(_log(spark, root))


def decode_ids_messages(spark: SparkSession, root: str) -> DataFrame:
    """IDS alert messages decoded into typed rows (both subcategory spellings)."""
    return messages.decode_ids(_log(spark, root))


def decode_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Virus, CVE and attachment messages decoded into typed rows."""
    return messages.decode_alerts(_log(spark, root))


def quarantine_malformed_messages(spark: SparkSession, root: str,
                                  target: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the reason, written to a quarantine
    table at ``target`` (a new folder of the run when not given) and read back."""
    bad = messages.quarantine(_log(spark, root))
    path = target or f"{run_dir(spark, 'quarantine')}/quarantine"
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, distinct values and extra copies of re-sent values."""
    return (_log(spark, root).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
                 F.count("value").alias("_valued"))
            .select("topic", "messages", "distinct_values",
                    (F.col("_valued") - F.col("distinct_values")).alias("extra_copies")))


# ---- reference SQL (DuckDB) ---------------------------------------------

_TOPIC_LIST = ", ".join(f"'{t}'" for t in TOPICS)
_OBJECT = "(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"


def _field(name: str, dtype) -> str:
    raw = f"(value->>'{name}')"
    kind = dtype.simpleString()
    if kind == "int":
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN try_cast({raw} AS INTEGER) END"
    if kind == "double":
        return (f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
                f"THEN try_cast({raw} AS DOUBLE) END")
    return raw


def _decode_sql(topic_filter: str, fields, lead: str = "msg_id", alt=None) -> str:
    cols = []
    for n, t in fields:
        expr = _field(n, t)
        if alt and n in alt:
            expr = f"coalesce({expr}, {_field(alt[n], t)})"
        cols.append(f"{expr} AS {n}")
    return (f"SELECT {lead}, {', '.join(cols)} FROM feed_messages "
            f"WHERE {topic_filter} AND value IS NOT NULL AND {_OBJECT}")


READ_FEED_TOPICS_SQL = f"SELECT msg_id, topic, value FROM feed_messages WHERE topic IN ({_TOPIC_LIST})"
DECODE_WEB_MESSAGES_SQL = _decode_sql("topic = 'webmiddle'", WEB_FIELDS)
DECODE_LOGIN_MESSAGES_SQL = _decode_sql("topic = 'windowslogin'", LOGIN_FIELDS)
DECODE_IDS_MESSAGES_SQL = _decode_sql("topic = 'netstdsonline'", IDS_FIELDS,
                                      alt={"subCategory": "subcategory"})
DECODE_ALERT_MESSAGES_SQL = _decode_sql(
    "topic IN ('reportvirus', 'reportcve', 'attachmentoe')", ALERT_FIELDS, "msg_id, topic AS feed")

QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
SELECT * FROM (
  SELECT msg_id, topic, ts, value,
    CASE WHEN topic NOT IN ({_TOPIC_LIST}) THEN 'topic'
         WHEN value IS NULL THEN 'null'
         WHEN regexp_full_match(value, '\\s*') THEN 'empty'
         WHEN NOT {_OBJECT} THEN 'malformed' END AS reason
  FROM feed_messages) WHERE reason IS NOT NULL"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, count(*)::BIGINT AS messages, count(DISTINCT value)::BIGINT AS distinct_values,
  (count(value) - count(DISTINCT value))::BIGINT AS extra_copies
FROM feed_messages GROUP BY topic"""
