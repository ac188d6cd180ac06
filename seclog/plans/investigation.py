"""Jobs for analysts: incidents, likely break-ins and tuning of the brute-force rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incidents, records
from ..session import run_dir
from ..tables import LABELLED_ALERTS, LOGIN_EVENTS, WEB_REQUESTS, read_table
from . import normalise


def attack_incidents(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each source's attacks from all feeds, grouped into incidents between quiet times.

    The counts per time slot are written to the shared scratch folder, so that the
    requests are classified once.
    """
    feeds = {
        "web": records.web_attack_records(read_table(spark, root, WEB_REQUESTS)),
        "login": normalise.login_brute_force_records(spark, root),
        "ids": normalise.ids_attack_records(spark, root),
        "alerts": records.feed_attack_records(read_table(spark, root, LABELLED_ALERTS)),
    }
    attacks = reduce(DataFrame.unionByName, [
        df.select("src_ip", "attack_time", "attack_type", "dst_ip", F.lit(feed).alias("feed"))
        for feed, df in feeds.items()])
    path = f"{run_dir(spark, 'incidents')}/slots"
    incidents.incident_slots(attacks, gap_seconds).write.parquet(path)
    return incidents.incidents(spark.read.parquet(path), gap_seconds)


def logins_after_brute_force(spark: SparkSession, root: str) -> DataFrame:
    """Hosts that a brute-forcing address later logged in to: the likely break-ins."""
    return incidents.logins_after_brute_force(read_table(spark, root, LOGIN_EVENTS))


def near_miss_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Login bursts that the exact-time rule misses, for several thresholds and windows."""
    return incidents.near_miss_sweep(read_table(spark, root, LOGIN_EVENTS), [2, 3, 4, 5], [10, 60, 300])


# ---- reference SQL (DuckDB) ---------------------------------------------

def _incidents_sql() -> str:
    from .detection import WEB_ATTACK_RECORDS_SQL
    feeds = {"web": WEB_ATTACK_RECORDS_SQL, "login": normalise.LOGIN_BRUTE_FORCE_RECORDS_SQL,
             "ids": normalise.IDS_ATTACK_RECORDS_SQL, "alerts": normalise.LABELLED_ATTACK_RECORDS_SQL}
    every = " UNION ALL ".join(f"SELECT src_ip, attack_time, attack_type, dst_ip, '{f}' AS feed FROM ({q})"
                               for f, q in feeds.items())
    return f"""
WITH a AS (SELECT * FROM ({every}) WHERE src_ip IS NOT NULL AND attack_time IS NOT NULL),
b AS (SELECT *, coalesce(attack_time - lag(attack_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
      FROM a WINDOW w AS (PARTITION BY src_ip ORDER BY attack_time)),
c AS (SELECT *, sum(opens::INT) OVER (PARTITION BY src_ip ORDER BY attack_time
                                      RANGE UNBOUNDED PRECEDING) AS incident FROM b)
SELECT src_ip, min(attack_time) AS started, max(attack_time) AS ended, count(*)::BIGINT AS attacks,
  count(DISTINCT attack_type)::BIGINT AS attack_types,
  count(DISTINCT dst_ip) FILTER (WHERE dst_ip <> '0')::BIGINT AS targets, count(DISTINCT feed)::BIGINT AS feeds
FROM c GROUP BY src_ip, incident"""


ATTACK_INCIDENTS_SQL = _incidents_sql()

_TIME = normalise.duck_time("collecttime")
LOGINS_AFTER_BRUTE_FORCE_SQL = f"""
WITH l AS (SELECT *, {_TIME} AS t, coalesce(loginresult IN ('4624', 'success'), false) AS ok FROM login_events
           WHERE {_TIME} IS NOT NULL AND srcip IS NOT NULL AND destip IS NOT NULL),
a AS (SELECT srcip, destip, t FROM l WHERE NOT ok
      GROUP BY t, {', '.join(incidents.OFFLINE_KEYS)} HAVING count(*) > 2),
f AS (SELECT srcip, destip, min(t) AS first_attack FROM a GROUP BY ALL),
s AS (SELECT f.srcip, f.destip, first_attack, min(t) AS first_success, count(*)::BIGINT AS successes
      FROM f JOIN l ON l.srcip = f.srcip AND l.destip = f.destip AND ok AND t > first_attack GROUP BY ALL)
SELECT srcip AS src_ip, destip AS dst_ip, first_attack, first_success,
  (SELECT count(*) FROM a WHERE a.srcip = s.srcip AND a.destip = s.destip AND a.t < s.first_success)::BIGINT AS attacks,
  successes
FROM s"""
