"""Jobs that look for gaps in the signature rules and the attack taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.times import duck_time
from ..operators import discovery
from ..tables import IDS_TAXONOMY, WEB_REQUESTS, read_table
from .normalise import UNMATCHED_IDS_ALERTS_SQL, unmatched_ids_alerts
from .reporting import _BATCH_LABEL


def missing_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Request parts that attackers use but no signature covers, as candidates for new rules."""
    return discovery.missing_signatures(discovery.suspect_requests(read_table(spark, root, WEB_REQUESTS)))


def suggest_taxonomy_keys(spark: SparkSession, root: str) -> DataFrame:
    """The taxonomy key that each unmatched alert key most likely means."""
    return discovery.suggest_keys(unmatched_ids_alerts(spark, root), read_table(spark, root, IDS_TAXONOMY))


MISSING_SIGNATURES_SQL = f"""
WITH w AS (SELECT requestpage, srcip, {duck_time('collecttime')} AS t, {_BATCH_LABEL} <> 'Nothing' AS attack FROM web_requests),
r AS (SELECT requestpage, EXISTS (SELECT 1 FROM w a WHERE a.attack AND a.srcip = w.srcip AND a.t BETWEEN w.t - INTERVAL 10 MINUTE
                                  AND w.t + INTERVAL 10 MINUTE) AS suspect
      FROM w WHERE NOT coalesce(attack, false) AND requestpage <> '' AND srcip IS NOT NULL AND t IS NOT NULL),
p AS (SELECT suspect, unnest(list_distinct(list_filter(regexp_split_to_array(requestpage, '[/?&=]'), lambda x: x <> ''))) AS part FROM r),
n AS (SELECT part, count(*) FILTER (WHERE suspect)::BIGINT AS s, count(*) FILTER (WHERE NOT suspect)::BIGINT AS o FROM p GROUP BY part),
t AS (SELECT count(*) FILTER (WHERE suspect) AS ss, count(*) FILTER (WHERE NOT suspect) AS oo FROM r)
SELECT part, s AS suspect_requests, o AS ordinary_requests,
  ((s + 0.5::DOUBLE) / (ss - s + 0.5::DOUBLE)) / ((o + 0.5::DOUBLE) / (oo - o + 0.5::DOUBLE)) AS odds_ratio FROM n, t WHERE s >= 5"""

_PLAIN = r"regexp_replace(trim({}, ' '), '^0+(.)', '\1')"
SUGGEST_TAXONOMY_KEYS_SQL = f"""
WITH u AS ({UNMATCHED_IDS_ALERTS_SQL}),
k AS (SELECT DISTINCT {_PLAIN.format('category')} AS c, {_PLAIN.format('subcategory')} AS s FROM ids_taxonomy
      WHERE category IS NOT NULL AND subcategory IS NOT NULL),
d AS (SELECT u.category, u.subCategory, c, s, levenshtein({_PLAIN.format('u.category')}, c) + levenshtein({_PLAIN.format('u.subCategory')}, s) AS distance
      FROM u, k WHERE u.category IS NOT NULL AND u.subCategory IS NOT NULL),
b AS (SELECT category, subCategory, distance, count(*) AS n, min(c) AS c, min(s) AS s FROM d WHERE distance <= 1 GROUP BY category, subCategory, distance
      QUALIFY row_number() OVER (PARTITION BY category, subCategory ORDER BY distance) = 1)
SELECT u.category, u.subCategory, u.alerts, b.distance::INT AS distance, coalesce(n, 0)::BIGINT AS candidates,
  CASE WHEN n = 1 THEN c END AS likely_category, CASE WHEN n = 1 THEN s END AS likely_subcategory
FROM u LEFT JOIN b ON u.category = b.category AND u.subCategory = b.subCategory"""
