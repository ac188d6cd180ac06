"""Explicit schemas of the feeds and of the attack record.

Every feed has one declared ``StructType``; nothing is inferred per batch, so
a batch in which no message carries some field still has that column (NULL).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

TIME_PARTS = ["year", "month", "day", "hour"]

# Columns of one attack record, in table order (partition columns excluded).
ATTACK_COLUMNS = [
    "id", "attack_time", "dst_ip", "src_ip", "attack_type",
    "src_country_code", "src_country", "src_city",
    "dst_country_code", "dst_country", "dst_city",
    "src_latitude", "src_longitude", "dst_latitude", "dst_longitude",
    "end_time", "asset_id", "asset_name", "alert_level",
]
COORDINATES = ["src_latitude", "src_longitude", "dst_latitude", "dst_longitude"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_FIELDS = [
    ("collecttime", S), ("requestpage", S), ("srcip", S), ("warnlevel", S),
    ("srccountrycode", S), ("srccountry", S), ("srccity", S),
    ("destcountrycode", S), ("destcountry", S),
    ("srclatitude", D), ("srclongitude", D),
    ("year", I), ("month", I), ("day", I), ("hour", I),
]
LOGIN_FIELDS = [
    ("collecttime", S), ("loginresult", S), ("srcip", S), ("destip", S), ("collectequpip", S),
    ("srccountrycode", S), ("srccountry", S), ("srccity", S),
    ("destcountrycode", S), ("destcountry", S), ("destcity", S),
    ("srclatitude", D), ("srclongitude", D), ("destlatitude", D), ("destlongitude", D),
    ("year", I), ("month", I), ("day", I), ("hour", I),
]
_ALERT_COMMON = [
    ("attack_time", S), ("end_time", S), ("src_ip", S), ("dst_ip", S), ("asset_name", S),
    ("src_country_code", S), ("src_country", S), ("src_city", S),
    ("dst_country_code", S), ("dst_country", S), ("dst_city", S),
    ("src_latitude", D), ("src_longitude", D), ("dst_latitude", D), ("dst_longitude", D),
]
IDS_FIELDS = _ALERT_COMMON + [("category", S), ("subCategory", S),
                              ("year", I), ("month", I), ("day", I), ("hour", I)]
ALERT_FIELDS = _ALERT_COMMON + [("attack_type", S),
                                ("year", I), ("month", I), ("day", I), ("hour", I)]

WEB_SCHEMA = _struct(WEB_FIELDS)
LOGIN_SCHEMA = _struct(LOGIN_FIELDS)
IDS_SCHEMA = _struct(IDS_FIELDS)
ALERT_SCHEMA = _struct(ALERT_FIELDS)

# Headerless taxonomy text file: five strings named by position.
TAXONOMY_SCHEMA = _struct([("id", S), ("category", S), ("catdesc", S),
                           ("subcategory", S), ("subdesc", S)])

# Topic name -> field list of its messages.
TOPIC_FIELDS = {
    "webmiddle": WEB_FIELDS,
    "windowslogin": LOGIN_FIELDS,
    "netstdsonline": IDS_FIELDS,
    "reportvirus": ALERT_FIELDS,
    "reportcve": ALERT_FIELDS,
    "attachmentoe": ALERT_FIELDS,
}
TOPICS = list(TOPIC_FIELDS)
ALERT_TOPICS = ["reportvirus", "reportcve", "attachmentoe"]

METRICS = [
    "vulnerability_count", "weak_password", "none_compliance", "mal_operation", "attack",
    "abnormal_volume", "ddos_volume", "business_volume", "log_count", "stringel_count",
]

# Columns of the warehouse text tables, in declared order.
REPORT_TABLES: dict[str, list[tuple[str, str]]] = {
    "attack_geo_distribution": [("id", "STRING"), ("country_code", "STRING"),
                                ("country_name", "STRING"), ("24hours_count", "BIGINT"),
                                ("7days_count", "BIGINT"), ("30day_count", "BIGINT")],
    "attack_type_stat": [("id", "STRING"), ("attack_type", "STRING"),
                         ("current_count", "BIGINT"), ("last_hour_count", "BIGINT"),
                         ("last_24hour_count", "BIGINT"), ("last_7days_count", "BIGINT"),
                         ("last_month_count", "BIGINT"), ("history_count", "BIGINT"),
                         ("cp1", "STRING"), ("cp2", "STRING"), ("cp3", "STRING")],
    "dayly_stat": [("time_day", "DATE")] + [(m, "BIGINT") for m in METRICS],
    "hourly_stat": [("time_hour", "STRING")] + [(m, "BIGINT") for m in METRICS],
    "prediction_dayly_stat": [("id", "BIGINT"), ("business_sys", "STRING"),
                              ("time_day", "DATE"), ("attack_type", "STRING"),
                              ("real_count", "BIGINT"), ("predict_count", "BIGINT")],
    "prediction_hourly_stat": [("id", "BIGINT"), ("business_sys", "STRING"),
                               ("time_hour", "TIMESTAMP"), ("attack_type", "STRING"),
                               ("real_count", "BIGINT"), ("predict_count", "BIGINT")],
    "security_info": [("id", "STRING"), ("collect_time", "STRING"), ("info_type", "STRING"),
                      ("info_content", "STRING"), ("info_url", "STRING")],
}
MIDDLE_RESULT = [("attack_type", "STRING"), ("country_code", "STRING"),
                 ("country_name", "STRING"), ("current_count", "BIGINT"),
                 ("last_hour_count", "BIGINT"), ("last_24hour_count", "BIGINT"),
                 ("last_7days_count", "BIGINT"), ("last_month_count", "BIGINT"),
                 ("history_count", "BIGINT")]
WEB_EXTRACT = [("attack_type", "STRING"), ("collecttime", "STRING"),
               ("country_code", "STRING"), ("country_name", "STRING")]
ATTACK_TABLE = ([(c, "TIMESTAMP" if c in ("attack_time", "end_time") else
                  "DOUBLE" if c in COORDINATES else "STRING") for c in ATTACK_COLUMNS]
                + [(p, "INT") for p in TIME_PARTS])
ATTACK_SCHEMA = _struct([(c, {"TIMESTAMP": T.TimestampType(), "DOUBLE": D, "STRING": S, "INT": I}[kind])
                         for c, kind in ATTACK_TABLE])
