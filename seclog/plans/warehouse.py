"""Jobs that write: warehouse tables, hour folders, report refresh, serving exports.

Each job writes its outputs and returns what it wrote, read back from storage
(so the returned DataFrame does not re-run the job's lineage). Output
locations are parameters; when omitted, a new folder under the session's
shared scratch folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import ntz_to_utc
from ..operators import bruteforce, forecast, records, reports
from ..schemas import ATTACK_COLUMNS, ATTACK_TABLE, MIDDLE_RESULT, REPORT_TABLES, TIME_PARTS, WEB_EXTRACT
from ..session import run_dir
from ..sinks.serving import FileServingStore, counter_deltas
from ..sinks.batches import one_of
from ..sinks.tables import (append_attacks, append_hour_directory, attack_table, read_attacks, read_taxonomy,
                            replace_hours, save_taxonomy)
from ..sources.files import FIELD_SEP, NULL_TEXT, scan_delimited, write_delimited
from ..tables import (ATTACK_LIST, DAY_METRICS, HOUR_METRICS, IDS_TAXONOMY, LOGIN_EVENTS,
                      WEB_REQUESTS, read_table)
from .normalise import ALL_ATTACK_RECORDS_SQL, all_attack_records
from .reporting import EVENTS_SQL, _AS_OF_BOTH, _horizons_sql, default_as_of

_SQL_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
              "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(), "DOUBLE": T.DoubleType()}

# Text report tables: name -> columns (the five reports plus the horizon table).
TEXT_TABLES = dict(REPORT_TABLES, middle_result=MIDDLE_RESULT)


def text_schema(table: str) -> T.StructType:
    """Column names and types of a text report table."""
    return T.StructType([T.StructField(n, _SQL_TYPES[t], True) for n, t in TEXT_TABLES[table]])


def _ddl(cols: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in cols)


def create_report_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Declare the warehouse tables at ``location`` if they are absent.

    Report tables are views of U+0001 delimited text with ``\\N`` for NULL; the web
    extract is Parquet; the attack table is a view of Parquet files in a folder for each
    batch, partitioned by year, month, day and hour. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, cols in TEXT_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}_lines` (value STRING) USING text "
                  f"LOCATION '{location}/{table}'")
        fields = ", ".join(f"try_cast(nullif(get(split(value, '{FIELD_SEP}', -1), {i}), r'{NULL_TEXT}') AS {kind}) "
                           f"AS `{name}`" for i, (name, kind) in enumerate(cols))
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS SELECT {fields} "
                  f"FROM `{database}`.`{table}_lines`")
        names.append(f"{database}.{table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.web_middle_attack ({_ddl(WEB_EXTRACT)}) "
              f"USING parquet LOCATION '{location}/web_middle_attack'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.attack_batches ({_ddl(ATTACK_TABLE)}, batch STRING) "
              f"USING parquet PARTITIONED BY (batch, year, month, day, hour) "
              f"LOCATION '{location}/attack_list'")
    show_attacks(spark, database, location)
    return names + [f"{database}.web_middle_attack", f"{database}.attack_list"]


def show_attacks(spark: SparkSession, database: str, location: str) -> None:
    """Bring the catalog's ``attack_list`` up to date with the attack table at ``location``."""
    table = attack_table(spark, f"{location}/attack_list")
    batches = table.batches()
    if batches:
        spark.sql(f"MSCK REPAIR TABLE `{database}`.attack_batches")
    columns = ", ".join(f"`{name}`" for name, _ in ATTACK_TABLE)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.attack_list AS SELECT {columns} FROM `{database}`.attack_batches "
              f"WHERE {one_of('batch', batches)} AND NOT ({table.skipped()})")


def _overwrite_text(spark: SparkSession, df: DataFrame, database: str, location: str,
                    table: str) -> DataFrame:
    cols = [n for n, _ in TEXT_TABLES[table]]
    write_delimited(df.select(*[F.col(f"`{c}`") for c in cols]), f"{location}/{table}")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}_lines`")
    return scan_delimited(spark, f"{location}/{table}", text_schema(table))


def refresh_reports(spark: SparkSession, root: str, as_of=None, database: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Rebuild the web extract and the horizon, geography, type, hourly and daily reports.

    The web extract is written first and the reports read it back, so the
    classifier runs once. Horizon counts are computed once and the geography
    and type reports are rolled up from them. Every table is overwritten, so a
    rerun with the same inputs changes nothing. Returns the type report.
    """
    location = location or run_dir(spark, "reports")
    database = database or f"seclog_reports_{uuid.uuid4().hex[:12]}"
    create_report_tables(spark, database, location)
    a = reports.resolve_as_of(spark, as_of if as_of is not None else default_as_of(spark, root))
    extract_path = f"{location}/web_middle_attack"
    records.web_attack_extract(read_table(spark, root, WEB_REQUESTS)).write.mode(
        "overwrite").parquet(extract_path)
    spark.sql(f"REFRESH TABLE `{database}`.web_middle_attack")
    events = reports.report_events(read_table(spark, root, ATTACK_LIST),
                                   spark.read.parquet(extract_path))
    return write_reports(spark, events, a, database, location)


def write_reports(spark: SparkSession, events: DataFrame, a: str | None, database: str,
                  location: str) -> DataFrame:
    """Overwrite the horizon, geography, type, hourly and daily reports; return the type report."""
    def horizon_family() -> DataFrame:
        horizons = _overwrite_text(spark, reports.horizon_counts(events, a), database, location,
                                   "middle_result")
        _overwrite_text(spark, reports.geo_from_horizons(horizons, a), database, location,
                        "attack_geo_distribution")
        return _overwrite_text(spark, reports.type_from_horizons(horizons, a), database,
                               location, "attack_type_stat")

    # The hourly and daily reports do not depend on the horizon table; the
    # three chains run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        type_job = pool.submit(horizon_family)
        others = [pool.submit(_overwrite_text, spark, reports.hourly_report(events, a), database,
                              location, "hourly_stat"),
                  pool.submit(_overwrite_text, spark, reports.daily_report(events), database,
                              location, "dayly_stat")]
        for job in others:
            job.result()
        return type_job.result()


def _run_hour(run_time: dt.datetime | None) -> tuple[int, int, int, int]:
    t = run_time or dt.datetime.now(dt.timezone.utc)
    return t.year, t.month, t.day, t.hour


def offline_login_brute_force(spark: SparkSession, root: str, roots: list[str] | None = None,
                              run_time: dt.datetime | None = None,
                              serving=None) -> DataFrame:
    """Detect brute force in archived logins; append the records under
    ``root/Y/M/D/H/`` of the run time for each distinct output root, and to the
    serving attack table. Returns the records read back from the first root."""
    recs = bruteforce.brute_force_offline(read_table(spark, root, LOGIN_EVENTS))
    base = None
    if not roots or serving is None:
        base = run_dir(spark, "offline_login")
    roots = roots or [f"{base}/attacks"]
    serving = serving or FileServingStore(spark, f"{base}/serving")
    # Computed once, written twice: persisted (recomputable if an executor is lost).
    recs = recs.persist()
    try:
        written = append_hour_directory(recs, roots, *_run_hour(run_time))
        serving.append(recs, "attack_list")
    finally:
        recs.unpersist()
    return spark.read.parquet(written[0])


def load_ids_taxonomy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the taxonomy to a table partitioned by category and subcategory; read it back."""
    tax = read_table(spark, root, IDS_TAXONOMY).select("id", "category", "catdesc",
                                                       "subcategory", "subdesc")
    path = target or f"{run_dir(spark, 'taxonomy')}/typetable"
    save_taxonomy(tax, path)
    return read_taxonomy(spark, path)


def append_attack_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append attack rows partitioned by their own time parts; count rows per
    partition read back."""
    path = target or f"{run_dir(spark, 'attack_partitions')}/attack_list"
    rows = read_table(spark, root, ATTACK_LIST)
    append_attacks(rows, path)
    back = read_attacks(spark, path, rows.schema)
    return (back.groupBy(*[F.col(p).cast("int").alias(p) for p in TIME_PARTS])
            .agg(F.count(F.lit(1)).alias("rows")))


def backfill_attack_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run detection again over the archived feeds and replace the hours that they cover.

    An hour (as rows name it) with a new record gets all its new records and loses its
    old rows; the files of other hours are not touched. A ``target`` that is no attack table yet starts
    with the attack history. Returns the number of attacks of each hour and type in
    the table, and whether the hour was replaced.
    """
    table = attack_table(spark, target or f"{run_dir(spark, 'backfill')}/attack_list")
    if not table.batches():
        append_attacks(records.typed_attacks(read_table(spark, root, ATTACK_LIST)), table.path, "history")
    replace_hours(table, all_attack_records(spark, root))
    rows = table.read()
    new = F.col("batch") == table.replacements()[-1]["batch"]
    return (rows.groupBy(*TIME_PARTS, "attack_type")
            .agg(F.count("*").alias("attacks"), F.bool_or(new).alias("replaced")))


def latest_hour_parts(attacks: DataFrame) -> tuple[int, int, int, int] | None:
    """The latest (year, month, day, hour) partition value present."""
    top = (attacks.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                          & F.col("day").isNotNull() & F.col("hour").isNotNull())
           .agg(F.max(F.struct(*TIME_PARTS)).alias("p")).first()["p"])
    return None if top is None else tuple(top)


def scan_attack_hour(spark: SparkSession, root: str, year: int | None = None,
                     month: int | None = None, day: int | None = None,
                     hour: int | None = None) -> DataFrame:
    """Rows of one (year, month, day, hour) partition; parts that are not given
    are those of the latest partition that has the given ones.

    On a table partitioned by those columns the equality filter prunes the
    scan to that one folder.
    """
    attacks = read_table(spark, root, ATTACK_LIST)
    given = {p: v for p, v in zip(TIME_PARTS, (year, month, day, hour)) if v is not None}
    if len(given) < len(TIME_PARTS):
        within = attacks
        for part, value in given.items():
            within = within.filter(F.col(part) == value)
        year, month, day, hour = latest_hour_parts(within) or (0, 0, 0, 0)
    return attacks.filter((F.col("year") == year) & (F.col("month") == month)
                          & (F.col("day") == day) & (F.col("hour") == hour))


def read_attack_hour(spark: SparkSession, path: str, year: int, month: int, day: int,
                     hour: int) -> DataFrame:
    """One hour of a warehouse attack table partitioned by year, month, day and
    hour (e.g. written by :func:`append_attack_partitions` or the ingest); only
    that hour's folders are listed and read."""
    return read_attacks(spark, path).filter(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
        & (F.col("hour") == hour))


def report_text_round_trip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the attack rows as delimited report text and read them back."""
    rows = read_table(spark, root, ATTACK_LIST).select(*ATTACK_COLUMNS)
    path = target or f"{run_dir(spark, 'report_text')}/attack_list"
    write_delimited(rows, path)
    return scan_delimited(spark, path, rows.schema)


def export_attacks_to_serving(spark: SparkSession, root: str, serving=None) -> DataFrame:
    """Copy the attack table unchanged into the serving attack table; read it back."""
    serving = serving or FileServingStore(spark, f"{run_dir(spark, 'serving')}")
    serving.append(read_table(spark, root, ATTACK_LIST), "attack_list")
    return serving.read("attack_list")


def export_reports_to_serving(spark: SparkSession, root: str, serving=None, as_of=None) -> DataFrame:
    """Rebuild the text reports and forecasts, then export the six delimited
    report tables to the serving store. Returns (table, rows) as read back."""
    location = run_dir(spark, "export_reports")
    refresh_reports(spark, root, as_of=as_of, location=location)
    hourly = read_table(spark, root, HOUR_METRICS).withColumn("time_hour", ntz_to_utc("time_hour"))
    write_delimited(forecast.metric_forecasts(hourly, ["business_sys"], "time_hour"),
                    f"{location}/prediction_hourly_stat")
    write_delimited(forecast.metric_forecasts(read_table(spark, root, DAY_METRICS),
                                              ["business_sys"], "time_day"),
                    f"{location}/prediction_dayly_stat")
    serving = serving or FileServingStore(spark, f"{location}/serving")
    exported = ["attack_geo_distribution", "attack_type_stat", "dayly_stat", "hourly_stat",
                "prediction_dayly_stat", "prediction_hourly_stat"]
    counts = []
    for table in exported:
        serving.append(scan_delimited(spark, f"{location}/{table}", text_schema(table)),
                       table)
        counts.append(serving.read(table).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def upsert_hourly_counters(spark: SparkSession, root: str, system: str | None = None,
                           batch_id: str = "attack_list", serving: FileServingStore | None = None,
                           ) -> DataFrame:
    """Merge the attack table's per-hour and per-day counts into one business
    system's serving counters (both grains in one commit, batch id recorded);
    return the hourly counters after the merge. The system defaults to the
    first one by name."""
    hourly = read_table(spark, root, HOUR_METRICS).withColumn("time_hour", ntz_to_utc("time_hour"))
    daily = read_table(spark, root, DAY_METRICS)
    if serving is None:
        serving = FileServingStore(spark, run_dir(spark, "counters"))
        serving.init_counters(hourly, daily)
    if system is None:
        system = hourly.agg(F.min("business_sys")).first()[0]
    h_delta, d_delta = counter_deltas(read_table(spark, root, ATTACK_LIST))
    serving.apply_batch(h_delta, d_delta, system, batch_id)
    return serving.counters()[0]


# ---- reference SQL (DuckDB) ---------------------------------------------

REFRESH_REPORTS_SQL = f"""
SELECT epoch({_AS_OF_BOTH})::BIGINT::VARCHAR AS id, attack_type, {_horizons_sql(_AS_OF_BOTH)},
  '0' AS cp1, '0' AS cp2, '0' AS cp3
FROM ({EVENTS_SQL}) GROUP BY attack_type"""

LOAD_IDS_TAXONOMY_SQL = "SELECT id, catdesc, subdesc, category, subcategory FROM ids_taxonomy"

APPEND_ATTACK_PARTITIONS_SQL = """
SELECT year, month, day, hour, count(*)::BIGINT AS rows FROM attack_list GROUP BY ALL"""

BACKFILL_ATTACK_PARTITIONS_SQL = f"""
WITH new AS ({ALL_ATTACK_RECORDS_SQL}), hours AS (SELECT DISTINCT year, month, day, hour FROM new)
SELECT year, month, day, hour, attack_type, count(*)::BIGINT AS attacks, true AS replaced FROM new GROUP BY ALL
UNION ALL
SELECT year, month, day, hour, attack_type, count(*)::BIGINT, false FROM attack_list a
WHERE NOT EXISTS (SELECT 1 FROM hours h WHERE h.year IS NOT DISTINCT FROM a.year AND h.month IS NOT DISTINCT FROM a.month
                  AND h.day IS NOT DISTINCT FROM a.day AND h.hour IS NOT DISTINCT FROM a.hour) GROUP BY ALL"""

SCAN_ATTACK_HOUR_SQL = """
SELECT a.* FROM attack_list a JOIN (
  SELECT year, month, day, hour FROM attack_list
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
  ORDER BY year DESC, month DESC, day DESC, hour DESC LIMIT 1) p
ON a.year = p.year AND a.month = p.month AND a.day = p.day AND a.hour = p.hour"""

REPORT_TEXT_ROUND_TRIP_SQL = f"SELECT {', '.join(ATTACK_COLUMNS)} FROM attack_list"
EXPORT_ATTACKS_TO_SERVING_SQL = "SELECT * FROM attack_list"

_METRIC_COLS = ", ".join(f"h.{m}" for m in
                         ["vulnerability_count", "weak_password", "none_compliance",
                          "mal_operation"])
_TAIL_COLS = ", ".join(f"h.{m}" for m in ["abnormal_volume", "ddos_volume", "business_volume",
                                          "log_count", "stringel_count"])
UPSERT_HOURLY_COUNTERS_SQL = f"""
WITH d AS (
  SELECT t AS time_hour, count(*) AS delta FROM (
    SELECT CASE WHEN hour BETWEEN 0 AND 23 AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
                     AND day >= 1
                THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP)
           END AS t FROM attack_list) WHERE t IS NOT NULL GROUP BY t),
s AS (SELECT min(business_sys) AS sys FROM hour_metrics),
ds AS (SELECT * FROM d, s)
SELECT coalesce(h.business_sys, ds.sys) AS business_sys, coalesce(h.time_hour, ds.time_hour) AS time_hour,
  {_METRIC_COLS},
  CASE WHEN ds.delta IS NULL THEN h.attack WHEN h.business_sys IS NULL THEN ds.delta
       ELSE coalesce(h.attack, 0) + ds.delta END::BIGINT AS attack,
  {_TAIL_COLS}
FROM hour_metrics h FULL OUTER JOIN ds ON h.business_sys = ds.sys AND h.time_hour = ds.time_hour"""
