"""Session SQL functions for analysts who classify logs in SQL.

The functions are SQL-bodied temporary functions: their bodies are inlined
into the calling query's plan as ordinary expressions, so they run in the JVM
with code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .signatures import STREAM_ORDER, classify_sql, family_sql

# SQL function name -> signature family it tests.
FAMILY_FILTERS = {
    "sql_attack_filter": "sql_injection",
    "command_attack_filter": "command_exec",
    "package_attack_filter": "file_inclusion",
    "pathscan_attack_filter": "path_scan",
    "struts_attack_filter": "struts2",
    "vague_attack_filter": "fuzzing",
    "xss_attack_filter": "xss",
}


def register_classifier(spark: SparkSession, name: str = "attack", rules=None) -> None:
    """``name(text)`` returns the streaming-precedence family key or 'Nothing'."""
    body = classify_sql("text", STREAM_ORDER, "spark", rules)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
              f"RETURN {body}")


def register_family_filters(spark: SparkSession, rules=None) -> None:
    """Seven functions, each returning its family key on a match, else 'Nothing'."""
    for fn, family in FAMILY_FILTERS.items():
        body = f"CASE WHEN {family_sql('text', family, 'spark', rules)} THEN '{family}' ELSE 'Nothing' END"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}(text STRING) RETURNS STRING "
                  f"RETURN {body}")
