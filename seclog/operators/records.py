"""Normalisation of every feed into the common attack record.

The attack record has 19 columns plus the producer's four time parts. Times
are parsed into UTC timestamps; text is carried unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.signatures import BATCH_ORDER, NOTHING, STREAM_ORDER, classify
from ..functions.times import parse_event_time
from ..schemas import ATTACK_COLUMNS, COORDINATES, TIME_PARTS

ZERO = "0"


def _lit(v) -> Column:
    return F.lit(v)


def _record(mapping: dict[str, Column], with_parts: bool = True) -> list[Column]:
    cols = [mapping[c].alias(c) for c in ATTACK_COLUMNS]
    if with_parts:
        cols += [F.col(p) for p in TIME_PARTS]
    return cols


def _typed(mapping: dict[str, Column]) -> dict[str, Column]:
    """Enforce record types: text as string, coordinates as double."""
    out = dict(mapping)
    for c in COORDINATES:
        out[c] = out[c].cast("double")
    for c in ATTACK_COLUMNS:
        if c not in COORDINATES and c not in ("attack_time", "end_time"):
            out[c] = out[c].cast("string")
    return out


def web_record_columns(label: Column) -> dict[str, Column]:
    t = parse_event_time("collecttime")
    return _typed({
        "id": _lit(ZERO), "attack_time": t, "dst_ip": _lit(ZERO), "src_ip": F.col("srcip"),
        "attack_type": label,
        "src_country_code": F.col("srccountrycode"), "src_country": F.col("srccountry"),
        "src_city": F.col("srccity"),
        "dst_country_code": _lit(ZERO), "dst_country": _lit(ZERO), "dst_city": _lit(ZERO),
        "src_latitude": F.col("srclatitude"), "src_longitude": F.col("srclongitude"),
        "dst_latitude": _lit(0.0), "dst_longitude": _lit(0.0),
        "end_time": t, "asset_id": _lit(ZERO), "asset_name": _lit(ZERO),
        "alert_level": F.col("warnlevel"),
    })


def web_attack_records(web: DataFrame, rules=None) -> DataFrame:
    """Requests labelled by the streaming classifier, as attack records."""
    labelled = web.withColumn("_label", classify("requestpage", STREAM_ORDER, rules))
    return (labelled.filter(F.col("_label") != NOTHING)
            .select(*_record(web_record_columns(F.col("_label")))))


def web_attack_extract(web: DataFrame, rules=None) -> DataFrame:
    """Batch-order web attacks as ``(attack_type, collecttime, country_code, country_name)``.

    The country is the request's destination; the time stays unparsed text.
    """
    labelled = web.select(classify("requestpage", BATCH_ORDER, rules).alias("attack_type"),
                          "collecttime", F.col("destcountrycode").alias("country_code"),
                          F.col("destcountry").alias("country_name"))
    return labelled.filter(F.col("attack_type") != NOTHING)


def login_record_columns() -> dict[str, Column]:
    t = parse_event_time("collecttime")
    return _typed({
        "id": _lit(ZERO), "attack_time": t, "dst_ip": F.col("destip"), "src_ip": F.col("srcip"),
        "attack_type": _lit("brute_force"),
        "src_country_code": F.col("srccountrycode"), "src_country": F.col("srccountry"),
        "src_city": F.col("srccity"),
        "dst_country_code": F.col("destcountrycode"), "dst_country": F.col("destcountry"),
        "dst_city": F.col("destcity"),
        "src_latitude": F.col("srclatitude"), "src_longitude": F.col("srclongitude"),
        "dst_latitude": F.col("destlatitude"), "dst_longitude": F.col("destlongitude"),
        "end_time": t, "asset_id": _lit(ZERO), "asset_name": _lit("name"),
        "alert_level": _lit(ZERO),
    })


def alert_record_columns(attack_type: Column) -> dict[str, Column]:
    """Record of an alert whose columns already carry the record's names."""
    mapping = {c: F.col(c) for c in ATTACK_COLUMNS}
    mapping.update({
        "id": _lit(ZERO), "asset_id": _lit(ZERO), "alert_level": _lit(ZERO),
        "attack_time": parse_event_time("attack_time"), "end_time": parse_event_time("end_time"),
        "attack_type": attack_type,
    })
    return _typed(mapping)


def ids_attack_records(enriched: DataFrame) -> DataFrame:
    """Enriched IDS alerts as records typed by the taxonomy subcategory description."""
    return enriched.select(*_record(alert_record_columns(F.col("subdesc"))))


def feed_attack_records(alerts: DataFrame) -> DataFrame:
    """Virus, CVE and attachment alerts as records; nothing is filtered."""
    return alerts.select(*_record(alert_record_columns(F.col("attack_type"))))


def merge_feeds(*records: DataFrame) -> DataFrame:
    """Bag union of normalised feeds (no repeats removed)."""
    return reduce(lambda a, b: a.unionByName(b), records)


def serving_records(attacks: DataFrame) -> DataFrame:
    """Attack rows for the serving table: partition columns dropped, id set to '0'."""
    return attacks.select(*[(F.lit(ZERO) if c == "id" else F.col(c)).alias(c)
                            for c in ATTACK_COLUMNS])


def fill_coordinates(attacks: DataFrame) -> DataFrame:
    """Missing coordinates become 0.0; all four become single precision."""
    return attacks.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).cast("float").alias(c)
        if c in COORDINATES else F.col(c) for c in attacks.columns])


def relabel(df: DataFrame, labels: dict[str, str] | None = None,
            col: str = "attack_type") -> DataFrame:
    """Replace family keys by display labels (default: the warehouse's labels);
    other values pass through unchanged."""
    from itertools import chain

    from ..functions.signatures import WAREHOUSE_LABELS
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable((labels or WAREHOUSE_LABELS).items())])
    return df.withColumn(col, F.coalesce(F.element_at(mapping, F.col(col)), F.col(col)))


def typed_attacks(attacks: DataFrame) -> DataFrame:
    """Attack history stored as text, with the types of an attack record.

    Times and coordinates that cannot be read become NULL.
    """
    typed = {c: F.col(c).try_cast("double") if c in COORDINATES else F.col(c).cast("string")
             for c in ATTACK_COLUMNS}
    for c in ("attack_time", "end_time"):
        if attacks.schema[c].dataType.typeName() == "string":
            typed[c] = parse_event_time(c)
        else:
            typed[c] = F.col(c)
    return attacks.select(*_record(typed))
