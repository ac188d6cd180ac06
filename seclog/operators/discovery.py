"""Finds what the signature rules and the attack taxonomy lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.signatures import BATCH_ORDER, NOTHING, classify
from ..functions.times import parse_event_time

#: A request this many seconds from an attack of the same source is suspect.
NEAR = 600
#: Suspect requests that a part must occur in.
LEAST_REQUESTS = 5


def suspect_requests(web: DataFrame, near: int = NEAR, rules=None) -> DataFrame:
    """``requestpage`` of requests that no signature covers, and whether an attack from the same source is near.

    Attacks are reduced to the first and last of each source and time slot. A slot is as long as
    ``near``, so a request needs only its own slot and the two beside it, however busy the source.
    """
    requests = web.select("requestpage", "srcip", F.unix_seconds(parse_event_time("collecttime")).alias("second"),
                          (classify("requestpage", BATCH_ORDER, rules) != NOTHING).alias("attack"))
    requests = requests.where("srcip is not null and second is not null").withColumn("slot", F.floor(F.col("second") / near))
    attacks = requests.where("attack").groupBy("srcip", "slot").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    around = (attacks.select("srcip", "first", "last", F.col("slot").alias("attack_slot"),
                             F.explode(F.array(*(F.col("slot") + i for i in (-1, 0, 1)))).alias("slot"))
              .groupBy("srcip", "slot").agg(
                  F.max(F.when(F.col("attack_slot") <= F.col("slot"), F.col("last"))).alias("before"),
                  F.min(F.when(F.col("attack_slot") >= F.col("slot"), F.col("first"))).alias("after")))
    same_slot = F.col("before") >= F.col("slot") * near
    suspect = same_slot | (F.col("before") >= F.col("second") - near) | (F.col("after") <= F.col("second") + near)
    return (requests.where("NOT attack AND requestpage <> ''").join(around, ["srcip", "slot"], "left")
            .select("requestpage", F.coalesce(suspect, F.lit(False)).alias("suspect")))


def missing_signatures(requests: DataFrame, least: int = LEAST_REQUESTS) -> DataFrame:
    """Request parts by how much more often they occur in suspect requests than in ordinary ones.

    ``requests`` is output of :func:`suspect_requests`. Parts lie between ``/``, ``?``, ``&`` and ``=``,
    and count once for each request. The odds ratio has half a request added everywhere, so
    rare parts don't come out as infinite.
    """
    parts = F.array_distinct(F.filter(F.split("requestpage", "[/?&=]"), lambda part: part != ""))
    suspect, ordinary = F.count_if("suspect"), F.count_if(~F.col("suspect"))
    counts = (requests.select("suspect", F.explode(parts).alias("part")).groupBy("part")
              .agg(suspect.alias("suspect_requests"), ordinary.alias("ordinary_requests")).where(F.col("suspect_requests") >= least))
    totals = requests.agg(F.struct(suspect.alias("suspect"), ordinary.alias("ordinary"))).scalar()
    odds = lambda n, total: (n + 0.5) / (total - n + 0.5)
    ratio = (odds(F.col("suspect_requests"), totals.getField("suspect")) / odds(F.col("ordinary_requests"), totals.getField("ordinary")))
    return counts.withColumn("odds_ratio", ratio)


def _plain(code: str) -> Column:
    """A code without outer spaces and leading zeros."""
    return F.regexp_replace(F.trim(code), "(?s)^0+(?=.)", "")


def _near_forms(code: str, other: str, kind: str) -> Column:
    """A pair of codes with each single character of ``code`` left out."""
    cut = F.expr(f"transform(sequence(1, greatest(length({code}), 1)), i -> concat(left({code}, i - 1), substring({code}, i + 1)))")
    return F.transform(cut, lambda form: F.struct(F.lit(kind).alias("kind"), form.alias("one"), F.col(other).alias("two")))


def _forms(pairs: DataFrame) -> DataFrame:
    """Two pairs of codes no more than one edit apart have a form in common, so they can be joined on it."""
    own = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), F.col(a).alias("one"), F.col(b).alias("two"))
    every = F.array_distinct(F.concat(F.array(own("category", "c", "s"), own("subcategory", "s", "c")),
                                      _near_forms("c", "s", "category"), _near_forms("s", "c", "subcategory")))
    return pairs.withColumn("form", F.explode(every))


def suggest_keys(unmatched: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The taxonomy key that each unmatched alert key most likely means.

    Keys are compared without padding, and may differ by one inserted, missing or other
    character. ``unmatched`` has ``category``, ``subCategory`` and ``alerts``. Several equally
    close keys are counted in ``candidates``, and none of them is suggested.
    """
    asked = unmatched.select("category", "subCategory", _plain("category").alias("c"), _plain("subCategory").alias("s"))
    known = taxonomy.select(_plain("category").alias("c"), _plain("subcategory").alias("s")).where("c is not null and s is not null").distinct()
    known = _forms(known).select("form", F.col("c").alias("known_c"), F.col("s").alias("known_s"))
    distance = F.levenshtein("c", "known_c") + F.levenshtein("s", "known_s")
    near = (_forms(asked.where("c is not null and s is not null")).join(known, "form")
            .select("category", "subCategory", "known_c", "known_s", distance.alias("distance")).where("distance <= 1").distinct()
            .groupBy("category", "subCategory", "distance")
            .agg(F.count("*").alias("candidates"), F.min("known_c").alias("known_c"), F.min("known_s").alias("known_s"))
            .groupBy("category", "subCategory").agg(F.min(F.struct("distance", "candidates", "known_c", "known_s")).alias("best")))
    sure = F.col("best.candidates") == 1
    return unmatched.join(near, ["category", "subCategory"], "left").select(
        "category", "subCategory", "alerts", "best.distance", F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(sure, F.col("best.known_c")).alias("likely_category"), F.when(sure, F.col("best.known_s")).alias("likely_subcategory"))
