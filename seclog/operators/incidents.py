"""Incidents: attacks grouped over time, and what followed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_event_time
from .bruteforce import ATTEMPT_KEYS, DEFAULT_THRESHOLD, OFFLINE_KEYS

# Login results that mean the attempt got in.
SUCCESS = ["4624", "success"]


def incident_slots(attacks: DataFrame, gap_seconds: int) -> DataFrame:
    """Attacks counted per source and time slot, type, target and feed.

    A slot is as long as the gap, so the attacks of one source in one slot always
    belong together. ``attacks`` has ``src_ip``, ``attack_time``, ``attack_type``,
    ``dst_ip`` and ``feed``; rows without a source or time are left out.
    """
    if gap_seconds < 1:
        raise ValueError(f"the gap must be at least one second, not {gap_seconds}")
    second = F.unix_seconds("attack_time")
    return (attacks.where("src_ip is not null and attack_time is not null")
            .groupBy("src_ip", F.floor(second / gap_seconds).alias("slot"), "attack_type", "dst_ip", "feed")
            .agg(F.count(F.lit(1)).alias("n"), F.min(second).alias("first"), F.max(second).alias("last")))


def incidents(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per incident: a source's attacks without a silence of ``gap_seconds``.

    ``slots`` comes from :func:`incident_slots` with the same gap. The ordered step
    sees one row per source and slot, so its size follows the time covered and not
    the number of attacks of a busy source. The join with its result needs each slot's
    rows together. Incidents within one slot are counted right there; only longer ones
    are shuffled again.
    """
    by_time = Window.partitionBy("src_ip").orderBy("slot")
    opens = F.col("opens").isNotNull()
    starts = (slots.groupBy("src_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("before", F.lag("last").over(by_time))
              .withColumn("opens", F.when(F.col("before").isNull() | (F.col("first") - F.col("before") >= gap_seconds),
                                          F.col("first")))
              .select("src_ip", "slot", F.last("opens", ignorenulls=True).over(by_time).alias("incident"),
                      (opens & F.lead(opens, 1, True).over(by_time)).alias("one_slot")))
    # Both joins below take the same columns in the same order, so that they share one shuffle.
    slots = slots.select("src_ip", "slot", "last", "n", "attack_type",
                         F.when(F.col("dst_ip") != "0", F.col("dst_ip")).alias("target"), "feed")
    totals = [F.max("last").alias("last"), F.sum("n").alias("attacks")]
    distinct = {"attack_types": "attack_type", "targets": "target", "feeds": "feed"}

    def number(value: str) -> Column:
        """Numbers the different values within a slot, from 1; NULL has none."""
        in_slot = Window.partitionBy("src_ip", "slot").orderBy(F.col(value).asc_nulls_last())
        return F.when(F.col(value).isNotNull(), F.dense_rank().over(in_slot)).cast("long")

    short = (slots.select("src_ip", "slot", "last", "n", *(number(value).alias(name) for name, value in distinct.items()))
             .join(starts.where("one_slot"), ["src_ip", "slot"]).groupBy("src_ip", "slot", "incident")
             .agg(*totals, *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in distinct)).drop("slot"))
    long = (slots.join(starts.where("not one_slot"), ["src_ip", "slot"]).groupBy("src_ip", "incident")
            .agg(*totals, *(F.count_distinct(value).alias(name) for name, value in distinct.items())))
    return short.unionByName(long).select(
        "src_ip", F.timestamp_seconds("incident").alias("started"), F.timestamp_seconds("last").alias("ended"),
        "attacks", *distinct)


def logins_after_brute_force(logins: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Source and target pairs with a successful login after a brute-force attack.

    An attack is a failed login seen more than ``threshold`` times with identical
    fields. Attempts are first counted per second, so a hot pair brings one row for
    each second to the ordered step, which keeps running totals only.
    """
    succeeded = F.coalesce(F.col("loginresult").isin(SUCCESS), F.lit(False))
    groups = (logins.where("srcip is not null and destip is not null").groupBy(*OFFLINE_KEYS)
              .agg(F.count(F.lit(1)).alias("n"))
              .select("srcip", "destip", parse_event_time("collecttime").alias("time"), "n", succeeded.alias("ok"))
              .where("time is not null"))
    seconds = groups.groupBy("srcip", "destip", "time").agg(
        F.count_if(~F.col("ok") & (F.col("n") > threshold)).alias("attacks"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("successes"))
    so_far = (Window.partitionBy("srcip", "destip").orderBy("time")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seconds.select("srcip", "destip", "time", "successes",
                           F.min(F.when(F.col("attacks") > 0, F.col("time"))).over(so_far).alias("first_attack"),
                           (F.sum("attacks").over(so_far) - F.col("attacks")).alias("earlier_attacks"))
            .where("successes > 0 and first_attack < time")
            .groupBy(F.col("srcip").alias("src_ip"), F.col("destip").alias("dst_ip"))
            .agg(F.min("first_attack").alias("first_attack"), F.min("time").alias("first_success"),
                 F.min_by("earlier_attacks", "time").alias("attacks"), F.sum("successes").alias("successes")))


def near_miss_sweep(logins: DataFrame, thresholds: list[int], windows: list[int],
                    per_second: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Near misses for every threshold and window length (in seconds).

    A burst is a chain of overlapping windows with more than ``threshold`` alike
    attempts each; it is a near miss when no second holds more than ``per_second``
    of them, so that the exact-time rule stays silent. Settings without a near
    miss come out as zeros.
    """
    # Two 64-bit hashes stand for the fields of alike attempts. Hashing skips NULLs, so their places are hashed too.
    fields = [*ATTEMPT_KEYS, *(F.col(k).isNull() for k in ATTEMPT_KEYS)]
    alike = Window.partitionBy("a", "b").orderBy("second")
    so_far = alike.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = (logins.select(F.xxhash64(*fields).alias("a"), F.xxhash64(F.lit(1), *fields).alias("b"),
                             F.unix_seconds(parse_event_time("collecttime")).alias("second"))
               .where("second is not null").groupBy("a", "b", "second").agg(F.count(F.lit(1)).alias("n")))
    seconds = seconds.select(
        "a", "b", "second", F.lead("second").over(alike).alias("next"),
        F.sum("n").over(so_far).alias("sum"), (F.sum("n").over(so_far) - F.col("n")).alias("sum_before"),
        F.count_if(F.col("n") > per_second).over(so_far).alias("loud"),
        F.count_if(F.col("n") > per_second).over(alike.rowsBetween(Window.unboundedPreceding, -1)).alias("loud_before"),
        *(F.sum("n").over(alike.rangeBetween(0, w - 1)).alias(f"total_{w}") for w in windows),
        *(F.max("second").over(alike.rangeBetween(0, w - 1)).alias(f"until_{w}") for w in windows))
    # All settings share one order of the seconds. A burst's figures are differences of running totals.
    settings = [(t, w) for t in thresholds for w in windows]
    reach = {(t, w): F.max(F.when(F.col(f"total_{w}") > t, F.col(f"until_{w}"))) for t, w in settings}
    seconds = seconds.select(
        "*", *(r.over(so_far).alias(f"reach_{t}_{w}") for (t, w), r in reach.items()),
        *(r.over(alike.rowsBetween(Window.unboundedPreceding, -1)).alias(f"reached_{t}_{w}") for (t, w), r in reach.items()))

    def at_start(t: int, w: int, total: str) -> Column:
        """A running total before the latest burst began; running totals never fall."""
        opens = (F.col(f"total_{w}") > t) & F.coalesce(F.col(f"reached_{t}_{w}") < F.col("second"), F.lit(True))
        return F.max(F.when(opens, F.col(total))).over(so_far)

    def ends(t: int, w: int) -> Column:
        reach = F.col(f"reach_{t}_{w}")
        return (reach >= F.col("second")) & F.coalesce(reach < F.col("next"), F.lit(True))

    bursts = seconds.select(F.array(*(
        F.when(ends(t, w), F.struct(F.lit(t).alias("threshold"), F.lit(w).alias("window_seconds"),
                                    (F.col("sum") - at_start(t, w, "sum_before")).alias("attempts"),
                                    (F.col("loud") - at_start(t, w, "loud_before")).alias("loud")))
        for t, w in settings)).alias("bursts")).select(F.inline("bursts"))
    setting = ["threshold", "window_seconds"]
    found = (bursts.where("loud = 0").groupBy(*setting)
             .agg(F.count(F.lit(1)).alias("near_misses"), F.sum("attempts").alias("attempts")))
    every = logins.sparkSession.createDataFrame([(t, w) for t in thresholds for w in windows],
                                                "threshold int, window_seconds int")
    return every.join(found, setting, "left").select(
        *setting, F.coalesce("near_misses", F.lit(0)).alias("near_misses"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"))
