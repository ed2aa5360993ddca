"""Raw probe calls: current call per slot and probe, quarantine, and call quality.

A scan delivers one call per (sentrix, ilmn_id); rescans supersede earlier calls with a later
``scanned_at`` and some rows arrive twice. The current call of a slot and probe is the row with
the latest scan time. It is found with one hash aggregate whose partial (map-side) step already
collapses repeats, so each call crosses the shuffle at most once per scan time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betaweave.functions.labels import beta_problem, valid_beta

CALL_KEY = ["sentrix", "ilmn_id"]

# Calls that one task holds, about: half a million take some 400 MB. Far fewer save little, and with over 200 partitions
# Spark buffers all that a task sends to them.
CALLS_PER_TASK = 500_000


def spread_calls(calls: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Calls hash-partitioned by ``keys``, in as many partitions as their number needs.

    ``rows`` is their number, or a higher one; without it they are counted. A few calls are left to adaptive execution.
    """
    parts = math.ceil((calls.count() if rows is None else rows) / CALLS_PER_TASK)
    if parts <= 1:
        return calls.repartition(*keys)
    return calls.repartition(max(parts, 2 * calls.sparkSession.sparkContext.defaultParallelism), *keys)


def current_calls(calls: DataFrame, with_detection: bool = True) -> DataFrame:
    """One row per (sentrix, ilmn_id): the latest call, with its beta as delivered (``raw_beta``).

    The winner is the maximum of (scanned_at, ...) per key; rows sharing a key and a scan time
    are copies, so the maximum is well defined. ``with_detection=False`` leaves the detection
    p-value out of the shuffled rows when the caller does not need it.
    """
    fields = ["scanned_at", "sample_title", "beta"] + (["detection_p"] if with_detection else [])
    latest = F.max(F.struct(*fields)).alias("w")
    out = [F.col("w.sample_title").alias("sample_title"), F.col("w.scanned_at").alias("scanned_at"),
           F.col("w.beta").alias("raw_beta")]
    if with_detection:
        out.append(F.col("w.detection_p").alias("detection_p"))
    return calls.groupBy(*CALL_KEY).agg(latest).select("sentrix", "ilmn_id", *out)


def compact_array_calls(calls: DataFrame) -> DataFrame:
    """Current call per slot and probe; beta is null when failed, NaN or outside [0, 1]."""
    cur = current_calls(calls)
    return cur.select("sentrix", "ilmn_id", "sample_title", "scanned_at",
                      valid_beta(F.col("raw_beta")).alias("beta"), "detection_p")


def quarantined_calls(current: DataFrame) -> DataFrame:
    """Winning calls whose beta is NaN or outside [0, 1], with the reason, from ``current_calls``."""
    return (current.withColumn("reason", beta_problem(F.col("raw_beta")))
            .filter(F.col("reason").isNotNull())
            .select("sentrix", "ilmn_id", "sample_title", "scanned_at",
                    F.col("raw_beta").alias("beta"), "detection_p", "reason"))


def call_quality_summary(calls: DataFrame) -> DataFrame:
    """Per-sample counts of rows, repeats, slots, calls, superseded scans, failed and invalid calls.

    All rows are shuffled once, hash-partitioned by (sentrix, ilmn_id); the version-level
    aggregate and both windows then run inside those partitions, and the per-sample totals
    are pre-aggregated before the final, small shuffle (the hot reference sample included).
    """
    by_call = calls.repartition(*CALL_KEY)
    versions = (by_call.groupBy("sentrix", "ilmn_id", "scanned_at")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("sample_title").alias("sample_title"),
                     F.first("beta").alias("beta")))
    per_call = Window.partitionBy(*CALL_KEY)
    first_of_sample = Window.partitionBy("sentrix", "ilmn_id", "sample_title").orderBy("scanned_at")
    flagged = (versions
               .withColumn("latest", F.max("scanned_at").over(per_call))
               .withColumn("sample_call_no", F.row_number().over(first_of_sample)))
    is_current = F.col("scanned_at") == F.col("latest")
    return (flagged.groupBy("sample_title").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeats"),
        F.count_distinct("sentrix").cast("bigint").alias("n_slots"),
        F.count_if(F.col("sample_call_no") == 1).cast("bigint").alias("n_calls"),
        F.count_if(~is_current).cast("bigint").alias("n_superseded"),
        F.count_if(is_current & F.col("beta").isNull()).cast("bigint").alias("n_failed"),
        F.count_if(is_current & beta_problem(F.col("beta")).isNotNull()).cast("bigint").alias("n_invalid"),
    ))


def probe_call_rate(current: DataFrame, detection_cutoff: float = 0.01) -> DataFrame:
    """Per probe: current calls, detected calls (valid beta and detection p below the cut-off) and
    their share. Probes with a low call rate are the usual candidates for exclusion."""
    detected = valid_beta(F.col("raw_beta")).isNotNull() & (F.col("detection_p") < detection_cutoff)
    return (current.groupBy("ilmn_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_calls"), F.count_if(detected).cast("bigint").alias("n_detected"))
            .select("ilmn_id", "n_calls", "n_detected", (F.col("n_detected") / F.col("n_calls")).alias("call_rate")))


def replicate_concordance(calls: DataFrame) -> DataFrame:
    """How each slot of a repeatedly measured sample agrees with the mean of the sample's other slots.

    Calls cross one shuffle, keyed by probe; the current-call aggregate and the window over a sample's slots run
    inside its partitions. The others' mean is the sample's sum without the slot's own beta, rounded to 12 digits
    so that equal betas give equal means.
    """
    current = current_calls(calls.select("sentrix", "ilmn_id", "sample_title", "scanned_at", "beta").repartition("ilmn_id"), with_detection=False)
    cells = current.select("sample_title", "sentrix", "ilmn_id", valid_beta(F.col("raw_beta")).alias("beta"))
    slots = Window.partitionBy("ilmn_id", "sample_title")
    others = F.when(F.col("beta").isNotNull(), F.round(
        F.try_divide(F.sum("beta").over(slots) - F.col("beta"), F.count("beta").over(slots) - 1), 12))
    paired = cells.withColumn("others", others).withColumn("own", F.when(F.col("others").isNotNull(), F.col("beta")))
    constant = (F.min("own") == F.max("own")) | (F.min("others") == F.max("others"))
    found = paired.groupBy("sample_title", "sentrix").agg(
        F.count("own").alias("n_sites"), F.when(~constant, F.corr("own", "others")).alias("pearson_r"),
        F.avg(F.col("own") - F.col("others")).alias("mean_shift"))
    # One row per slot from here on.
    repeated = found.withColumn("slots", F.count("*").over(Window.partitionBy("sample_title"))).filter("slots > 1")
    return repeated.drop("slots")
