"""Call metrics, exact and approximate latency percentiles, and alert summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.durations import duration_label


def _value_bucket(v: Column) -> Column:
    """A coarse, order-preserving bucket of a long: exponent and top eight bits of the magnitude.

    Values in one bucket are close together, so no bucket spans more than a
    small fraction of a value's magnitude, while the number of buckets per
    group stays below 64 x 1024 whatever the data.
    """
    def magnitude(x: Column) -> Column:
        exponent = F.floor(F.log2(x)).cast("long")
        shift = F.greatest(exponent - F.lit(7), F.lit(0))
        return exponent * F.lit(1024) + F.floor(x.cast("double") / F.pow(F.lit(2.0), shift)).cast("long")

    return F.when(v > 0, magnitude(v)).when(v == 0, F.lit(0)).otherwise(-magnitude(-v))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, by linear interpolation at position f*(n-1).

    Works without gathering a group's values in one task: values are counted
    per (group, value) with map-side combining, placed in order-preserving
    buckets whose running totals come from a small per-bucket table, and each
    target rank is looked up inside its bucket; only buckets that hold one are
    sorted.  Returns one row per group
    with a DOUBLE column per entry of ``fractions``.  Group keys may be null;
    the groups are carried as one struct, which matches null with null.
    """
    v = F.col(value)
    grouped = df.where(v.isNotNull()).select(F.struct(*keys).alias("_g"), v.alias("_v"))
    counts = grouped.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_b", _value_bucket(F.col("_v")))
    per_bucket = counts.groupBy("_g", "_b").agg(F.sum("_n").alias("_bn"))
    group = Window.partitionBy("_g")
    ordered = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumns(
        {"_start": F.sum("_bn").over(ordered) - F.col("_bn"), "_total": F.sum("_bn").over(group)}
    )
    targets = [
        per_bucket.select("_g", "_b", "_start", "_bn", F.lit(name).alias("_name"), (F.lit(float(f)) * (F.col("_total") - F.lit(1))).alias("_pos"))
        for name, f in fractions.items()
    ]
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    wanted = wanted.withColumns({"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long")})
    in_bucket = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_start") + F.col("_bn")
    holds = [(F.col(rank) >= F.col("_start")) & (F.col(rank) < end) for rank in ("_lo", "_hi")]
    needed = wanted.where(holds[0] | holds[1]).select("_g", "_b").distinct()
    ranked = counts.join(needed, ["_g", "_b"], "left_semi").withColumn("_upto", F.sum("_n").over(in_bucket))

    def pick(rank: str, alias: str) -> DataFrame:
        side = wanted.where((F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_start") + F.col("_bn")))
        joined = ranked.join(side.select("_g", "_b", "_start", "_name", "_pos", rank), ["_g", "_b"])
        first_rank = F.col("_start") + F.col("_upto") - F.col("_n")
        hit = (F.col(rank) >= first_rank) & (F.col(rank) < first_rank + F.col("_n"))
        return joined.where(hit).select("_g", "_name", "_pos", F.col("_v").cast("double").alias(alias))

    both = pick("_lo", "_v_lo").join(pick("_hi", "_v_hi").drop("_pos"), ["_g", "_name"])
    result = both.withColumn("_p", F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * (F.col("_pos") - F.floor("_pos")))
    pivoted = result.groupBy("_g").agg(*[F.max(F.when(F.col("_name") == n, F.col("_p"))).alias(n) for n in fractions])
    return pivoted.select(*[F.col(f"_g.{k}").alias(k) for k in keys], *fractions)


def call_metrics(calls: DataFrame, by: tuple[str, ...] = ("operation",)) -> DataFrame:
    """Per group: calls, counted errors, timed calls, min / mean / max and exact p50 / p95 / p99 of elapsed_ns.

    ``mean_label`` is the readable duration of the truncated mean.  Errors are
    the counted_error flags, not "status 500".
    """
    keys = list(by)
    base = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("counted_error")).alias("counted_errors"),
        F.count("elapsed_ns").alias("timed"),
        F.min("elapsed_ns").alias("min_ns"),
        F.avg("elapsed_ns").alias("mean_ns"),
        F.max("elapsed_ns").alias("max_ns"),
    )
    pct = exact_percentiles(calls, keys, "elapsed_ns", {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99})
    out = base.join(pct, keys, "left")
    return out.withColumn("mean_label", duration_label(F.floor(F.col("mean_ns")).cast("long")))


def approx_percentiles(calls: DataFrame, by: tuple[str, ...] = ("operation",), accuracy: int = 10000) -> DataFrame:
    """Per group: timed calls and approximate p50 / p95 / p99 of elapsed_ns.

    Each result is one of the group's values whose rank is within n/accuracy
    of the target (a mergeable quantile sketch, so no group is gathered in
    one task).
    """
    timed = calls.where(F.col("elapsed_ns").isNotNull())
    agg = timed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("timed"),
        F.percentile_approx("elapsed_ns", [0.5, 0.95, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        *by, "timed",
        F.col("_p")[0].alias("p50_ns"), F.col("_p")[1].alias("p95_ns"), F.col("_p")[2].alias("p99_ns"),
    )


def alert_summary(calls: DataFrame) -> DataFrame:
    """Per alert text: the calls raising it and the first and last time it was raised."""
    return (
        calls.where(F.col("alert").isNotNull())
        .groupBy("alert")
        .agg(F.count(F.lit(1)).alias("calls"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    )
