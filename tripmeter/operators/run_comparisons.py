"""Whether benchmark runs differ between settings or over time, or only by chance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.operators.run_stats import cell_medians, exact_group_medians, timed_runs

SETTING = ["cores", "driver_memory"]
RANGES = 64


def run_time_changes(runs: DataFrame, days: int = 14, factor: float = 1.1) -> DataFrame:
    """Each day with a run, how run times changed from it on, and whether it marks a lasting change.

    Times are relative to the median of their setting. ``before`` is their median over the ``days``
    days before, ``after`` over as many days that begin with this one. Of days close to each other only
    the one with the largest change is marked, if that exceeds ``factor`` either way. A run's day comes from
    its file name, ``<epoch seconds>.log``; runs whose log is named otherwise are left out.
    """
    ended = F.regexp_extract("file", r"^([0-9]{1,11})\.log\z", 1).try_cast("long")
    relative = timed_runs(runs).join(cell_medians(runs), SETTING).where("cell_median <> 0").select(
        F.floor(ended / 86_400).alias("ran"), (F.col("total_seconds") / F.col("cell_median")).alias("relative_time")
    ).where("ran is not null")
    dated = relative.select("ran").distinct().withColumnRenamed("ran", "day")

    # A run counts in the two medians of every day that lies close enough.
    near = relative.withColumn("day", F.explode(F.sequence(F.col("ran") - days + 1, F.col("ran") + days)))
    sides = near.join(dated, "day").withColumn("later", F.col("ran") >= F.col("day"))
    medians = exact_group_medians(sides, ["day", "later"], "relative_time", "median")
    compared = medians.groupBy("day").agg(
        F.max(F.when(~F.col("later"), F.col("median"))).alias("before"),
        F.max(F.when(F.col("later"), F.col("median"))).alias("after"),
    )
    change = F.nullif("after", F.lit(0.0)) / F.nullif("before", F.lit(0.0))
    sized = compared.withColumn("change", change).withColumn("size", F.greatest("change", 1 / F.col("change")))
    # One row per calendar day, so this window over all of them stays small.
    in_order = Window.orderBy("day")
    earlier = F.max("size").over(in_order.rangeBetween(1 - days, -1))
    later = F.max("size").over(in_order.rangeBetween(1, days - 1))
    marked = (F.col("size") > factor) & (F.col("size") > F.coalesce(earlier, F.lit(0.0))) & (F.col("size") >= F.coalesce(later, F.lit(0.0)))
    return sized.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "before", "after", "change", F.coalesce(marked, F.lit(False)).alias("changed")
    )


def setting_comparisons(runs: DataFrame) -> DataFrame:
    """How often a run at one setting is faster than a run at another, for settings that differ in one part.

    ``faster_share`` is the share of all combinations of two runs that the first setting wins, equal times
    counting half. It is 0.5 without a difference, and outliers don't sway it. No two runs are ever
    paired: run times are cut into ranges of about equal size, and within each range, running counts tell
    how many runs of one setting lie below each run of the other. So no task holds all runs of a setting.
    """
    timed = timed_runs(runs).select(*SETTING, "total_seconds")
    cuts = timed.agg(F.percentile_approx("total_seconds", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>")
    part = F.size(F.filter(bounds, lambda bound: bound < F.col("total_seconds")))
    counts = timed.groupBy(*SETTING, part.alias("part"), "total_seconds").agg(F.count("*").alias("n"))

    sizes = counts.groupBy(*SETTING).agg(F.sum("n").alias("runs"))
    others = sizes.select(F.col("cores").alias("other_cores"), F.col("driver_memory").alias("other_driver_memory"), F.col("runs").alias("other_runs"))
    same_memory = sizes.join(others, F.col("driver_memory") == F.col("other_driver_memory")).where("cores <> other_cores")
    same_cores = sizes.join(others, F.col("cores") == F.col("other_cores")).where("driver_memory <> other_driver_memory")
    pair = [*SETTING, "other_cores", "other_driver_memory"]
    pairs = same_memory.unionByName(same_cores)

    first = counts.withColumnRenamed("n", "mine").join(pairs.select(pair), SETTING)
    second = counts.select(F.col("cores").alias("other_cores"), F.col("driver_memory").alias("other_driver_memory"), "part", "total_seconds", F.col("n").alias("theirs"))
    second = second.join(pairs.select(pair), pair[2:])
    both = first.unionByName(second, allowMissingColumns=True).groupBy(*pair, "part", "total_seconds")
    both = both.agg(F.coalesce(F.sum("mine"), F.lit(0)).alias("mine"), F.coalesce(F.sum("theirs"), F.lit(0)).alias("theirs"))

    below = Window.partitionBy(*pair, "part").orderBy("total_seconds").rowsBetween(Window.unboundedPreceding, -1)
    faster = F.coalesce(F.sum("mine").over(below), F.lit(0)) + F.col("mine") / 2
    ranges = both.withColumn("wins", F.col("theirs") * faster).groupBy(*pair, "part")
    ranges = ranges.agg(*[F.sum(name).alias(name) for name in ("mine", "theirs", "wins")])
    lower = Window.partitionBy(*pair).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("theirs") * F.coalesce(F.sum("mine").over(lower), F.lit(0))
    won = ranges.withColumn("wins", wins).groupBy(*pair).agg(F.sum("wins").alias("wins"))
    return pairs.join(won, pair).select(*pair, "runs", "other_runs", (F.col("wins") / F.col("runs") / F.col("other_runs")).alias("faster_share"))
