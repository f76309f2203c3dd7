"""Statistical building blocks over DataFrames: exact and approximate quantiles, equal-width
histograms, distributed running totals and the normal distribution function.

Everything here aggregates first and only then touches the (small) result, so the work is
partitioned by Spark and nothing row-sized reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .columns import col, nan_to_null


def quantile(c, p, exact: bool = True, accuracy: int = 100_000) -> Column:
    """Linear-interpolated quantile (exact) or a bounded-rank-error estimate.

    The exact form keeps one count per distinct value of the group, merged map-side, so
    memory follows the number of distinct values, not rows.
    """
    if exact:
        return F.percentile(col(c), p)
    return F.percentile_approx(col(c), p, accuracy)


def equal_width_bin(x, lo, hi, bins: int) -> Column:
    """Bin index of x for `bins` equal-width bins over [lo, hi], the last bin closed.

    The floor estimate is corrected against the exact bin edges lo + i * w so a value on
    an edge always lands in the bin whose lower edge it equals.
    """
    x, lo, hi = col(x), col(lo), col(hi)
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + guess * width
    upper_edge = lo + (guess + 1) * width
    fixed = (
        F.when(x < lower_edge, guess - 1)
        .when((guess < bins - 1) & (x >= upper_edge), guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int")


def widened_range(lo, hi) -> tuple[Column, Column]:
    """Histogram range: a constant column is widened by 0.5 on each side."""
    lo, hi = col(lo), col(hi)
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(df: DataFrame, value: str, group_cols: Sequence[str] = (), bins: int = 50,
              count_name: str = "count") -> DataFrame:
    """Equal-width histogram of `value` per group, every bin listed (empty ones with 0).

    One aggregate finds each group's range, a broadcast of those (one row per group) bins
    the values, and a second aggregate counts them.
    """
    group_cols = list(group_cols)
    data = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranges = data.groupBy(*group_cols).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    lo, hi = widened_range("_lo0", "_hi0")
    ranges = ranges.select(*group_cols, lo.alias("_lo"), hi.alias("_hi"))
    binned = data.join(F.broadcast(ranges), group_cols, "inner") if group_cols else data.crossJoin(F.broadcast(ranges))
    counts = binned.groupBy(*group_cols, equal_width_bin("_x", "_lo", "_hi", bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("_n"))
    grid = ranges.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (
        grid.join(counts, [*group_cols, "bin"], "left")
        .select(
            *group_cols,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin") * width).alias("lower"),
            F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False,
                   buckets: int = 64, prefix: str = "cum_", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of `sum_cols` in the order of `order_col`, per group of the
    (low-cardinality) `partition_cols`, or over the whole frame.

    `df` must hold one row per distinct `order_col` value within a group (aggregate first).
    A window with no partition would run in one task; instead rows are cut into value
    ranges at approximate-quantile bounds (one small row per group),
    each range is summed, the range offsets (groups x buckets rows) are broadcast, and the
    window runs per range in parallel.
    """
    sum_cols, parts = list(sum_cols), list(partition_cols)
    if not parts:
        df, parts = df.withColumn("_whole", F.lit(0)), ["_whole"]
    probs = [i / buckets for i in range(1, buckets)]
    sketch = F.array_distinct(F.array_sort(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)))
    bounds = df.groupBy(*parts).agg(sketch.alias("_bounds"))
    staged = df.join(F.broadcast(bounds), parts)
    bound_arr = F.col("_bounds")
    order_value = F.col(order_col).cast("double")
    bucket = F.size(F.filter(bound_arr, lambda b: b < order_value))
    if descending:
        bucket = F.size(bound_arr) - bucket
    staged = staged.withColumn("_bucket", bucket)
    totals = staged.groupBy(*parts, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*parts, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    out = staged.join(F.broadcast(offsets), [*parts, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", "_bounds", "_whole", *[f"_o_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Linear-interpolated quantiles of whole columns, None for a column without numbers.

    A sketch with a bounded rank error tells between which values each position lies. Only the few values there are
    sorted, the smaller ones are just counted. NaN counts as missing."""
    cols = list(dict.fromkeys(cols))
    values = df.select(*[nan_to_null(c).alias(f"v{i}") for i, c in enumerate(cols)])
    for margin in (2 / accuracy, 1.0):  # all values, should the sketch ever be further off than it promises
        shares = [s for p in probs for s in (max(0.0, p - margin), min(1.0, p + margin))]
        sketch = values.agg(*[F.count(v).alias(f"n_{v}") for v in values.columns],
                            *[F.percentile_approx(v, shares, accuracy).alias(v) for v in values.columns]).first()
        places = {(v, k): p * (sketch[f"n_{v}"] - 1) for v in values.columns if sketch[f"n_{v}"] for k, p in enumerate(probs)}
        if not places:
            return {c: [None] * len(probs) for c in cols}
        ends = {(v, k): sketch[v][2 * k:2 * k + 2] for v, k in places}
        sizes = values.agg(*[F.count_if(test).alias(f"{name}_{v}_{k}") for (v, k), (low, high) in ends.items()
                             for name, test in (("below", F.col(v) < low), ("upto", F.col(v) <= high))]).first()
        if all(sizes[f"below_{v}_{k}"] <= math.floor(at) and sizes[f"upto_{v}_{k}"] > math.ceil(at) for (v, k), at in places.items()):
            break

    near = F.array(*[F.when(F.col(v).between(low, high), F.struct(F.lit(f"{v}_{k}").alias("place"), F.col(v).alias("value")))
                     for (v, k), (low, high) in ends.items()])
    counts = values.select(F.explode(F.array_compact(near)).alias("_near")).groupBy("_near.place", "_near.value").agg(F.count(F.lit(1)).alias("n"))
    reached = counts.withColumn("reached", F.sum("n").over(Window.partitionBy("place").orderBy("value")))
    found = reached.agg(*[
        F.min(F.when((F.col("place") == f"{v}_{k}") & (F.col("reached") > rank(at) - sizes[f"below_{v}_{k}"]), F.col("value"))).alias(f"{v}_{k}_{side}")
        for (v, k), at in places.items() for side, rank in enumerate((math.floor, math.ceil))]).first()

    def between(v, k):
        low, high, part = found[f"{v}_{k}_0"], found[f"{v}_{k}_1"], places[v, k] % 1
        return low if low == high else (1 - part) * low + part * high

    return {c: [between(v, k) if (v, k) in places else None for k in range(len(probs))] for c, v in zip(cols, values.columns)}


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], name: str = "q") -> DataFrame:
    """Linear-interpolated quantiles of `value` in each of a few groups, however large: the group columns and an array.

    Values are counted per group, and the two neighbours of each position are read off the running counts, so
    no task holds a whole group. Null values are left out; groups without any other do not appear."""
    packed = df.where(F.col(value).isNotNull()).select(F.struct(*groups).alias("_g"), F.col(value).cast("double").alias("_v"))
    counts = materialize(packed.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("_g").agg(F.sum("n").alias("_rows"))
    reached = running_totals(counts, "_v", ["n"], partition_cols=["_g"]).join(F.broadcast(totals), "_g")
    place = [F.lit(float(p)) * (F.col("_rows") - 1) for p in probs]
    sides = [F.min(F.when(F.col("cum_n") > F.floor(at) + up, F.col("_v"))).alias(f"_{i}_{up}")
             for i, at in enumerate(place) for up in (0, 1)]
    found = reached.groupBy("_g", "_rows").agg(*sides)

    def between(i: int) -> Column:
        low, high, part = F.col(f"_{i}_0"), F.coalesce(f"_{i}_1", f"_{i}_0"), place[i] - F.floor(place[i])
        return F.when((part == 0) | (low == high), low).otherwise((1 - part) * low + part * high)

    return found.select(*[F.col(f"_g.{g}").alias(g) for g in groups], F.array(*map(between, range(len(probs)))).alias(name))


def large_groups(df: DataFrame, key: str, least: int, most: int = 100_000) -> DataFrame:
    """The groups with more than `least` rows and more than the `most`-th part of all rows, as `_large`: no more than
    `most` of them at any size of the table, so they can be broadcast."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.greatest(F.lit(least), total / F.lit(most))).select("_large", F.lit(True).alias("_is_large"))


def spread_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Interpolated median of each group as (`_large`, `_median`), for groups of any size.

    Values are counted across tasks, then summed by order of magnitude; only the magnitudes that hold the middle are
    sorted, with a running count. No buffer holds a group. Nulls are left out."""
    magnitude = F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * 64)
    counts = (df.select(F.struct(F.col(key)).alias("_k"), F.col(value).alias("_v")).where("_v is not null")
              .groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_m", magnitude))
    ordered, whole = Window.partitionBy("_k").orderBy("_m"), Window.partitionBy("_k")
    sums = counts.groupBy("_k", "_m").agg(F.sum("_n").alias("_in"))
    sums = sums.select("_k", "_m", "_in", (F.sum("_in").over(ordered) - F.col("_in")).alias("_before"), (F.sum("_in").over(whole) - 1).alias("_last"))
    low, high = F.floor(F.col("_last") / 2), F.ceil(F.col("_last") / 2)
    middle = sums.where((F.col("_before") <= high) & (F.col("_before") + F.col("_in") > low)).drop("_in")
    reached = F.col("_before") + F.sum("_n").over(Window.partitionBy("_k", "_m").orderBy("_v"))
    found = counts.join(middle, ["_k", "_m"]).withColumn("_reached", reached).groupBy("_k").agg(
        F.min(F.when(F.col("_reached") > low, F.col("_v"))).alias("_a"), F.min(F.when(F.col("_reached") > high, F.col("_v"))).alias("_b"))
    return found.select(F.col(f"_k.{key}").alias("_large"),
                        F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(0.5 * F.col("_a") + 0.5 * F.col("_b")).alias("_median"))
