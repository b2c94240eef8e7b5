"""Exact and approximate quantiles per group, and box-plot statistics.

Exact quantiles take the same three steps whatever a group's size:

1. sketch each group with ``percentile_approx`` (bounded memory) for values just
   below and above each wanted rank. They cut the group into buckets, and each
   of these values is a bucket of its own;
2. count the rows per bucket, which tells exactly which buckets hold the ranks;
3. count the distinct values inside those buckets and cumulate the counts.

The sketch only decides how even the buckets are, never the result. Tied rows
are one counted value, so a column that is mostly zero ranks few rows. Linear
interpolation between the two order statistics around ``p (n - 1)`` matches the
usual "linear" definition.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import shared_root

SKETCH_ACCURACY = 100_000


def _g(group_cols: list[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in group_cols]


def _values(df: DataFrame, value: str | Column, group_cols: list[str]) -> DataFrame:
    """Groups and non-null values as ``_v``, checkpointed because they are read
    several times."""
    shared_root(df.sparkSession)
    v = F.col(f"`{value}`") if isinstance(value, str) else value
    return df.select(*_g(group_cols), v.cast("double").alias("_v")).where(F.col("_v").isNotNull()).checkpoint()


def with_group(rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join columns known per group; a null group matches itself."""
    renamed = per_group.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(f"`{k}`").eqNullSafe(F.col(f"`_of_{k}`")) for k in keys])
    return rows.join(renamed, same, how).drop(*[f"_of_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    group_cols: list[str],
    probs: list[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """One row per (group, ``p``) with ``n`` and the exact quantile ``q``.

    NULL values are skipped; a group with no value yields no rows.
    """
    if not group_cols:
        one = exact_quantiles(df.withColumn("_all", F.lit(0)), value, ["_all"], probs, accuracy)
        return one.drop("_all")
    return _quantiles_of(_values(df, value, group_cols), group_cols, probs, accuracy)


def _quantiles_of(data: DataFrame, group_cols: list[str], probs: list[float], accuracy: int, few_groups: bool = False) -> DataFrame:
    groups = _g(group_cols)
    known = F.broadcast if few_groups else lambda per_group: per_group
    delta = 3.0 / accuracy
    around = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, delta)})
    edges = data.groupBy(*groups).agg(F.percentile_approx("_v", around, accuracy).alias("_edges"))
    passed = [(F.col("_edges")[i] < F.col("_v")).cast("int") + (F.col("_edges")[i] <= F.col("_v")).cast("int") for i in range(len(around))]
    placed = with_group(data, known(edges), group_cols).select(*groups, "_v", reduce(add, passed).alias("_bucket"))

    ranks = [(float(p), F.lit(float(p)) * (F.col("n") - 1)) for p in probs]
    ends = [end(rank).cast("bigint") for _, rank in ranks for end in (F.floor, F.ceil)]

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_count"))

    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy(*groups, "_bucket")
        .agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("n", F.sum("_count").over(whole))
        .withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
        .where(reduce(lambda a, b: a | b, map(holds, ends)))
        .select(*groups, "_bucket", "n", F.col("_before").alias("_start"))
    )
    smaller = Window.partitionBy(*groups, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        with_group(placed, known(buckets), [*group_cols, "_bucket"])
        .groupBy(*groups, "_bucket", "n", "_start", "_v")
        .agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("_before", F.col("_start") + F.coalesce(F.sum("_count").over(smaller), F.lit(0)))
    )
    found = counted.groupBy(*groups, "n").agg(*[F.max(F.when(holds(end), F.col("_v"))).alias(f"_at{i}") for i, end in enumerate(ends)])
    rows = [
        F.struct(
            F.lit(p).alias("p"),
            (F.col(f"_at{2 * i}") + (rank - F.floor(rank)) * (F.col(f"_at{2 * i + 1}") - F.col(f"_at{2 * i}"))).alias("q"),
        )
        for i, (p, rank) in enumerate(ranks)
    ]
    return found.select(*groups, "n", F.explode(F.array(*rows)).alias("_r")).select(*groups, "_r.p", "n", "_r.q")


def exact_quantile_columns(
    df: DataFrame,
    value: str | Column,
    group_cols: list[str],
    probs: dict[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Exact quantiles as one row per group, one column per name in ``probs``.

    With ``few_groups``, what is known of the groups goes to the rows. A join by group would
    gather each group's rows in one task, which for a few long groups is too much.
    """
    if not group_cols:
        one = exact_quantile_columns(df.withColumn("_all", F.lit(0)), value, ["_all"], probs, few_groups=True)
        return one.drop("_all")
    return _columns_of(_values(df, value, group_cols), group_cols, probs, few_groups)


def _columns_of(data: DataFrame, group_cols: list[str], probs: dict[str, float], few_groups: bool = False) -> DataFrame:
    names = list(probs)
    long = _quantiles_of(data, group_cols, [probs[n] for n in names], SKETCH_ACCURACY, few_groups)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(probs[n])), F.col("q"))).alias(n) for n in names]
    return long.groupBy(*_g(group_cols)).agg(F.max("n").alias("n"), *aggs)


def box_stats(
    df: DataFrame,
    value: str | Column,
    group_cols: list[str],
    whis: float = 1.5,
) -> DataFrame:
    """Box-plot statistics per group: n, q1, median, q3 (exact, linear),
    whiskers at the most extreme values within ``whis`` x IQR of the
    quartiles, the number of outliers beyond them, mean and sample sd. A null
    group is a group like any other."""
    if not group_cols:
        return box_stats(df.withColumn("_all", F.lit(0)), value, ["_all"], whis).drop("_all")
    data = _values(df, value, group_cols)
    quart = _columns_of(data, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fenced = quart.withColumn("_lo", F.col("q1") - F.lit(whis) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + F.lit(whis) * (F.col("q3") - F.col("q1"))
    )
    joined = with_group(data, fenced.select(*_g(group_cols), "_lo", "_hi"), group_cols)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    extra = joined.groupBy(*_g(group_cols)).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("n_outliers"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("sd"),
    )
    return with_group(quart, extra, group_cols).select(
        *_g(group_cols),
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
        "n_outliers",
        "mean",
        "sd",
    )


def approx_quantile_columns(
    df: DataFrame,
    value: str | Column,
    group_cols: list[str],
    probs: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group from one bounded-memory sketch each
    (rank error at most n / accuracy); ``n`` is exact."""
    v = F.col(f"`{value}`") if isinstance(value, str) else value
    data = df.select(*_g(group_cols), v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    names = list(probs)
    agg = data.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [float(probs[x]) for x in names], accuracy).alias("_q"),
    )
    return agg.select(*_g(group_cols), "n", *[F.col("_q")[i].alias(x) for i, x in enumerate(names)])
