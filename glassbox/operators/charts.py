"""The numbers behind diagnostic charts, computed as aggregations.

Each function returns a small DataFrame (bins, grid points, lines) built
from one or two passes over the data. None of them emits pairs of rows:
a density on a grid is a fixed set of sums per row, and a bootstrap is a
grouped aggregate over keyed replicate weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ..functions.quantiles import exact_quantiles


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def equal_width_bins(
    df: DataFrame,
    value: str,
    bins: int,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Row counts in ``bins`` equal-width bins from min to max per group.

    Bin k covers [lo_k, hi_k); the maximum lands in the last bin. If min =
    max, a single bin of width 1 starting at min holds every row. Every bin
    is returned, empty ones with n = 0, together with the group's total.
    """
    group_cols = list(group_cols or [])
    data = df.select(*[q(c) for c in group_cols], q(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats = data.groupBy(*[q(c) for c in group_cols]).agg(
        F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.count(F.lit(1)).alias("_total")
    )
    stats = stats.withColumn("_nb", F.when(F.col("_min") == F.col("_max"), 1).otherwise(bins)).withColumn(
        "_width",
        F.when(F.col("_min") == F.col("_max"), F.lit(1.0)).otherwise((F.col("_max") - F.col("_min")) / F.lit(bins)),
    )
    if group_cols:
        placed = data.join(stats, on=group_cols)
    else:  # one range for all rows: literals instead of a join
        bounds = stats.first().asDict()
        kinds = {f.name: f.dataType for f in stats.schema.fields}
        stats = stats.sparkSession.range(1).select(*[F.lit(v).cast(kinds[c]).alias(c) for c, v in bounds.items()])
        stats = stats.where(F.col("_total") > 0)
        placed = data.withColumns({c: F.lit(v).cast(kinds[c]) for c, v in bounds.items()})
    binned = placed.withColumn(
        "bin",
        F.least(F.floor((F.col("_v") - F.col("_min")) / F.col("_width")), F.col("_nb") - 1).cast("int"),
    )
    counts = binned.groupBy(*[q(c) for c in group_cols], "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
    return (
        all_bins.join(counts, on=[*group_cols, "bin"], how="left")
        .select(
            *[q(c) for c in group_cols],
            "bin",
            (F.col("_min") + F.col("bin") * F.col("_width")).alias("lo"),
            F.when(F.col("bin") == F.col("_nb") - 1, F.when(F.col("_nb") == 1, F.col("_min") + F.col("_width")).otherwise(F.col("_max")))
            .otherwise(F.col("_min") + (F.col("bin") + 1) * F.col("_width"))
            .alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "_total",
            "_width",
        )
    )


def density_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram with density = n / (total x width), so the
    densities times the widths sum to 1."""
    h = equal_width_bins(df, value, bins)
    return h.select(
        "bin", "lo", "hi", "n", (F.col("n") / (F.col("_total") * F.col("_width"))).alias("density")
    ).orderBy("bin")


def gaussian_kde(df: DataFrame, columns: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an evenly spaced grid.

    Bandwidth is Scott's rule, sample sd x n^(-1/5); the grid runs from
    min - 3 bw to max + 3 bw. Values are first counted per distinct value,
    then each grid point's density is one weighted sum, so a single
    aggregation evaluates the whole grid with no pairing of rows.
    A constant column yields no rows.
    """
    spark = df.sparkSession
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("double").alias("v")) for c in columns])).alias("_p")
    ).select("_p.column", "_p.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = {
        r["column"]: r
        for r in long.groupBy("column")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        .collect()
    }
    params = {}
    for c in columns:
        r = stats.get(c)
        if r is None or r["n"] < 2 or not r["sd"] or r["sd"] <= 0:
            continue
        bw = r["sd"] * r["n"] ** (-0.2)
        start = r["lo"] - 3 * bw
        step = ((r["hi"] + 3 * bw) - start) / (points - 1)
        params[c] = (bw, start, step, r["n"])
    schema = StructType(
        [
            StructField("column", StringType()),
            StructField("point", IntegerType()),
            StructField("x", DoubleType()),
            StructField("density", DoubleType()),
        ]
    )
    if not params:
        return spark.createDataFrame([], schema)
    counted = long.where(F.col("column").isin(*params)).groupBy("column", "v").agg(F.count(F.lit(1)).alias("w"))
    norm = 1.0 / math.sqrt(2 * math.pi)

    def grid_sums(batches):
        import numpy as np
        import pandas as pd

        acc = {c: np.zeros(points) for c in params}
        for pdf in batches:
            for c, part in pdf.groupby("column"):
                b, s0, st, _ = params[c]
                grid = s0 + st * np.arange(points)
                v = part["v"].to_numpy(dtype=float)
                w = part["w"].to_numpy(dtype=float)
                for lo in range(0, len(v), 4096):
                    u = (grid[None, :] - v[lo : lo + 4096, None]) / b
                    acc[c] += (w[lo : lo + 4096, None] * np.exp(-0.5 * u * u)).sum(axis=0)
        yield pd.DataFrame(
            [(c, k, float(s[k])) for c, s in acc.items() for k in range(points)], columns=["column", "point", "s"]
        )

    partial = counted.mapInPandas(grid_sums, "column string, point int, s double")
    summed = partial.groupBy("column", "point").agg(F.sum("s").alias("s"))
    grid_params = spark.createDataFrame(
        [(c, float(p[0]), float(p[1]), float(p[2]), int(p[3])) for c, p in params.items()],
        "column string, bw double, start double, step double, n long",
    )
    return summed.join(grid_params, "column").select(
        "column",
        "point",
        (F.col("start") + F.col("point") * F.col("step")).alias("x"),
        (F.col("s") * F.lit(norm) / (F.col("n") * F.col("bw"))).alias("density"),
    )


def pairwise_regression(df: DataFrame, columns: list[str]) -> DataFrame:
    """Least-squares line of y on x and Pearson correlation for every ordered
    pair of distinct columns, from one aggregation. Slope is NULL when x is
    constant, the correlation when either is."""
    pairs = [(x, y) for x in columns for y in columns if x != y]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xv, yv = q(x).cast("double"), q(y).cast("double")
        ok = xv.isNotNull() & yv.isNotNull()
        aggs += [
            F.count(F.when(ok, F.lit(1))).alias(f"n{i}"),
            F.regr_slope(yv, xv).alias(f"s{i}"),
            F.regr_intercept(yv, xv).alias(f"b{i}"),
            F.try_divide(
                F.covar_pop(xv, yv), F.stddev_pop(F.when(ok, xv)) * F.stddev_pop(F.when(ok, yv))
            ).alias(f"r{i}"),
        ]
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("x"),
                    F.lit(y).alias("y"),
                    F.col(f"n{i}").cast("bigint").alias("n"),
                    F.col(f"s{i}").alias("slope"),
                    F.when(F.col(f"s{i}").isNotNull(), F.col(f"b{i}")).alias("intercept"),
                    F.col(f"r{i}").alias("corr"),
                )
                for i, (x, y) in enumerate(pairs)
            ]
        )
    ).alias("_r")
    return one.select(stacked).select("_r.*")


# P(K <= k) for K ~ Poisson(1), k = 0..12: the thresholds that turn a uniform
# draw into a Poisson(1) bootstrap weight.
def _poisson1_cdf(kmax: int = 12) -> list[float]:
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(kmax + 1):
        total += term
        out.append(total)
        term /= k + 1
    return out


def _splitmix64(z):
    """The splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    import numpy as np

    with np.errstate(over="ignore"):
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def keyed_uniforms(keys, replicates, seed: int):
    """Uniform (0, 1) draws per (key, replicate), a pure function of the
    seed, the key and the replicate number: shape (len(keys), len(replicates))."""
    import numpy as np

    with np.errstate(over="ignore"):
        base = _splitmix64(keys.astype(np.int64).view(np.uint64) ^ _splitmix64(np.uint64(seed)))
        z = _splitmix64(base[:, None] + replicates[None, :] * np.uint64(0xD1B54A32D192ED03))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


def bootstrap_line_band(
    df: DataFrame,
    key: str,
    x: Column,
    y: Column,
    grid: list[float],
    replicates: int = 1000,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Least-squares line with a bootstrap band at each grid point.

    Each replicate reweights every row by a keyed Poisson(1) draw (the
    Poisson bootstrap, which needs no resampling pass), so all replicates'
    weighted moments come from one grouped aggregation. ``fitted`` is the
    exact line; ``lower`` / ``upper`` are the band percentiles.
    """
    spark = df.sparkSession
    data = df.select(q(key).cast("long").alias("_k"), x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    line = data.agg(F.regr_slope("_y", "_x").alias("s"), F.regr_intercept("_y", "_x").alias("b")).first()
    cdf = _poisson1_cdf()

    def replicate_moments(batches):
        import numpy as np
        import pandas as pd

        acc = np.zeros((5, replicates))
        reps = np.arange(replicates, dtype=np.uint64)
        for pdf in batches:
            for lo in range(0, len(pdf), 2048):
                part = pdf.iloc[lo : lo + 2048]
                w = np.searchsorted(cdf, keyed_uniforms(part["_k"].to_numpy(), reps, seed), side="left").astype(float)
                xv, yv = part["_x"].to_numpy(float), part["_y"].to_numpy(float)
                acc[0] += w.sum(axis=0)
                acc[1] += xv @ w
                acc[2] += yv @ w
                acc[3] += (xv * xv) @ w
                acc[4] += (xv * yv) @ w
        yield pd.DataFrame({"replicate": np.arange(replicates, dtype=np.int32), **{n: acc[i] for i, n in enumerate(["sw", "sx", "sy", "sxx", "sxy"])}})

    partial = data.mapInPandas(
        replicate_moments, "replicate int, sw double, sx double, sy double, sxx double, sxy double"
    )
    mom = partial.groupBy("replicate").agg(*[F.sum(c).alias(c) for c in ["sw", "sx", "sy", "sxx", "sxy"]])
    fits = mom.select(
        "replicate",
        F.try_divide(
            F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw"), F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
        ).alias("slope"),
        (F.col("sy") / F.col("sw")).alias("ybar"),
        (F.col("sx") / F.col("sw")).alias("xbar"),
    ).where(F.col("slope").isNotNull())
    at = fits.select(
        "replicate",
        F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("x"),
        "slope",
        "ybar",
        "xbar",
    ).withColumn("value", F.col("ybar") + F.col("slope") * (F.col("x") - F.col("xbar")))
    tail = (1 - level) / 2
    band = exact_quantiles(at, "value", ["x"], [tail, 1 - tail])
    bounds = band.groupBy("x").agg(
        F.max(F.when(F.col("p") == F.lit(tail), F.col("q"))).alias("lower"),
        F.max(F.when(F.col("p") == F.lit(1 - tail), F.col("q"))).alias("upper"),
    )
    slope, intercept = line["s"], line["b"]
    fitted = spark.createDataFrame(
        [(float(g), None if slope is None else intercept + slope * g) for g in grid],
        StructType([StructField("x", DoubleType()), StructField("fitted", DoubleType())]),
    )
    return fitted.join(bounds, on="x", how="left").select("x", "fitted", "lower", "upper").orderBy("x")


def joint_bins(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts per joint (x_bin, y_bin) cell plus each margin (the other bin
    NULL), with equal-width bins per axis; one grouping-sets aggregation."""
    data = df.select(q(x).cast("double").alias("_x"), q(y).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    st = data.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()

    def bin_expr(c: str, lo, hi) -> Column:
        if lo is None:
            return F.lit(0)
        if lo == hi:
            return F.lit(0)
        width = (hi - lo) / bins
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")

    binned = data.select(bin_expr("_x", st[0], st[1]).alias("x_bin"), bin_expr("_y", st[2], st[3]).alias("y_bin"))
    return binned.groupingSets(
        [[F.col("x_bin"), F.col("y_bin")], [F.col("x_bin")], [F.col("y_bin")]], "x_bin", "y_bin"
    ).agg(F.count(F.lit(1)).alias("n"))


def rescale_series(series: DataFrame, limits: DataFrame, key_cols: list[str]) -> DataFrame:
    """(value - lower) / (upper - lower) per series, by an inner join to the
    per-series limits (one row per series, so AQE broadcasts it)."""
    lim = limits.select("series", "lower", "upper")
    return series.join(lim, on="series", how="inner").select(
        *[q(c) for c in key_cols],
        "value",
        F.when(F.col("value").isNull(), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("value") - F.col("lower"), F.col("upper") - F.col("lower")))
        .alias("scaled"),
    )

