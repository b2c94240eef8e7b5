"""Model scores as grouped aggregations.

Every metric takes grouping columns, so one job scores many splits, folds
or permutations at once; all of them are sums or means except the median,
which uses the exact distributed quantile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantile_columns, with_group

# Floor of the percentage-error denominator (machine epsilon of a double).
MAPE_EPSILON = 2.220446049250313e-16


def _g(group_cols: list[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in group_cols]


def regression_scores(
    df: DataFrame,
    truth: str,
    prediction: str,
    group_cols: list[str],
    with_median: bool = True,
) -> DataFrame:
    """n, median / mean absolute error, mean absolute percentage error (a
    fraction) and R^2 = 1 - SSE / SST per group."""
    y, p = F.col(f"`{truth}`"), F.col(f"`{prediction}`")
    err = F.abs(y - p)
    scored = df.select(*_g(group_cols), y.alias("_y"), p.alias("_p"), err.alias("_ae"))
    sums = scored.groupBy(*_g(group_cols)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_ae").alias("mean_absolute_error"),
        F.avg(F.col("_ae") / F.greatest(F.abs("_y"), F.lit(MAPE_EPSILON))).alias("mean_absolute_percentage_error"),
        (F.lit(1.0) - F.try_divide(F.avg((F.col("_y") - F.col("_p")) ** 2), F.var_pop("_y"))).alias("r2"),
    )
    if not with_median:
        return sums
    med = exact_quantile_columns(scored, "_ae", group_cols, {"median_absolute_error": 0.5}).drop("n")
    joined = with_group(sums, med, group_cols, "left") if group_cols else sums.join(med, how="left")
    return joined.select(
        *_g(group_cols),
        "n",
        "median_absolute_error",
        "mean_absolute_error",
        "mean_absolute_percentage_error",
        "r2",
    )


def classification_scores(df: DataFrame, label: str, predicted: str, group_cols: list[str]) -> DataFrame:
    """n, accuracy and balanced accuracy (mean recall over the classes present
    in the group) per group."""
    hit = (F.col(f"`{label}`") == F.col(f"`{predicted}`")).cast("double")
    per_class = df.groupBy(*_g(group_cols), F.col(f"`{label}`").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(hit).alias("_hits")
    )
    return per_class.groupBy(*_g(group_cols)).agg(
        F.sum("_n").alias("n"),
        (F.sum("_hits") / F.sum("_n")).alias("accuracy"),
        F.avg(F.col("_hits") / F.col("_n")).alias("balanced_accuracy"),
    )
