"""Two correlated binary features: how correlation moves Shapley credit.

Each pattern set is a toy data set given as four (x0, x1, y, count) cells.
Its depth-2 squared-error tree (x0 at the root, x1 below) has one leaf per
cell, so every quantity below is a weighted aggregate of the cells; the
copies never need to be materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.loaders import expand_patterns, toy_pattern_sets
from ..sources.tables import read_table


def expand_bit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (pattern, count) row as ``count`` identical rows numbered by ``copy``."""
    return expand_patterns(read_table(spark, data_dir, "bit_patterns"))


def bit_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of each set's tree: node 0 the root (split on x0), 1 and 2 its
    x0 = 0 / 1 children (split on x1), 3-6 the leaves. Each node reports the
    rows it covers, their mean y and the population variance of y."""
    cells = toy_pattern_sets(spark, data_dir)
    leaf = F.lit(3) + F.col("x0") * 2 + F.col("x1")
    paths = cells.select(
        "pattern_set",
        F.col("y").cast("double").alias("y"),
        F.col("n_rows").cast("double").alias("w"),
        F.explode(F.array(F.lit(0), F.lit(1) + F.col("x0"), leaf)).alias("node"),
    )
    sums = paths.groupBy("pattern_set", "node").agg(
        F.sum("w").alias("_n"), F.sum(F.col("w") * F.col("y")).alias("_sy")
    ).withColumn("value", F.col("_sy") / F.col("_n"))
    spread = paths.join(sums.select("pattern_set", "node", "value"), ["pattern_set", "node"]).groupBy("pattern_set", "node").agg(
        F.sum(F.col("w") * (F.col("y") - F.col("value")) ** 2).alias("_ss")
    )
    return sums.join(spread, ["pattern_set", "node"]).select(
        "pattern_set",
        F.col("node").cast("int").alias("node"),
        F.when(F.col("node") == 0, F.lit("x0")).when(F.col("node") <= 2, F.lit("x1")).alias("split_feature"),
        F.col("_n").cast("bigint").alias("n_rows"),
        "value",
        (F.col("_ss") / F.col("_n")).alias("impurity"),
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pattern set with the four cell counts n_ab and values y_ab."""
    cells = toy_pattern_sets(spark, data_dir)
    aggs = []
    for a in (0, 1):
        for b in (0, 1):
            hit = (F.col("x0") == a) & (F.col("x1") == b)
            aggs += [
                F.sum(F.when(hit, F.col("n_rows").cast("double"))).alias(f"n{a}{b}"),
                F.max(F.when(hit, F.col("y"))).alias(f"y{a}{b}"),
            ]
    return cells.groupBy("pattern_set").agg(*aggs)


def _f(a: Column | int, b: Column | int) -> Column:
    """The tree's prediction at (a, b): the y of that cell."""
    a_ = a if isinstance(a, Column) else F.lit(a)
    b_ = b if isinstance(b, Column) else F.lit(b)
    return (
        F.when((a_ == 0) & (b_ == 0), F.col("y00"))
        .when((a_ == 0) & (b_ == 1), F.col("y01"))
        .when((a_ == 1) & (b_ == 0), F.col("y10"))
        .otherwise(F.col("y11"))
    )


def _shapley2(v0: Column, v_x0: Column, v_x1: Column, v_both: Column) -> tuple[Column, Column]:
    phi0 = F.lit(0.5) * ((v_x0 - v0) + (v_both - v_x1))
    phi1 = F.lit(0.5) * ((v_x1 - v0) + (v_both - v_x0))
    return phi0, phi1


def _interventional(x0: Column, x1: Column) -> tuple[Column, Column, Column, Column]:
    """v(S) with absent features drawn from the whole weighted toy set."""
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    p_b0 = {0: (F.col("n00") + F.col("n01")) / n, 1: (F.col("n10") + F.col("n11")) / n}
    p_b1 = {0: (F.col("n00") + F.col("n10")) / n, 1: (F.col("n01") + F.col("n11")) / n}
    v0 = (F.col("n00") * F.col("y00") + F.col("n01") * F.col("y01") + F.col("n10") * F.col("y10") + F.col("n11") * F.col("y11")) / n
    v_x0 = p_b1[0] * _f(x0, 0) + p_b1[1] * _f(x0, 1)
    v_x1 = p_b0[0] * _f(0, x1) + p_b0[1] * _f(1, x1)
    return v0, v_x0, v_x1, _f(x0, x1)


def bit_tree_shap_interventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interventional Shapley values of every cell of each toy tree with the
    full weighted toy set as background (equal to the exact values)."""
    cells = _cells(spark, data_dir)
    points = cells.select("*", F.explode(F.array(*[F.struct(F.lit(a).alias("x0"), F.lit(b).alias("x1")) for a in (0, 1) for b in (0, 1)])).alias("_p"))
    x0, x1 = F.col("_p.x0"), F.col("_p.x1")
    v0, v_x0, v_x1, v_both = _interventional(x0, x1)
    phi0, phi1 = _shapley2(v0, v_x0, v_x1, v_both)
    return points.select(
        "pattern_set",
        x0.alias("x0"),
        x1.alias("x1"),
        v0.alias("base_value"),
        phi0.alias("phi_x0"),
        phi1.alias("phi_x1"),
        v_both.alias("prediction"),
    )


def correlated_bits_shap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (1, 1) row of each toy explained two ways: exact Shapley values
    (absent features from the data) and the tree's path-dependent values
    (absent features follow both branches by row counts, x0 at the root)."""
    cells = _cells(spark, data_dir)
    one = F.lit(1)
    v0, v_x0, v_x1, v_both = _interventional(one, one)
    e0, e1 = _shapley2(v0, v_x0, v_x1, v_both)
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    p_x0_0 = (F.col("n00") + F.col("n01")) / n
    p_x0_1 = (F.col("n10") + F.col("n11")) / n
    pv_x0 = (F.col("n10") * F.col("y10") + F.col("n11") * F.col("y11")) / (F.col("n10") + F.col("n11"))
    pv_x1 = p_x0_0 * F.col("y01") + p_x0_1 * F.col("y11")
    p0, p1 = _shapley2(v0, pv_x0, pv_x1, F.col("y11"))
    methods = F.explode(
        F.array(
            F.struct(F.lit("exact").alias("method"), v0.alias("base_value"), e0.alias("phi_x0"), e1.alias("phi_x1")),
            F.struct(F.lit("path_x0_root").alias("method"), v0.alias("base_value"), p0.alias("phi_x0"), p1.alias("phi_x1")),
        )
    ).alias("_m")
    return cells.select("pattern_set", methods, F.col("y11").alias("prediction")).select(
        "pattern_set", "_m.method", "_m.base_value", "_m.phi_x0", "_m.phi_x1", "prediction"
    )
