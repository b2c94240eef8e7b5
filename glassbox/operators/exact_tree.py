"""A small regression tree with exact splits, grown level by level.

Every level is one aggregation: label sums per node, feature and distinct value.
Cumulating them gives the squared error of every possible threshold, so nothing
is binned or sampled. Only the chosen splits reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.loaders import q
from ..sources.store import shared_root

NODES = "node int, split_feature string, threshold double, n_rows bigint, value double, impurity double"
#: Relative difference below which two splits' errors are ties.
TIE = 1e-9


def _value_ranges(rows: DataFrame, features: list[str], ranges: int) -> DataFrame:
    """(feature, edges): quantiles that cut each feature's values into ranges."""
    steps = [i / ranges for i in range(1, ranges)]
    found = rows.agg(*[F.percentile_approx(q(f), steps).alias(str(i)) for i, f in enumerate(features)]).first()
    return rows.sparkSession.createDataFrame([(i, sorted(set(e or []))) for i, e in enumerate(found)], "feature int, edges array<double>")


def _best_splits(rows: DataFrame, features: list[str], edges: DataFrame) -> dict[int, tuple[int, float]]:
    """{node: (feature number, threshold)} with the smallest squared error; ties go to
    the earlier feature, then to the lower threshold.

    Values are cumulated within their range and start from the sums of the ranges
    before, so no task holds all values of a feature.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("feature"), q(f).alias("x")) for i, f in enumerate(features)])
    sums = (
        rows.select("_node", "_y", F.explode(entries).alias("_e"))
        .groupBy("_node", "_e.feature", "_e.x")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum(F.col("_y") * F.col("_y")).alias("ss"))
        .join(F.broadcast(edges), "feature")
        .withColumn("range", F.size(F.filter("edges", lambda edge: edge < F.col("x"))))
        .drop("edges")
    )
    whole, place = Window.partitionBy("_node", "feature"), ["_node", "feature", "range"]
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sums.groupBy(*place)
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.min("x").alias("x"))
        .select(
            *place,
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_n"),
            F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("before_s"),
            F.sum("n").over(whole).alias("all_n"),
            F.sum("s").over(whole).alias("all_s"),
            F.sum("ss").over(whole).alias("total"),
            F.lead("x").over(whole.orderBy("range")).alias("next_x"),
        )
    )
    within = Window.partitionBy(*place).orderBy("x")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, s = F.col("before_n") + F.sum("n").over(upto), F.col("before_s") + F.sum("s").over(upto)
    rest_n, rest_s = F.col("all_n") - n, F.col("all_s") - s
    cuts = sums.join(ranges, place).select(
        "_node",
        "feature",
        ((F.col("x") + F.coalesce(F.lead("x").over(within), F.col("next_x"))) / 2).alias("threshold"),
        F.when(rest_n > 0, F.col("total") - s * s / n - rest_s * rest_s / rest_n).alias("error"),
        "total",
    ).where("threshold is not null")
    least = cuts.groupBy("_node").agg(F.min("error").alias("least"))
    # The last term covers rounding where a split leaves no error at all.
    near = cuts.join(F.broadcast(least), "_node").where(F.col("error") <= F.col("least") + F.abs("least") * TIE + F.col("total") * 1e-13)
    best = near.groupBy("_node").agg(F.min(F.struct("feature", "threshold")).alias("cut"))
    return {r["_node"]: (r["cut"]["feature"], r["cut"]["threshold"]) for r in best.collect()}


def exact_regression_tree(rows: DataFrame, features: list[str], label: str, max_depth: int, ranges: int = 256) -> DataFrame:
    """Nodes of the tree; node i has children 2i (feature <= threshold) and 2i + 1.

    A node is a leaf at ``max_depth``, with equal labels, or where no feature has
    two values. Features must not be null. A table without rows gives no nodes. Each
    feature's values are searched in ``ranges`` parts, which does not change the tree.
    """
    spark = rows.sparkSession
    shared_root(spark)
    mean = rows.agg(F.avg(q(label))).first()[0] or 0.0
    # Sums of centred labels keep their precision however many rows there are.
    data = rows.select(*[q(f).cast("double").alias(f) for f in features], (q(label) - F.lit(mean)).alias("_y")).checkpoint()
    edges = _value_ranges(data, features, ranges)
    data, nodes = data.withColumn("_node", F.lit(1)), []
    for depth in range(max_depth + 1):
        stats = data.groupBy("_node").agg(
            F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"), F.var_pop("_y").alias("var"), (F.min("_y") < F.max("_y")).alias("mixed")
        ).collect()
        mixed = [r["_node"] for r in stats if r["mixed"]]
        splits = _best_splits(data.where(F.col("_node").isin(mixed)), features, edges) if mixed and depth < max_depth else {}
        for r in stats:
            feature, threshold = splits.get(r["_node"], (None, None))
            name = None if feature is None else features[feature]
            nodes.append((r["_node"], name, threshold, r["n"], r["mean"] + mean, r["var"]))
        if not splits:
            break
        child = F.lit(None).cast("int")
        for node, (feature, threshold) in splits.items():
            side = F.when(q(features[feature]) <= F.lit(threshold), 2 * node).otherwise(2 * node + 1)
            child = F.when(F.col("_node") == node, side).otherwise(child)
        data = data.withColumn("_node", child).where("_node is not null")
    return spark.createDataFrame(sorted(nodes), NODES)
