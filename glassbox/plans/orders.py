"""Order-level modelling rows from the shared order tables, and the
revenue-driver job: which order attributes drive revenue on held-out
orders?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import regression_scores
from ..functions.quantiles import box_stats
from ..operators.linear import fit_ridge, grouped_moments
from ..operators.permutation import permutation_importance
from ..operators.preprocessing import Preprocessing
from ..operators.splits import holdout_split
from ..sources.store import artifact_dir, shared_root
from ..sources.tables import read_table

KEY = "row_id"
NUMERIC = ["n_lines", "total_qty", "avg_discount", "acctbal"]
CATEGORICAL = ["segment", "urgent", "status"]
TARGET = "revenue"
RIDGE_ALPHA = 1e-10
PERMUTATION_REPEATS = 5
# Money is summed exactly as decimals with two places before conversion.
MONEY = "decimal(15,2)"


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: line count, quantity, mean discount, customer
    balance and segment, priority, status, revenue and revenue classes.

    Lines are aggregated per order first (map-side combine), so the joins
    to orders and customers see one row per order.
    """
    li = read_table(spark, data_dir, "lineitem")
    lines = li.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.sum("l_quantity").alias("total_qty"),
        F.avg("l_discount").alias("avg_discount"),
        F.sum(F.col("l_extendedprice").cast(MONEY) * (F.lit(1).cast(MONEY) - F.col("l_discount").cast(MONEY))).alias("_rev"),
    )
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer")
    joined = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"]).join(
        customers, orders["o_custkey"] == customers["c_custkey"]
    )
    revenue = F.col("_rev").cast("double")
    return joined.select(
        F.col("l_orderkey").alias(KEY),
        "n_lines",
        F.col("total_qty").cast("double").alias("total_qty"),
        F.col("avg_discount").cast("double").alias("avg_discount"),
        F.col("c_acctbal").cast("double").alias("acctbal"),
        F.col("c_mktsegment").alias("segment"),
        F.col("o_orderpriority").alias("priority"),
        F.col("o_orderstatus").alias("status"),
        F.when(F.col("o_orderpriority") == "1-URGENT", "yes").otherwise("no").alias("urgent"),
        revenue.alias("revenue"),
        F.when(revenue.isNull(), None).when(revenue > 300000, 1).otherwise(0).cast("int").alias("is_large"),
        F.when(revenue.isNull(), None)
        .when(revenue < 130000, 0)
        .when(revenue >= 250000, 2)
        .otherwise(1)
        .cast("int")
        .alias("size_band"),
    )


def revenue_driver_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders, standardise and one-hot encode on train rows, fit a
    revenue ridge from distributed moments, and rank the raw order
    attributes by the drop in held-out R^2 when each is shuffled (five
    keyed repeats, no refit). One row per attribute with the ranking."""
    shared_root(spark)
    complete = F.lit(True)
    for c in [*NUMERIC, *CATEGORICAL, TARGET]:
        complete = complete & F.col(c).isNotNull()
    rows = order_features(spark, data_dir).where(complete).checkpoint(eager=True)
    rows = holdout_split(rows, KEY, seed=42, purpose="split")
    train = rows.where(F.col("split") == "train")
    steps = {c: "one_hot" for c in CATEGORICAL} | {c: "standardise" for c in NUMERIC}
    prepared = Preprocessing.fit_once(artifact_dir(spark, "revenue_driver_slice", data_dir, "steps"), train, steps, spark)
    design = prepared.expressions()
    names = list(design)
    m = grouped_moments(train, {**design, TARGET: F.col(TARGET)}, [])[()]
    model = fit_ridge(m, names, TARGET, RIDGE_ALPHA)
    predict = model.predict_expr(design)

    def r2(df: DataFrame, group_cols: list[str]) -> DataFrame:
        scored = df.withColumn("_p", predict)
        return regression_scores(scored, TARGET, "_p", group_cols, with_median=False).select(*group_cols, F.col("r2").alias("score"))

    test = rows.where(F.col("split") == "test").select(KEY, *NUMERIC, *CATEGORICAL, TARGET)
    imp = permutation_importance(test, KEY, NUMERIC + CATEGORICAL, r2, PERMUTATION_REPEATS, seed=42, purpose="perm")
    stats_imp = box_stats(imp, "importance", ["feature"], whis=10.0)
    base_r2 = r2(test.withColumn("_all", F.lit(0)), ["_all"]).first()["score"]
    ranked = stats_imp.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("mean"), F.asc("feature"))).cast("int")
    )
    return ranked.select(
        "feature",
        F.col("mean").alias("mean_importance"),
        F.col("sd").alias("sd_importance"),
        F.col("n").alias("n_repeats"),
        "rank",
        F.lit(float(base_r2)).alias("test_r2"),
    )
