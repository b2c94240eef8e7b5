"""Looking into fitted models: whom they treat differently, how they age, what they
lean on and where their errors come from.

Each job reads a model fitted elsewhere (or fits one in the same way) and reduces all
rows to means per group, so no result depends on a sample.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.partials import grouped_vector_sums
from ..operators.encoding import EncodedFeature, standard_scale_stats
from ..operators.linear import LinearModel, grouped_moments
from ..operators.logistic import LogisticModel, fit_logistic
from ..sources.loaders import CENSUS_TEXT, WAGE_CATEGORICAL, census_clean, q
from ..sources.store import shared_root
from ..sources.tables import nan_to_null, read_table
from .census import FEATURES, KEY, fit_census_logit
from .wages import EXPLAINED_COLUMNS, TARGET, fit_wage_ridge, wage_split_rows

GRID_POINTS = 100
#: Persons collected from here on are watched, earlier ones are trained on.
WATCHED_FROM = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _probability(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def _share(hit: Column, among: Column) -> Column:
    """Share of ``hit`` among some rows; null if there are none."""
    return F.avg(F.when(among, hit.cast("double")))


def _longest(values: dict[str, Column], name: str, value: str) -> Column:
    """One row per entry of ``values``, with its name."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias(name), x.alias(value)) for k, x in values.items()]))


# ---------------------------------------------------------------- income


def census_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, false alarms and mean chances of the income model on held-out persons, for
    every group of every text column that the model does not see."""
    model, rows = fit_census_logit(spark, data_dir)
    log_odds = model.log_odds_expr()
    test = rows.where(F.col("split") == "test").select(KEY, "label", _probability(log_odds).alias("probability"), (log_odds > 0).alias("taken"))
    texts = census_clean(spark, data_dir).select(KEY, *CENSUS_TEXT)
    groups = _longest({c: F.col(c) for c in CENSUS_TEXT}, "column", "level")  # after the join, which so shuffles each person once
    positive = F.col("label") == 1
    return test.join(texts, KEY).select("label", "probability", "taken", groups).groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
        _share(F.col("taken"), positive).alias("true_positive_rate"),
        _share(F.col("taken"), ~positive).alias("false_positive_rate"),
    )


def census_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted chance of a high income over all train rows as one feature moves
    through its range and the others stay as they are."""
    model, rows = fit_census_logit(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    ends = train.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(FEATURES) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    if ends["lo0"] is None:
        return spark.createDataFrame([], "feature string, point int, value double, mean_probability double")
    grid = np.array([np.linspace(ends[f"lo{i}"], ends[f"hi{i}"], GRID_POINTS) for i in range(len(FEATURES))])
    weights = model.coef / model.scale
    constant = model.intercept - float(weights @ model.center)

    def sums(_, x):
        log_odds = constant + x @ weights
        moved = [log_odds - x[:, i] * w for i, w in enumerate(weights)]
        return np.concatenate([(0.5 + 0.5 * np.tanh(0.5 * (rest[:, None] + w * at))).sum(axis=0) for rest, w, at in zip(moved, weights, grid)])

    total = grouped_vector_sums(train, FEATURES, [], sums, grid.size)[()].reshape(grid.shape)
    n = train.count()
    found = [
        (f, j, float(grid[i, j]), float(total[i, j] / n))
        for i, f in enumerate(FEATURES)
        for j in range(GRID_POINTS if grid[i, 0] < grid[i, -1] else 1)
    ]
    return spark.createDataFrame(found, "feature string, point int, value double, mean_probability double")


def census_model_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the income model on earlier persons and follow it month by month on later ones:
    its balanced accuracy, its mean log-odds, and the part of their move since training
    that goes with each feature."""
    shared_root(spark)
    complete = " and ".join(f"{f} is not null" for f in ["label", *FEATURES])
    rows = census_clean(spark, data_dir).where(complete).select(*FEATURES, "label", "collected_at").checkpoint(eager=True)
    train = rows.where(F.col("collected_at") < F.lit(WATCHED_FROM))
    stats = standard_scale_stats(train, FEATURES)
    scaler = tuple(np.array([getattr(stats[f], part) or 0.0 for f in FEATURES], float) for part in ("mean", "scale"))
    model: LogisticModel = fit_logistic(train, FEATURES, "label", {(): scaler})[()]
    parts = {f: F.lit(float(w)) * z for f, w, z in zip(FEATURES, model.coef, model.z_exprs())}
    means = [F.avg(x).alias(f) for f, x in parts.items()]
    before = train.agg(F.avg(model.log_odds_expr()).alias("prediction"), *means).first()
    utc = F.to_utc_timestamp("collected_at", F.current_timezone())
    right = model.predicted_class_expr() == F.col("label")
    recalls = F.array_compact(F.array(*[_share(right, F.col("label") == label) for label in (0, 1)]))
    months = rows.where(F.col("collected_at") >= F.lit(WATCHED_FROM)).groupBy(F.trunc(F.to_date(utc), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), recalls.alias("recalls"), F.avg(model.log_odds_expr()).alias("mean_prediction"), *means
    )
    recall = F.aggregate("recalls", F.lit(0.0), lambda total, x: total + x) / F.size("recalls")
    shifts = _longest({f: F.col(f) - F.lit(before[f]) for f in FEATURES}, "feature", "shift")
    long = months.select("month", "n", recall.alias("balanced_accuracy"), "mean_prediction", shifts)
    return long.select("month", "feature", "n", "balanced_accuracy", "mean_prediction", F.lit(before["prediction"]).alias("train_prediction"), "shift")


def census_correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every correction of a person's record did to the prediction, through which
    feature most, and whether the decision changed."""
    model, _ = fit_census_logit(spark, data_dir)
    # Dealt by person once, rows need no other shuffle to drop repeats and to order versions.
    raw = read_table(spark, data_dir, "census_income").select(KEY, "loaded_at", *FEATURES).repartition(KEY).dropDuplicates([KEY, "loaded_at"])
    parts = {f: F.lit(float(w)) * z for f, w, z in zip(FEATURES, model.coef, model.z_exprs({f: nan_to_null(f) for f in FEATURES}))}
    versions = raw.select(KEY, "loaded_at", F.struct(*[x.alias(f) for f, x in parts.items()]).alias("now"))
    order = Window.partitionBy(KEY).orderBy("loaded_at")
    pairs = versions.select("*", F.lag("now").over(order).alias("then"), F.row_number().over(order).alias("version")).where("version > 1")

    def log_odds(side: str) -> Column:
        return sum((F.col(side)[f] for f in FEATURES), F.lit(model.intercept))

    changes = {f: F.col("now")[f] - F.col("then")[f] for f in FEATURES}
    largest = F.array_min(F.array(*[F.struct((-F.abs(x)).alias("size"), F.lit(f).alias("feature"), x.alias("change")) for f, x in changes.items()]))
    found = pairs.select(KEY, "loaded_at", log_odds("then").alias("before"), log_odds("now").alias("after"), largest.alias("top"))
    known = F.col("before").isNotNull() & F.col("after").isNotNull()
    moved = known & (F.col("top.size") < 0)
    return found.select(
        KEY,
        "loaded_at",
        "before",
        "after",
        F.when(moved, F.col("top.feature")).alias("top_feature"),
        F.when(moved, F.col("top.change")).alias("top_change"),
        F.when(known, (F.col("before") > 0) != (F.col("after") > 0)).alias("decision_changed"),
    )


# ---------------------------------------------------------------- wages


def raw_terms(model: LinearModel, features: list[EncodedFeature]) -> dict[str, Column]:
    """What each raw column adds to the log wage, as a function of that column alone."""
    _, weights = model.raw_weights()
    terms = {c: F.lit(0.0) for c in EXPLAINED_COLUMNS}
    for f, w in zip(features, map(float, weights)):
        own = q(f.source_column).cast("double") * w if f.level is None else F.when(q(f.source_column) == f.level, w).otherwise(0.0)
        terms[f.source_column] = terms[f.source_column] + own
    return terms


def wage_gap_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's mean log wage lies from the average, and which columns that
    distance goes with."""
    model, _, features, _ = fit_wage_ridge(spark, data_dir)
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    terms = [x.alias(c) for c, x in raw_terms(model, features).items()]
    groups = _longest({c: q(c) for c in WAGE_CATEGORICAL}, "group_column", "level")
    means = [F.avg(q(c)).alias(c) for c in [*EXPLAINED_COLUMNS, TARGET]]
    grouped = train.select(TARGET, F.struct(*terms).alias("terms"), groups).select("group_column", "level", TARGET, "terms.*")
    grouped = grouped.groupBy("group_column", "level").agg(F.count(F.lit(1)).alias("n"), *means)
    overall = train.select(TARGET, *terms).agg(*means).first()
    parts = _longest({c: q(c) - F.lit(overall[c]) for c in EXPLAINED_COLUMNS}, "column", "contribution")
    out = grouped.select("group_column", "level", "n", (F.col(TARGET) - F.lit(overall[TARGET])).alias("gap"), parts)
    return out.select("group_column", "level", "column", "n", "gap", "contribution")


def wage_error_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share out the drop in held-out squared error, from predicting the train average to
    using the whole wage model, among the columns.

    The prediction is a sum over columns, so the loss of any set of columns is a quadratic
    form of second moments, and each pair's interaction falls to both in equal parts.
    """
    model, _, features, _ = fit_wage_ridge(spark, data_dir)
    rows = wage_split_rows(spark, data_dir)
    terms = raw_terms(model, features)
    means = rows.where(F.col("split") == "train").agg(*[F.avg(x).alias(c) for c, x in terms.items()]).first()
    average = np.array([means[c] for c in terms], float)
    shift = np.array([model.raw_weights()[0] + average.sum(), *average])
    moments = grouped_moments(rows.where(F.col("split") == "test"), {TARGET: F.col(TARGET), **terms}, [], shift)[()]
    second = moments.s2 / moments.n
    reduction = 2 * second[0, 1:] - second[1:, 1:].sum(axis=1)
    losses = float(second[0, 0]), float(second[0, 0] - reduction.sum())
    return spark.createDataFrame(
        [(c, float(r), *losses) for c, r in zip(terms, reduction)], "column string, loss_reduction double, base_loss double, model_loss double"
    )
