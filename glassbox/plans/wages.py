"""Wage interviews: how stable are the coefficients of a log-wage ridge?

The jobs share one modelling table (valid interviews), one keyed holdout
split, one train-learned one-hot encoding and ridge fits computed from
distributed moments. Cross-validation runs all 25 fold fits from a single
grouped aggregation of (repeat, fold) moments.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ..functions.keyed import keyed_hash
from ..functions.metrics import regression_scores
from ..functions.quantiles import approx_quantile_columns, box_stats
from ..operators import charts
from ..operators.encoding import (
    EncodedFeature,
    category_levels,
    feature_lineage,
    one_hot_exprs,
    one_hot_features,
    ordinal_expr,
)
from ..operators.exact_tree import exact_regression_tree
from ..operators.explain import Product, explain
from ..operators.linear import (
    LinearModel,
    Moments,
    fit_ridge,
    grouped_moments,
    loo_mse_by_alpha,
    moments_from_long,
    moments_table,
    r2_from_moments,
)
from ..operators.preprocessing import Preprocessing
from ..operators.splits import holdout_split, repeated_kfold
from ..sources.loaders import (
    WAGE_CATEGORICAL,
    WAGE_KEY,
    WAGE_NUMERIC,
    q,
    wage_quarantine,
    wage_rows,
)
from ..sources.store import artifact_dir, write_once
from ..sources.tables import read_table

# Ridge penalty of the log-wage model: effectively unpenalised least squares.
RIDGE_ALPHA = 1e-10
# Penalty grid for the leave-one-out search: 10^k for k = -10..10.
PENALTY_GRID = [10.0**k for k in range(-10, 11)]
N_SPLITS, N_REPEATS = 5, 5
TARGET = "log10_wage"


# ---------------------------------------------------------------- shared steps


def wage_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interviews with a keyed train/test split (a quarter held out)."""
    return holdout_split(wage_rows(spark, data_dir), WAGE_KEY, seed=42, purpose="split")


def wage_encoding(spark: SparkSession, data_dir: str) -> tuple[dict, list[EncodedFeature]]:
    """Vocabularies learned on train rows once per input, and the design columns:
    one-hot categories (two-level columns keep their second level), then the
    numeric columns as they are."""
    steps = {c: "one_hot" for c in WAGE_CATEGORICAL} | {c: "pass" for c in WAGE_NUMERIC}
    path = artifact_dir(spark, "wage_model", data_dir, "steps")
    prepared = Preprocessing.fit_once(path, lambda: wage_split_rows(spark, data_dir).where(F.col("split") == "train"), steps, spark)
    return prepared.levels, [EncodedFeature(*f) for f in prepared.features()]


def wage_design(rows: DataFrame, levels: dict, features: list[EncodedFeature], unseen: str = "error") -> DataFrame:
    """The encoded design matrix next to key, split and targets."""
    indicators = [f for f in features if f.level is not None]
    return rows.select(
        WAGE_KEY,
        "split",
        *one_hot_exprs(indicators, levels, unseen=unseen),
        *[q(f.name).cast("double").alias(f.name) for f in features if f.level is None],
        "WAGE",
        TARGET,
    )


def fit_wage_ridge(spark: SparkSession, data_dir: str):
    """The log-wage ridge on raw one-hot + numeric features, fitted on train
    rows from one moments aggregation. Returns (model, design, features,
    train moments)."""
    rows = wage_split_rows(spark, data_dir)
    levels, features = wage_encoding(spark, data_dir)
    design = wage_design(rows, levels, features)
    names = [f.name for f in features]
    variables = {n: q(n) for n in [*names, TARGET]}
    m = grouped_moments(design.where(F.col("split") == "train"), variables, [])[()]
    model = fit_ridge(m, names, TARGET, RIDGE_ALPHA)
    return model, design, features, m


def with_wage_prediction(design: DataFrame, model: LinearModel) -> DataFrame:
    """Adds ``prediction`` = 10^(linear predictor), in dollars per hour."""
    return design.withColumn("prediction", F.pow(F.lit(10.0), model.predict_expr()))


# ---------------------------------------------------------------- loading


def load_wage_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean modelling table of wage interviews, written once to shared
    storage; rejected interviews are written beside it with the reason."""
    write_once(wage_quarantine(spark, data_dir), artifact_dir(spark, "load_wage_survey", data_dir, "quarantine"))
    clean = write_once(wage_rows(spark, data_dir), artifact_dir(spark, "load_wage_survey", data_dir, "clean"))
    return clean.select(
        WAGE_KEY, *WAGE_NUMERIC, *[q(c) for c in WAGE_CATEGORICAL], "WAGE", TARGET
    )


# ---------------------------------------------------------------- splits and encodings


def wage_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid interview's keyed assignment to train or test."""
    return wage_split_rows(spark, data_dir).select(WAGE_KEY, "split")


def wage_repeated_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five keyed folds in each of five repeats for every valid interview."""
    folds = repeated_kfold(wage_rows(spark, data_dir), WAGE_KEY, N_SPLITS, N_REPEATS, seed=0, purpose="kfold")
    return folds.select(WAGE_KEY, F.col("repeat").cast("int").alias("repeat"), "fold")


def wage_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values of every train and test interview in long form; an
    unseen test level fails the job."""
    rows = wage_split_rows(spark, data_dir)
    levels, features = wage_encoding(spark, data_dir)
    indicators = [f for f in features if f.level is not None]
    wide = rows.select(WAGE_KEY, *one_hot_exprs(indicators, levels, unseen="error"))
    return wide.unpivot([WAGE_KEY], [f.name for f in indicators], "feature", "value")


def wage_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded design columns in order, with their source column and level."""
    _, features = wage_encoding(spark, data_dir)
    return feature_lineage(spark, features)


def wage_feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and sample standard deviation of each encoded feature over
    train rows (one unpivot + grouped aggregate with map-side combine)."""
    rows = wage_split_rows(spark, data_dir)
    levels, features = wage_encoding(spark, data_dir)
    design = wage_design(rows, levels, features).where(F.col("split") == "train")
    long = design.unpivot([WAGE_KEY], [f.name for f in features], "feature", "value")
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )


# ---------------------------------------------------------------- the fitted ridge


def _coefficient_frame(spark: SparkSession, model: LinearModel, m: Moments) -> DataFrame:
    rows = []
    for j, name in enumerate(model.features):
        i = m.index(name)
        sd = math.sqrt(max(m.scatter[i, i], 0.0) / (m.n - 1)) if m.n > 1 else None
        coef = float(model.coef[j])
        rows.append((name, coef, sd, None if sd is None else coef * sd))
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("coef", DoubleType()),
            StructField("feature_sd", DoubleType()),
            StructField("scaled_coef", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def wage_coefficient_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the log-wage ridge and publish its coefficients with the sample
    sd of each feature over train rows (coef x sd is comparable across
    features). Also writes the quarantine, the median absolute error per
    split and the test predictions to shared storage."""
    model, design, _, m = fit_wage_ridge(spark, data_dir)
    job = "wage_coefficient_study"
    write_once(wage_quarantine(spark, data_dir), artifact_dir(spark, job, data_dir, "quarantine"))
    scored = with_wage_prediction(design, model)
    write_once(
        regression_scores(scored, "WAGE", "prediction", ["split"]).select("split", "n", "median_absolute_error"),
        artifact_dir(spark, job, data_dir, "median_absolute_error"),
    )
    write_once(
        scored.where(F.col("split") == "test").select(WAGE_KEY, "WAGE", "prediction"),
        artifact_dir(spark, job, data_dir, "test_predictions"),
    )
    coefs = _coefficient_frame(spark, model, m)
    return write_once(coefs, artifact_dir(spark, job, data_dir, "coefficients"))


def wage_ridge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median / mean absolute error, percentage error and R^2 of the ridge in
    dollars per hour, on train and test rows."""
    model, design, _, _ = fit_wage_ridge(spark, data_dir)
    return regression_scores(with_wage_prediction(design, model), "WAGE", "prediction", ["split"])


def wage_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth against prediction for every held-out interview."""
    model, design, _, _ = fit_wage_ridge(spark, data_dir)
    test = with_wage_prediction(design, model).where(F.col("split") == "test")
    return test.select(WAGE_KEY, "WAGE", "prediction", (F.col("WAGE") - F.col("prediction")).alias("residual"))


def wage_median_error_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median absolute error per split from a bounded sketch
    (rank error at most n / 10,000), for inputs too large for exact ranks."""
    model, design, _, _ = fit_wage_ridge(spark, data_dir)
    scored = with_wage_prediction(design, model).withColumn("_ae", F.abs(F.col("WAGE") - F.col("prediction")))
    return approx_quantile_columns(scored, "_ae", ["split"], {"median_absolute_error": 0.5}, accuracy=10_000)


EXPLAINED_COLUMNS = [*WAGE_CATEGORICAL, *WAGE_NUMERIC]
SHAP_BACKGROUND_ROWS = 100


def wage_exact_shap_sampled_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values (a category's indicators move together) of the
    log-wage ridge for each held-out interview, against 100 train rows chosen
    by smallest keyed hash.

    The predictor is a sum over the raw columns, so a column's value over all
    coalitions is its own term minus that term's background mean."""
    model, design, features, _ = fit_wage_ridge(spark, data_dir)
    train = design.where(F.col("split") == "train").withColumn("_h", keyed_hash(WAGE_KEY, 42, "background"))
    terms = wage_terms(model, features)
    drawn = train.orderBy("_h", WAGE_KEY).limit(SHAP_BACKGROUND_ROWS)
    means = drawn.agg(*[F.avg(term).alias(c) for c, term in terms.items()]).first()
    values = [
        F.struct(F.lit(c).alias("column"), (term - F.lit(means[c])).alias("shap")) for c, term in terms.items()
    ]
    test = design.where(F.col("split") == "test")
    return test.select(WAGE_KEY, F.explode(F.array(*values)).alias("_e")).select(WAGE_KEY, "_e.column", "_e.shap")


def wage_terms(model: LinearModel, features: list[EncodedFeature]) -> dict[str, Column]:
    """What each raw column adds to the log-wage predictor."""
    _, weights = model.raw_weights()
    return {
        c: sum((F.lit(float(w)) * q(f.name) for f, w in zip(features, weights) if f.source_column == c), F.lit(0.0))
        for c in EXPLAINED_COLUMNS
    }


def wage_dollar_function(spark: SparkSession, data_dir: str) -> tuple[Product, DataFrame]:
    """The predicted wage in dollars per hour, and the rows it applies to. Dollars are a
    power of the linear predictor and so a product of one factor per raw column."""
    model, design, features, _ = fit_wage_ridge(spark, data_dir)
    factors = {c: F.pow(F.lit(10.0), term) for c, term in wage_terms(model, features).items()}
    return Product(10.0 ** model.raw_weights()[0], factors), design


def wage_dollar_exact_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved each held-out interview's predicted wage, in dollars per hour:
    exact Shapley values against all train rows."""
    dollars, design = wage_dollar_function(spark, data_dir)
    found = explain(dollars, design.where(F.col("split") == "test"), WAGE_KEY, design.where(F.col("split") == "train"))
    return found.select(WAGE_KEY, F.col("feature").alias("column"), "shap", "base_value", "prediction")


def wage_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of one regression tree of depth four that explains hourly wages:
    the numbers behind a tree diagram. Categories are coded by their sorted
    train levels."""
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    levels = category_levels(train, WAGE_CATEGORICAL)
    coded = train.select(*[ordinal_expr(c, levels[c]).alias(c) for c in WAGE_CATEGORICAL], *WAGE_NUMERIC, "WAGE")
    return exact_regression_tree(coded, [*WAGE_CATEGORICAL, *WAGE_NUMERIC], "WAGE", max_depth=4)


# ---------------------------------------------------------------- chart statistics


def wage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin density histogram of train wages."""
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    return charts.density_histogram(train, "WAGE", 30)


def wage_box_stats_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of WAGE per occupation."""
    stats = box_stats(wage_rows(spark, data_dir), "WAGE", ["OCCUPATION"], whis=1.5)
    return stats.select("OCCUPATION", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def wage_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the numeric columns over train rows."""
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    return charts.gaussian_kde(train, ["EDUCATION", "EXPERIENCE", "AGE", "WAGE"], 200)


def wage_pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation for each ordered pair of numeric
    columns over train rows."""
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    return charts.pairwise_regression(train, ["EDUCATION", "EXPERIENCE", "AGE", "WAGE"])


def wage_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 wage against education: the least-squares line with a 95%
    Poisson-bootstrap band (1,000 keyed replicates) at 0..20 years."""
    train = wage_split_rows(spark, data_dir).where(F.col("split") == "train")
    return charts.bootstrap_line_band(
        train, WAGE_KEY, F.col("EDUCATION"), F.col(TARGET), [float(x) for x in range(21)], replicates=1000, seed=42
    )


# ---------------------------------------------------------------- cross-validation


def _cv_variables(levels: dict, numeric: list[str]) -> dict[str, Column]:
    indicators = one_hot_features(levels, WAGE_CATEGORICAL, drop_if_binary=False)
    variables = {f.name: F.when(q(f.source_column) == F.lit(f.level), 1.0).otherwise(0.0) for f in indicators}
    for c in numeric:
        variables[c] = q(c).cast("double")
    variables[TARGET] = F.col(TARGET)
    return variables


def wage_fold_moments(spark: SparkSession, data_dir: str, numeric: list[str]) -> tuple[dict, dict]:
    """Moments of every (repeat, fold) group for the given numeric columns,
    from one aggregation over the keyed folds, persisted once so a rerun
    resumes from them. Returns (moments by (repeat, fold), global levels)."""
    rows = wage_rows(spark, data_dir)
    levels = category_levels(rows, WAGE_CATEGORICAL)
    variables = _cv_variables(levels, numeric)
    names = list(variables)
    centre = rows.agg(*[F.avg(variables[c]).alias(c) for c in [*numeric, TARGET]]).first()
    shift = np.array([centre[n] if n in numeric or n == TARGET else 0.0 for n in names], dtype=float)
    folds = repeated_kfold(rows, WAGE_KEY, N_SPLITS, N_REPEATS, seed=0, purpose="kfold")
    tag = "_".join(numeric)
    table = moments_table(folds, variables, ["repeat", "fold"], shift)
    stored = write_once(table, artifact_dir(spark, "wage_cross_validation", data_dir, f"fold_moments_{tag}"))
    raw = moments_from_long(stored.collect(), names, ["repeat", "fold"], shift)
    return {(int(r), int(k)): m for (r, k), m in raw.items()}, levels


def _fit_vocabulary(m: Moments, levels: dict) -> list[str]:
    kept = []
    for c in WAGE_CATEGORICAL:
        present = [lv for lv in levels.get(c, []) if m.s1[m.index(f"{c}_{lv}")] > 0.5]
        if len(present) == 2:
            present = present[1:]
        kept += [f"{c}_{lv}" for lv in present]
    return kept


def cross_validated_ridge(
    spark: SparkSession, data_dir: str, numeric: list[str], alpha: float = RIDGE_ALPHA
) -> list[dict]:
    """All 25 fold fits of the standardised log-wage ridge from fold moments.

    Each fit trains on the other four folds of its repeat (their moments
    summed), learns its own vocabulary and scaler from those moments, and
    is scored on its held-out fold's moments.
    """
    by_fold, levels = wage_fold_moments(spark, data_dir, numeric)
    fits = []
    for r in range(N_REPEATS):
        for k in range(N_SPLITS):
            if (r, k) not in by_fold:
                continue
            parts = [by_fold[(r, j)] for j in range(N_SPLITS) if j != k and (r, j) in by_fold]
            train = parts[0]
            for p in parts[1:]:
                train = train + p
            test = by_fold[(r, k)]
            features = _fit_vocabulary(train, levels) + list(numeric)
            model = fit_ridge(train, features, TARGET, alpha, standardize=list(numeric))
            sds = []
            for j, f in enumerate(features):
                i = train.index(f)
                sds.append(float(math.sqrt(max(train.scatter[i, i], 0.0) / train.n) / model.scale[j]))
            fits.append(
                {
                    "repeat": r,
                    "fold": k,
                    "model": model,
                    "train_sd": sds,
                    "train_r2": r2_from_moments(model, train, TARGET),
                    "test_r2": r2_from_moments(model, test, TARGET),
                }
            )
    return fits


_CV_COEF_SCHEMA = StructType(
    [
        StructField("repeat", IntegerType()),
        StructField("fold", IntegerType()),
        StructField("feature", StringType()),
        StructField("coef", DoubleType()),
        StructField("train_r2", DoubleType()),
        StructField("test_r2", DoubleType()),
    ]
)


def _cv_coefficient_rows(fits: list[dict]) -> list[tuple]:
    return [
        (f["repeat"], f["fold"], name, float(f["model"].coef[j]), f["train_r2"], f["test_r2"])
        for f in fits
        for j, name in enumerate(f["model"].features)
    ]


def wage_cross_validated_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and R^2 (log10 units) of the 25 repeated-fold ridge fits;
    the fold moments and the coefficient table are persisted once."""
    fits = cross_validated_ridge(spark, data_dir, WAGE_NUMERIC)
    coefs = spark.createDataFrame(_cv_coefficient_rows(fits), _CV_COEF_SCHEMA)
    return write_once(coefs, artifact_dir(spark, "wage_cross_validation", data_dir, "coefficients_EDUCATION_EXPERIENCE_AGE"))


def wage_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample sd of train and test R^2 over the 25 fits."""
    fits = cross_validated_ridge(spark, data_dir, WAGE_NUMERIC)
    scores = spark.createDataFrame(
        [(f["repeat"], f["fold"], "train_r2", f["train_r2"]) for f in fits]
        + [(f["repeat"], f["fold"], "test_r2", f["test_r2"]) for f in fits],
        "repeat int, fold int, score string, value double",
    )
    return scores.groupBy("score").agg(
        F.count("value").cast("int").alias("n_fits"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )


def wage_coefficient_covariation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AGE and EXPERIENCE coefficients of each fold fit, with their
    correlation over all fits (negative for collinear features)."""
    fits = cross_validated_ridge(spark, data_dir, WAGE_NUMERIC)
    pairs = []
    for f in fits:
        names = f["model"].features
        pairs.append(
            (f["repeat"], f["fold"], float(f["model"].coef[names.index("AGE")]), float(f["model"].coef[names.index("EXPERIENCE")]))
        )
    df = spark.createDataFrame(pairs, "repeat int, fold int, age_coef double, experience_coef double")
    corr = df.agg(F.corr("age_coef", "experience_coef")).first()[0]
    return df.withColumn("corr", F.lit(corr).cast("double"))


def wage_coefficient_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics (whiskers at 10 x IQR), mean and sd of each
    coefficient over the 25 fold fits."""
    fits = cross_validated_ridge(spark, data_dir, WAGE_NUMERIC)
    coefs = spark.createDataFrame(_cv_coefficient_rows(fits), _CV_COEF_SCHEMA)
    stats = box_stats(coefs, "coef", ["feature"], whis=10.0)
    return stats.select(
        "feature", F.col("n").cast("int").alias("n_fits"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "mean", "sd"
    )


def wage_ablation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold fits without AGE; each coefficient scaled by the population sd of
    its encoded feature over that fit's train rows."""
    fits = cross_validated_ridge(spark, data_dir, ["EDUCATION", "EXPERIENCE"])
    rows = [
        (f["repeat"], f["fold"], name, float(f["model"].coef[j]), f["train_sd"][j], float(f["model"].coef[j]) * f["train_sd"][j])
        for f in fits
        for j, name in enumerate(f["model"].features)
    ]
    return spark.createDataFrame(
        rows, "repeat int, fold int, feature string, coef double, train_sd double, scaled_coef double"
    )


def penalty_search(spark: SparkSession, data_dir: str) -> tuple[list[tuple], float]:
    """Leave-one-out error of the standardised ridge on train rows for every
    penalty of the grid, in one pass; returns (rows, chosen alpha)."""
    rows = wage_split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    levels = category_levels(train, WAGE_CATEGORICAL)
    variables = _cv_variables(levels, WAGE_NUMERIC)
    m = grouped_moments(train, variables, [])[()]
    features = _fit_vocabulary(m, levels) + WAGE_NUMERIC
    loo = loo_mse_by_alpha(train, variables, F.col(TARGET), m, features, TARGET, PENALTY_GRID, standardize=WAGE_NUMERIC)
    best = min(PENALTY_GRID, key=lambda a: (loo[a], a))
    return [(a, loo[a], a == best) for a in PENALTY_GRID], best


def wage_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error per penalty and the chosen one; the 25 fold fits
    refitted with the chosen penalty are written to shared storage."""
    rows, best = penalty_search(spark, data_dir)
    fits = cross_validated_ridge(spark, data_dir, WAGE_NUMERIC, alpha=best)
    write_once(
        spark.createDataFrame(_cv_coefficient_rows(fits), _CV_COEF_SCHEMA),
        artifact_dir(spark, "wage_penalty_search", data_dir, f"fold_coefficients_alpha_{best:g}"),
    )
    schema = StructType(
        [StructField("alpha", DoubleType()), StructField("loo_mse", DoubleType()), StructField("chosen", BooleanType())]
    )
    return spark.createDataFrame(rows, schema)


def wage_coefficient_stability_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the fold coefficients in three variants: all features,
    AGE dropped (coefficients scaled by their train sd), and the penalty
    chosen by leave-one-out. One row per (variant, feature) with box
    statistics over the 25 fits."""
    _, best = penalty_search(spark, data_dir)
    variants = [
        ("all_features", cross_validated_ridge(spark, data_dir, WAGE_NUMERIC), False),
        ("age_dropped", cross_validated_ridge(spark, data_dir, ["EDUCATION", "EXPERIENCE"]), True),
        ("tuned_penalty", cross_validated_ridge(spark, data_dir, WAGE_NUMERIC, alpha=best), False),
    ]
    rows = []
    for name, fits, scaled in variants:
        for f in fits:
            for j, feat in enumerate(f["model"].features):
                c = float(f["model"].coef[j])
                rows.append((name, f["repeat"], f["fold"], feat, c * f["train_sd"][j] if scaled else c))
    coefs = spark.createDataFrame(rows, "variant string, repeat int, fold int, feature string, coef double")
    stats = box_stats(coefs, "coef", ["variant", "feature"], whis=10.0)
    return stats.select(
        "variant",
        "feature",
        F.col("n").cast("int").alias("n_fits"),
        "mean",
        "sd",
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
    ).withColumn("alpha", F.when(F.col("variant") == "tuned_penalty", F.lit(best)).otherwise(F.lit(RIDGE_ALPHA)))


def wage_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first interviews by respondent, as stored, with features and target."""
    table = read_table(spark, data_dir, "wage_survey").drop("interviewed_at", "received_at")
    first = table.select("respondent_id").distinct().orderBy("respondent_id").limit(rows)
    return table.join(F.broadcast(first), "respondent_id").dropDuplicates(["respondent_id"])
