"""Census income: is a standardised logistic model good enough to explain,
and what do its coefficients, permutation importances and Shapley values
say?

The modelling table is each person's latest version with a readable label
and complete numeric features. It is checkpointed to the shared folder
once per job, because the Newton fits pass over it several times.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ..functions.keyed import keyed_hash
from ..functions.metrics import classification_scores
from ..functions.partials import grouped_vector_sums
from ..functions.quantiles import approx_quantile_columns, box_stats, with_group
from ..operators.encoding import standard_scale_stats, standardized
from ..operators.explain import Linear, explain_packed
from ..operators.linear import grouped_moments
from ..operators.logistic import LogisticModel, fit_logistic
from ..operators.permutation import permutation_importance, permuted_rows
from ..operators.shapley import (
    shap_additivity,
    shap_beeswarm,
    shap_force,
    shap_global,
    shap_waterfall,
    unpacked,
)
from ..operators.splits import holdout_split, repeated_stratified_kfold
from ..sources.loaders import (
    CENSUS_KEY,
    CENSUS_NUMERIC,
    CENSUS_TEXT,
    census_clean,
    census_labelled_rows,
    census_latest,
    census_model_rows,
)
from ..sources.lookup import store_sorted, take_rows
from ..sources.store import artifact_dir, committed_attempt, shared_root, write_once
from ..sources.tables import nan_to_null, read_table

FEATURES = CENSUS_NUMERIC
KEY = CENSUS_KEY
N_SPLITS, N_REPEATS = 5, 5
PERMUTATION_REPEATS = 10
BACKGROUND_ROWS = 100
EXTREME_PERSONS = 10


# ---------------------------------------------------------------- loading


def load_census_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per person with normalised text and an integer label,
    written once; rows whose label cannot be read go to a quarantine table
    with the reason."""
    clean = census_clean(spark, data_dir)
    quarantine = clean.where(F.col("label").isNull()).withColumn(
        "reason", F.concat(F.lit("unreadable class label: "), F.coalesce(F.col("raw_class"), F.lit("NULL")))
    )
    write_once(quarantine, artifact_dir(spark, "load_census_income", data_dir, "quarantine"))
    good = clean.where(F.col("label").isNotNull()).select(
        KEY, *FEATURES, *CENSUS_TEXT, "label", "collected_at", "loaded_at"
    )
    return write_once(good, artifact_dir(spark, "load_census_income", data_dir, "clean"))


def census_catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, numeric features in declared order and target of the raw census
    table, chosen by the roles and kinds of the feature catalog."""
    catalog = read_table(spark, data_dir, "feature_catalog").where(F.col("dataset") == "census_income")
    entries = catalog.select("column_name", "position", "role", "kind").distinct().collect()
    by_position = sorted(entries, key=lambda r: (r["position"], r["column_name"]))
    keys = [r["column_name"] for r in by_position if r["role"] == "key"]
    features = [r["column_name"] for r in by_position if r["role"] == "feature" and r["kind"] == "numeric"]
    targets = [r["column_name"] for r in by_position if r["role"] == "target"]
    raw = read_table(spark, data_dir, "census_income")
    return raw.select(*[F.col(f"`{c}`") for c in [*keys, *features, *targets]])


def census_hours_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly-hours quartiles per enumeration area over every
    person's latest version; sketches keep memory bounded even for the hot
    area, and partial aggregation spreads it across tasks."""
    latest = census_latest(spark, data_dir, [KEY, "enumeration_area", "hours_per_week"])
    rows = latest.select("enumeration_area", nan_to_null("hours_per_week").alias("hours_per_week"))
    return approx_quantile_columns(
        rows, "hours_per_week", ["enumeration_area"], {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy=10_000
    )


# ---------------------------------------------------------------- splits and scaling


def census_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows, committed once: splits and folds pass over them several times, and
    finding each person's latest version takes a shuffle."""
    path = artifact_dir(spark, "census_model", data_dir, "rows")
    return write_once(census_model_rows(spark, data_dir), path)


def census_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with the keyed train/test split, committed once to the
    shared folder; later jobs read them back instead of recomputing."""
    path = artifact_dir(spark, "census_model", data_dir, "split_rows")
    if committed_attempt(spark, path) is None:
        return write_once(holdout_split(census_stored_rows(spark, data_dir), KEY, seed=42, purpose="split"), path)
    return spark.read.parquet(committed_attempt(spark, path))


def census_repeated_stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-balanced keyed folds in each of five repeats per person."""
    rows = census_labelled_rows(spark, data_dir).select(KEY, "label")
    folds = repeated_stratified_kfold(rows, KEY, "label", N_SPLITS, N_REPEATS, seed=0, purpose="stratkfold")
    return folds.select(KEY, F.col("repeat").cast("int").alias("repeat"), "label", "fold")


def census_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric value standardised by train mean and population sd
    (learned on train rows only), for train and test rows; NULL stays NULL."""
    rows = holdout_split(census_labelled_rows(spark, data_dir), KEY, seed=42, purpose="split")
    stats = standard_scale_stats(rows.where(F.col("split") == "train"), FEATURES)
    parts = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), standardized(f, stats[f]).alias("z"))
                for f in FEATURES
            ]
        )
    ).alias("_e")
    return rows.select(KEY, "split", parts).select(KEY, "_e.feature", "split", "_e.value", "_e.z")


# ---------------------------------------------------------------- the logistic model


def fit_census_logit(spark: SparkSession, data_dir: str) -> tuple[LogisticModel, DataFrame]:
    """The standardised L2 logistic model fitted on train rows."""
    rows = census_split_rows(spark, data_dir)
    path = artifact_dir(spark, "census_model", data_dir, "coefficients")
    if committed_attempt(spark, path) is None:
        train = rows.where(F.col("split") == "train")
        stats = standard_scale_stats(train, FEATURES)
        center = np.array([stats[f].mean for f in FEATURES], dtype=float)
        scale = np.array([stats[f].scale for f in FEATURES], dtype=float)
        fitted = fit_logistic(train, FEATURES, "label", {(): (center, scale)})[()]
        table = spark.createDataFrame(
            [("(intercept)", -1, 0.0, 1.0, fitted.intercept)]
            + [(f, j, float(center[j]), float(scale[j]), float(fitted.coef[j])) for j, f in enumerate(FEATURES)],
            "term string, position int, center double, scale double, coef double",
        )
        write_once(table, path)
    stored = {r["term"]: r for r in spark.read.parquet(committed_attempt(spark, path)).collect()}
    model = LogisticModel(
        list(FEATURES),
        float(stored["(intercept)"]["coef"]),
        np.array([stored[f]["coef"] for f in FEATURES]),
        np.array([stored[f]["center"] for f in FEATURES]),
        np.array([stored[f]["scale"] for f in FEATURES]),
    )
    return model, rows


def _scored(rows: DataFrame, model: LogisticModel) -> DataFrame:
    return rows.withColumn("predicted", model.predicted_class_expr())


def census_logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and balanced accuracy on train and test rows."""
    model, rows = fit_census_logit(spark, data_dir)
    return classification_scores(_scored(rows, model), "label", "predicted", ["split"])


def census_accuracy_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and positive rate per enumeration area. The grouped
    aggregate combines map-side, so the hot area costs one partial buffer
    per task rather than one task holding all its rows."""
    model, rows = fit_census_logit(spark, data_dir)
    test = _scored(rows.where(F.col("split") == "test"), model)
    return test.groupBy("enumeration_area").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )


def _balanced_accuracy_score(model: LogisticModel):
    def score(df: DataFrame, group_cols: list[str]) -> DataFrame:
        cs = classification_scores(_scored(df, model), "label", "predicted", group_cols)
        return cs.select(*group_cols, F.col("balanced_accuracy").alias("score"))

    return score


def census_permutation_importance_table(model: LogisticModel, rows: DataFrame) -> DataFrame:
    test = rows.where(F.col("split") == "test").select(KEY, *FEATURES, "label")
    return permutation_importance(
        test, KEY, FEATURES, _balanced_accuracy_score(model), PERMUTATION_REPEATS, seed=42, purpose="perm", shuffle=permuted_rows
    )


def census_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in test balanced accuracy when each raw feature is shuffled by a
    keyed permutation, ten repeats, model not refitted."""
    model, rows = fit_census_logit(spark, data_dir)
    return census_permutation_importance_table(model, rows)


def census_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean permutation importance, with sample sd and box
    statistics (whiskers at 10 x IQR) over the repeats."""
    model, rows = fit_census_logit(spark, data_dir)
    imp = census_permutation_importance_table(model, rows)
    stats = box_stats(imp, "importance", ["feature"], whis=10.0)
    ranked = stats.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean"), F.asc("feature"))).cast("int"))
    return ranked.select("feature", "mean", "sd", "q1", "median", "q3", "whisker_lo", "whisker_hi", "rank")


def census_logit_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 x 5 repeated stratified cross-validation of the standardised logistic
    model: every fold's scaler comes from summed fold moments, all 25 models
    advance together one Newton pass at a time, and one more pass scores
    train and test balanced accuracy per fit."""
    return cross_validated_logit(spark, data_dir)


class FoldDesign:
    """Rows with the fold they have in every repeat, as the fits of all folds see them.

    Rows are standardised once, for all fits together. Each fit's own standardised features
    are a linear map of these, so its coefficients, gradients and Hessians are as well.
    """

    columns = [*FEATURES, "label", *[f"fold{r}" for r in range(N_REPEATS)]]

    def __init__(self, scalers: dict):
        p = len(FEATURES)
        self.center = np.mean([center for center, _ in scalers.values()], axis=0) if scalers else np.zeros(p)
        self.scale = np.mean([scale for _, scale in scalers.values()], axis=0) if scalers else np.ones(p)
        self.maps = {}
        for key, (center, scale) in scalers.items():
            self.maps[key] = np.diag([1.0, *(self.scale / scale)])
            self.maps[key][0, 1:] = (self.center - center) / scale

    def weights(self, theta: dict) -> np.ndarray:
        """Intercept and coefficients of each fit, a column per fit, for :meth:`rows`."""
        return np.array([self.maps[key] @ th for key, th in theta.items()]).T

    def rows(self, x: np.ndarray) -> np.ndarray:
        p = len(FEATURES)
        return np.hstack([np.ones((len(x), 1)), (x[:, :p] - self.center) / self.scale])

    @staticmethod
    def tested(x: np.ndarray, keys: list) -> np.ndarray:
        """Whether a row is in the fold that each fit leaves out; NaN where it has no fold."""
        fold = x[:, len(FEATURES) + 1 :][:, [r for r, _ in keys]]
        return np.where(np.isnan(fold), np.nan, fold == np.array([k for _, k in keys]))


def fold_columns() -> list[Column]:
    """The fold of a (row, repeat) in its repeat's own column, null in the others."""
    return [F.when(F.col("repeat") == r, F.col("fold")).alias(f"fold{r}") for r in range(N_REPEATS)]


def fit_fold_logits(folds: DataFrame, scalers: dict, l2: float = 1.0, max_iter: int = 100, tol: float = 1e-10):
    """Newton fits of every (repeat, fold) model from rows that carry their fold per repeat,
    in a row each or in columns ``fold0``, ``fold1``...: in each pass NumPy evaluates the
    gradients and Hessians of all fits with a few matrix products."""
    p = len(FEATURES)
    if "repeat" in folds.columns:
        folds = folds.select(*FEATURES, "label", *fold_columns())
    design = FoldDesign(scalers)
    upper = np.triu_indices(p + 1)
    theta = {key: np.zeros(p + 1) for key in scalers}
    done: dict = {}
    penalty = np.full(p + 1, l2)
    penalty[0] = 0.0
    for it in range(1, max_iter + 1):
        active = [key for key in theta if key not in done]
        if not active:
            break
        weights = design.weights({key: theta[key] for key in active})

        def grad_hess(_, x, active=active, weights=weights):
            u = design.rows(x)
            trained = design.tested(x, active) == 0
            prob = 0.5 * (1.0 + np.tanh(0.5 * (u @ weights)))
            gradients = u.T @ ((prob - x[:, p : p + 1]) * trained)
            hessians = (u[:, upper[0]] * u[:, upper[1]]).T @ (prob * (1.0 - prob) * trained)
            return np.vstack([gradients, hessians]).ravel()

        slots = p + 1 + len(upper[0])
        sums = grouped_vector_sums(folds, design.columns, [], grad_hess, slots * len(active))
        parts = sums.get((), np.zeros(slots * len(active))).reshape(slots, len(active))
        for key, part in zip(active, parts.T):
            th, own = theta[key], design.maps[key]
            h = np.zeros((p + 1, p + 1))
            h[upper] = part[p + 1 :]
            h = h + np.triu(h, 1).T
            g = own.T @ part[: p + 1] + penalty * th
            step = np.linalg.lstsq(own.T @ h @ own + np.diag(penalty), g, rcond=None)[0]
            theta[key] = th - step
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(theta[key]))):
                done[key] = it
    if len(done) < len(theta):
        raise RuntimeError(f"{len(theta) - len(done)} of {len(theta)} fits did not converge in {max_iter} Newton steps")
    return {
        key: LogisticModel(list(FEATURES), float(th[0]), th[1:].copy(), scalers[key][0], scalers[key][1], done.get(key, max_iter))
        for key, th in theta.items()
    }


def census_fold_rows(rows: DataFrame) -> DataFrame:
    """Each person once, with the fold of every repeat in columns ``fold0``, ``fold1``...
    Only keys and labels are ranked; the features join them afterwards."""
    folds = repeated_stratified_kfold(rows.select(KEY, "label"), KEY, "label", N_SPLITS, N_REPEATS, seed=0, purpose="stratkfold")
    own = folds.select(KEY, *fold_columns()).groupBy(KEY).agg(*[F.max(f"fold{r}").alias(f"fold{r}") for r in range(N_REPEATS)])
    return with_group(rows, own, [KEY])


def cross_validated_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    rows = census_stored_rows(spark, data_dir).select(KEY, *FEATURES, "label")
    folds = census_fold_rows(rows).checkpoint(eager=True)
    variables = {f: F.col(f) for f in FEATURES}
    centre = rows.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    shift = np.array([centre[f] or 0.0 for f in FEATURES], dtype=float)
    long = folds.select(*FEATURES, F.posexplode(F.array(*[f"fold{r}" for r in range(N_REPEATS)])).alias("repeat", "fold"))
    by_fold = grouped_moments(long, variables, ["repeat", "fold"], shift)
    scalers = {}
    for r in range(N_REPEATS):
        for k in range(N_SPLITS):
            parts = [m for (rr, kk), m in by_fold.items() if rr == r and kk != k]
            if not parts:
                continue
            train = parts[0]
            for part in parts[1:]:
                train = train + part
            sd = np.sqrt(np.maximum(np.diag(train.scatter), 0.0) / train.n)
            scalers[(r, k)] = (train.mean, np.where(sd > 0, sd, 1.0))
    models = fit_fold_logits(folds, scalers)
    p, keys = len(FEATURES), sorted(models)
    design = FoldDesign(scalers)
    weights = design.weights({key: np.array([models[key].intercept, *models[key].coef]) for key in keys}) if keys else None

    def hits(_, x):
        """Rows and right predictions per role (train, test), class and fit."""
        label = x[:, p : p + 1]
        right = (design.rows(x) @ weights > 0) == (label == 1)
        tested = design.tested(x, keys)
        counted = [(tested == role) & (label == c) for role in (0, 1) for c in (0, 1)]
        return np.array([part.sum(axis=0) for own in counted for part in (own, own & right)], float).ravel()

    counts = grouped_vector_sums(folds, design.columns, [], hits, 8 * len(keys)).get((), np.zeros(0)) if keys else np.zeros(0)
    result = []
    for (r, k), v in zip(keys, counts.reshape(8, -1).T):

        def bacc(role):
            recalls = [v[role * 4 + c * 2 + 1] / v[role * 4 + c * 2] for c in (0, 1) if v[role * 4 + c * 2] > 0]
            return float(np.mean(recalls)) if recalls else None

        result.append((int(r), int(k), bacc(0), bacc(1)))
    return spark.createDataFrame(
        result, "repeat int, fold int, train_balanced_accuracy double, test_balanced_accuracy double"
    )


# ---------------------------------------------------------------- explanations


def linear_model(model: LogisticModel) -> Linear:
    """The log-odds as a linear model of the standardised features."""
    return Linear(model.intercept, dict(zip(FEATURES, map(float, model.coef))), dict(zip(FEATURES, model.z_exprs())))


def packed_explanations(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """Linear Shapley values (log-odds) of test rows against all train rows, a row per person."""
    return explain_packed(linear_model(model), rows.where(F.col("split") == "test"), KEY, rows.where(F.col("split") == "train"))


def census_explanations(model: LogisticModel, rows: DataFrame) -> DataFrame:
    """The same values, a row per person and feature."""
    return unpacked(packed_explanations(model, rows), KEY)


def census_linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out person and feature: standardised value, Shapley value,
    base value and predicted log-odds."""
    model, rows = fit_census_logit(spark, data_dir)
    return census_explanations(model, rows)


def census_shap_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value + sum of Shapley values against the prediction, per person."""
    model, rows = fit_census_logit(spark, data_dir)
    return shap_additivity(packed_explanations(model, rows), KEY)


def census_shap_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean |Shapley value| over held-out rows."""
    model, rows = fit_census_logit(spark, data_dir)
    return shap_global(census_explanations(model, rows))


def census_shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out explanation as a running total, largest effects first."""
    model, rows = fit_census_logit(spark, data_dir)
    return shap_waterfall(packed_explanations(model, rows), KEY, max_bars=10)


def census_shap_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative contributions stacked around each prediction."""
    model, rows = fit_census_logit(spark, data_dir)
    return shap_force(packed_explanations(model, rows), KEY)


def census_shap_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each feature's Shapley values in 20 bins with the
    typical scaled feature value per bin."""
    model, rows = fit_census_logit(spark, data_dir)
    return shap_beeswarm(census_explanations(model, rows), bins=20)


def census_extreme_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the model is surest: the explanations of the ten held-out persons with the
    highest log-odds and the ten with the lowest, ties by person. All explanations are
    stored in the order of the persons, so these and any others are looked up by key."""
    path = artifact_dir(spark, "census_model", data_dir, "explanations")

    def explanations() -> DataFrame:
        return packed_explanations(*fit_census_logit(spark, data_dir))

    store_sorted(spark, path, KEY, explanations)
    stored = spark.read.parquet(committed_attempt(spark, f"{path}/rows")).select(KEY, "prediction")
    ends = [stored.orderBy(order, KEY).limit(EXTREME_PERSONS) for order in (F.desc("prediction"), F.asc("prediction"))]
    persons = sorted({r[KEY] for end in ends for r in end.collect()})
    return unpacked(take_rows(spark, path, KEY, persons), KEY)


def census_background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 train persons chosen by the smallest keyed hash (a distributed
    top-k, independent of partitioning), with standardised features."""
    model, rows = fit_census_logit(spark, data_dir)
    train = rows.where(F.col("split") == "train").withColumn("_h", keyed_hash(KEY, 42, "background"))
    chosen = train.orderBy("_h", KEY).limit(BACKGROUND_ROWS)
    z = model.z_exprs()
    return chosen.select(KEY, *[z[j].alias(f"z_{f}") for j, f in enumerate(FEATURES)])


def census_background_sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole train background as distinct feature rows with weights, so that
    an explanation evaluates a repeated row once. Features are standardised over
    all train persons."""
    model, rows = fit_census_logit(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    merged = train.groupBy(*[(F.col(f) + F.lit(0.0)).alias(f) for f in FEATURES]).agg(F.count(F.lit(1)).alias("weight"))
    z = model.z_exprs()
    return merged.select(*FEATURES, *[z[j].alias(f"z_{f}") for j, f in enumerate(FEATURES)], "weight")


def census_importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient size, permutation importance and mean absolute Shapley value of
    each census feature, ranked side by side to show where they disagree."""
    model, rows = fit_census_logit(spark, data_dir)
    coefs = spark.createDataFrame([(f, abs(float(c))) for f, c in zip(FEATURES, model.coef)], "feature string, abs_coef double")
    shuffled = census_permutation_importance_table(model, rows).groupBy("feature").agg(F.avg("importance").alias("permutation_importance"))
    shap = census_explanations(model, rows).groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    scores = classification_scores(_scored(rows.where(F.col("split") == "test"), model), "label", "predicted", []).first()
    measures = {"coef_rank": "abs_coef", "permutation_rank": "permutation_importance", "shap_rank": "mean_abs_shap"}
    joined = coefs.join(shuffled, "feature").join(shap, "feature")
    for rank, measure in measures.items():
        joined = joined.withColumn(rank, F.row_number().over(Window.orderBy(F.desc(measure), "feature")).cast("int"))
    return joined.select(
        "feature",
        *measures.values(),
        *measures,
        (F.greatest(*measures) - F.least(*measures)).alias("rank_spread"),
        F.lit(scores["balanced_accuracy"] if scores else None).cast("double").alias("test_balanced_accuracy"),
    )


def census_logit_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the standardised logistic model with its test balanced
    accuracy. Also writes the cleaned rows, the cross-validated balanced
    accuracy, the permutation importances and the test explanations."""
    job = "census_logit_study"
    model, rows = fit_census_logit(spark, data_dir)
    write_once(rows, artifact_dir(spark, job, data_dir, "clean_rows"))
    write_once(cross_validated_logit(spark, data_dir), artifact_dir(spark, job, data_dir, "cross_validation"))
    write_once(census_permutation_importance_table(model, rows), artifact_dir(spark, job, data_dir, "permutation_importance"))
    write_once(census_explanations(model, rows), artifact_dir(spark, job, data_dir, "explanations"))
    scores = classification_scores(_scored(rows.where(F.col("split") == "test"), model), "label", "predicted", []).first()
    bacc = scores["balanced_accuracy"] if scores else None
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("position", IntegerType()),
            StructField("coef", DoubleType()),
            StructField("test_balanced_accuracy", DoubleType()),
        ]
    )
    return spark.createDataFrame([(f, j, float(model.coef[j]), bacc) for j, f in enumerate(FEATURES)], schema)
