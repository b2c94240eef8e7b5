"""Flower measurements: a three-class softmax model on two widths, its
coefficients and its decision regions, plus the joint distribution of the
two widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import classification_scores
from ..operators.charts import joint_bins
from ..operators.explain import Function, explain_function
from ..operators.logistic import MultinomialModel, fit_multinomial
from ..operators.splits import holdout_split
from ..sources.loaders import FLOWER_FEATURES, FLOWER_KEY, flower_rows
from ..sources.store import artifact_dir, write_once

GRID = 100
PAD = 1.0


def flower_joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per joint 20 x 20 width cell and per marginal bin."""
    return joint_bins(flower_rows(spark, data_dir), "sepal_width_cm", "petal_width_cm", 20)


def fit_flower_model(spark: SparkSession, data_dir: str) -> tuple[MultinomialModel, DataFrame]:
    rows = holdout_split(flower_rows(spark, data_dir), FLOWER_KEY, seed=42, purpose="split")
    train = rows.where(F.col("split") == "train")
    classes = sorted(r[0] for r in train.select("target").distinct().collect())
    return fit_multinomial(train, FLOWER_FEATURES, "target", classes), rows


def flower_multinomial_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: intercept and the two width weights, each centred to sum
    to zero across classes."""
    model, _ = fit_flower_model(spark, data_dir)
    rows = []
    for k, c in enumerate(model.classes):
        rows.append((int(c), "intercept", float(model.intercept[k])))
        for j, f in enumerate(model.features):
            rows.append((int(c), f, float(model.coef[k, j])))
    return spark.createDataFrame(rows, "class int, term string, coef double")


def flower_boundary_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class on a 100 x 100 grid spanning the train range of both
    widths, padded by 1; train and test accuracy are written beside it."""
    model, rows = fit_flower_model(spark, data_dir)
    scored = rows.withColumn("predicted", model.predicted_class_expr())
    write_once(
        classification_scores(scored, "target", "predicted", ["split"]).select("split", "n", "accuracy"),
        artifact_dir(spark, "flower_boundary_study", data_dir, "accuracy"),
    )
    b = rows.where(F.col("split") == "train").agg(
        *[F.min(f).alias(f"lo_{f}") for f in FLOWER_FEATURES], *[F.max(f).alias(f"hi_{f}") for f in FLOWER_FEATURES]
    )
    steps = {
        f: ((F.col(f"hi_{f}") + PAD) - (F.col(f"lo_{f}") - PAD)) / F.lit(GRID - 1) for f in FLOWER_FEATURES
    }
    grid = (
        b.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))))
        .select(
            "i",
            "j",
            (F.col("lo_sepal_width_cm") - PAD + F.col("i") * steps["sepal_width_cm"]).alias("sepal_width"),
            (F.col("lo_petal_width_cm") - PAD + F.col("j") * steps["petal_width_cm"]).alias("petal_width"),
        )
    )
    inputs = {"sepal_width_cm": F.col("sepal_width"), "petal_width_cm": F.col("petal_width")}
    return grid.select("i", "j", "sepal_width", "petal_width", model.predicted_class_expr(inputs).alias("predicted_class"))


def flower_class_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each held-out specimen gets its probability of every class: exact Shapley
    values of the classifier's predictions against all train rows."""
    model, rows = fit_flower_model(spark, data_dir)
    classifier = Function(FLOWER_FEATURES, model.probabilities)
    found = explain_function(classifier, rows.where(F.col("split") == "test"), FLOWER_KEY, rows.where(F.col("split") == "train"))
    names = F.array(*[F.lit(int(c)) for c in model.classes])
    return found.groupBy(FLOWER_KEY, names[F.col("output")].alias("class")).agg(
        F.first("base_value").alias("base_value"),
        F.sum(F.when(F.col("feature") == "sepal_width_cm", F.col("shap"))).alias("phi_sepal"),
        F.sum(F.when(F.col("feature") == "petal_width_cm", F.col("shap"))).alias("phi_petal"),
        F.first("prediction").alias("probability"),
    )
