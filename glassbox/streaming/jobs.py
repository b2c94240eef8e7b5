"""Structured Streaming jobs over the intake tables.

They read the table folder as a file stream (new files are new data) and write each
micro-batch through an idempotent sink, so a restart neither loses nor repeats
rows. What is known of a person is the upserted table itself. ``availableNow`` processes what is there and stops;
the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ..sources.loaders import WAGE_CATEGORICAL, WAGE_FEATURES, WAGE_KEY, q
from ..sources.schemas import CENSUS_INCOME, WAGE_SURVEY
from ..sources.store import committed_attempt, stream_dir, write_once
from ..sources.tables import nan_to_null
from .sinks import read_batches, read_upserted, upsert_batch, write_batch

UPSERT_COLUMNS = ["person_id", "occupation", "hours_per_week", "class", "collected_at", "loaded_at"]
UPSERT_SCHEMA = StructType(
    [
        StructField("person_id", LongType()),
        StructField("occupation", StringType()),
        StructField("hours_per_week", DoubleType()),
        StructField("class", StringType()),
        StructField("collected_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)


#: What a micro-batch reads at most, unless a number of files is given. Each batch has
#: fixed costs, so many small files should not be a batch each.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over table ``name`` (a Parquet file or a folder of them)."""
    base = data_dir.rstrip("/")
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("basePath", base)
        .parquet(f"{base}/{name}.parque[t]")  # a pattern that matches this one name, file or folder
    )


def _upsert_stream(rows: DataFrame, checkpoint: str, target: str):
    """Keep each person's row with the greatest ``loaded_at`` in the table at ``target``. Rows
    may come in any order: an older version that arrives later changes nothing."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, target, batch_id, "person_id", "loaded_at")

    return rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def census_upsert_stream(spark: SparkSession, data_dir: str, checkpoint: str, target: str, files_per_batch: int | None = None):
    """Start the stream that upserts intake rows as stored."""
    rows = table_stream(spark, data_dir, "census_income", CENSUS_INCOME, files_per_batch)
    return _upsert_stream(rows.select(*UPSERT_COLUMNS), checkpoint, target)


def census_upsert_table(spark: SparkSession, target: str) -> DataFrame:
    """The target table: each person's latest version."""
    return read_upserted(spark, target, UPSERT_SCHEMA)


def census_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume census intake as a stream and return the upserted target:
    one row per person, taken from its latest loaded version."""
    folder = stream_dir(spark, "census_stream_upsert", data_dir, "census_income")
    census_upsert_stream(spark, data_dir, f"{folder}/checkpoint", f"{folder}/target").awaitTermination()
    return census_upsert_table(spark, f"{folder}/target")


REASONS_SCHEMA = StructType(
    [
        StructField("person_id", LongType()),
        StructField("prediction", DoubleType()),
        StructField("top_feature", StringType()),
        StructField("top_shap", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def census_reasons_stream(spark: SparkSession, data_dir: str, checkpoint: str, target: str, model: dict, files_per_batch: int | None = None):
    """Start the stream that upserts each person's log-odds and the feature that moved them
    most. A version that lacks a feature has neither, and so replaces an earlier reason."""
    rows = table_stream(spark, data_dir, "census_income", CENSUS_INCOME, files_per_batch)
    shap = {f: F.lit(w) * (nan_to_null(f) - F.lit(mean)) for f, (w, mean) in model["terms"].items()}
    prediction = sum(shap.values(), F.lit(model["base"]))
    ranked = F.array(*[F.struct((-F.abs(x)).alias("size"), F.lit(f).alias("feature"), x.alias("shap")) for f, x in shap.items()])
    top = F.when(prediction.isNotNull(), F.array_min(ranked))
    rows = rows.select("person_id", prediction.alias("prediction"), top.alias("top"), "loaded_at")
    rows = rows.select("person_id", "prediction", F.col("top.feature").alias("top_feature"), F.col("top.shap").alias("top_shap"), "loaded_at")
    return _upsert_stream(rows, checkpoint, target)


def saved_census_model(spark: SparkSession, data_dir: str, path: str) -> dict:
    """The income model as its base log-odds and, per feature, a weight and a train mean in
    raw units: fitted when the stream first starts, read back later."""
    from ..plans.census import FEATURES, fit_census_logit

    if committed_attempt(spark, path) is None:
        logit, rows = fit_census_logit(spark, data_dir)
        means = rows.where(F.col("split") == "train").agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
        weights = [float(w / s) for w, s in zip(logit.coef, logit.scale)]
        base = logit.intercept + sum(w * (means[f] - float(c)) for f, w, c in zip(FEATURES, weights, logit.center))
        stored = {"base": float(base), "terms": {f: (w, means[f]) for f, w in zip(FEATURES, weights)}}
        write_once(spark.createDataFrame([(json.dumps(stored),)], "model string"), path)
    return json.loads(spark.read.parquet(committed_attempt(spark, path)).first()["model"])


def census_stream_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain persons as intake arrives: log-odds of a high income and the feature that
    moved them most, one row per person whose latest version has all features."""
    folder = stream_dir(spark, "census_stream_reasons", data_dir, "census_income")
    model = saved_census_model(spark, data_dir, f"{folder}/model")
    census_reasons_stream(spark, data_dir, f"{folder}/checkpoint", f"{folder}/target", model).awaitTermination()
    return read_upserted(spark, f"{folder}/target", REASONS_SCHEMA).where("prediction is not null")


SCORED_SCHEMA = StructType(
    [StructField("respondent_id", LongType()), StructField("WAGE", DoubleType()), StructField("predicted_wage", DoubleType())]
)


def wage_scoring_stream(spark: SparkSession, data_dir: str, checkpoint: str, target: str, quarantine: str, model, levels):
    """Start the scoring stream with a ridge fitted beforehand (its
    coefficients are literals in the projection, loaded once). Exact
    repeats are dropped with keyed streaming state; rows with a level the
    model never saw go to the quarantine sink."""
    src = table_stream(spark, data_dir, "wage_survey", WAGE_SURVEY).withColumn("WAGE", nan_to_null("WAGE"))
    complete = F.lit(True)
    for c in WAGE_FEATURES:
        complete = complete & q(c).isNotNull()
    unseen = F.lit(False)
    for c in WAGE_CATEGORICAL:
        unseen = unseen | ~q(c).isin(*[str(v) for v in levels[c]])
    inputs = {}
    for c in WAGE_CATEGORICAL:
        for v in levels[c]:
            inputs[f"{c}_{v}"] = F.when(q(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
    for c in ["EDUCATION", "EXPERIENCE", "AGE"]:
        inputs[c] = q(c).cast("double")
    prediction = F.pow(F.lit(10.0), model.predict_expr(inputs))
    rows = src.where(complete).dropDuplicates([WAGE_KEY]).withColumn("_unseen", unseen)

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(~F.col("_unseen")).select(WAGE_KEY, "WAGE", prediction.alias("predicted_wage")), target, batch_id)
        write_batch(
            batch.where(F.col("_unseen")).drop("_unseen").withColumn("reason", F.lit("unseen level")), quarantine, batch_id
        )
        batch.unpersist()

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def saved_scoring_model(spark: SparkSession, data_dir: str, path: str):
    """The stream's ridge and category levels: fitted on the batch table when the
    stream first starts, and read back on every later start, so that one model
    scores all rows."""
    from ..operators.linear import LinearModel
    from ..plans.wages import fit_wage_ridge, wage_encoding

    if committed_attempt(spark, path) is None:
        model, _, _, _ = fit_wage_ridge(spark, data_dir)
        levels, _ = wage_encoding(spark, data_dir)
        intercept, weights = model.raw_weights()
        stored = {"features": model.features, "weights": [float(w) for w in weights], "intercept": intercept, "levels": levels}
        write_once(spark.createDataFrame([(json.dumps(stored),)], "model string"), path)
    stored = json.loads(spark.read.parquet(committed_attempt(spark, path)).first()["model"])
    return LinearModel(stored["features"], np.array(stored["weights"]), stored["intercept"]), stored["levels"]


def wage_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wage interviews as they arrive with the log-wage ridge fitted
    on the batch table; one row per scored interview."""
    folder = stream_dir(spark, "wage_stream_scoring", data_dir, "wage_survey")
    model, levels = saved_scoring_model(spark, data_dir, f"{folder}/model")
    parts = [f"{folder}/{part}" for part in ("checkpoint", "scored", "quarantine")]
    wage_scoring_stream(spark, data_dir, *parts, model, levels).awaitTermination()
    return read_batches(spark, f"{folder}/scored", SCORED_SCHEMA).dropDuplicates([WAGE_KEY])
