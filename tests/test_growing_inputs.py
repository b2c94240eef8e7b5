"""Results follow the input: new files, constant columns, far-off keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.operators import charts
from glassbox.operators.splits import key_rank, repeated_stratified_kfold
from glassbox.plans import audits, census, wages
from glassbox.sources.tables import read_table


@pytest.mark.parametrize(
    "table, key, load",
    [
        ("census_income", "person_id", census.census_linear_shap),
    ],
)
def test_rows_that_arrive_later_count(spark, tiny, tmp_path, table, key, load):
    rows, path = read_table(spark, tiny, table), str(tmp_path / f"{table}.parquet")
    rows.where(F.col(key) % 2 == 0).write.parquet(path)
    before = load(spark, str(tmp_path)).count()
    rows.where(F.col(key) % 2 == 1).write.mode("append").parquet(path)
    assert load(spark, str(tmp_path)).count() > 1.5 * before


def test_constant_columns_have_no_line_or_correlation(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    got = {(r.x, r.y): (r.n, r.slope, r["corr"]) for r in charts.pairwise_regression(rows, ["a", "b"]).collect()}
    assert got == {("a", "b"): (2, None, None), ("b", "a"): (2, 0.0, None)}


def test_histogram_needs_no_cartesian_product(spark):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    plan = charts.density_histogram(rows, "v")
    assert "CartesianProduct" not in plan._jdf.queryExecution().toString()
    assert [r.n for r in plan.collect()] == np.histogram(np.arange(1000.0), 30)[0].tolist()
    assert charts.density_histogram(rows.where("v < 0"), "v").count() == 0
    assert [(r.lo, r.hi, r.n) for r in charts.density_histogram(rows.where("v = 7"), "v").collect()] == [(7.0, 8.0, 1)]


def test_key_ranks_with_a_far_off_key(spark):
    keys = [*range(0, 6000, 3), 10**15, -(10**15)]
    got = {r.k: r["rank"] for r in key_rank(spark.createDataFrame([(k,) for k in keys], "k bigint"), "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_background_weights_stand_for_all_train_persons(spark, tiny):
    merged = census.census_background_sample_weights(spark, tiny).toPandas()
    _, rows = census.fit_census_logit(spark, tiny)
    assert merged.weight.sum() == rows.where("split = 'train'").count()
    z = merged[[c for c in merged if c.startswith("z_")]]
    assert np.abs((z.mul(merged.weight, axis=0)).sum() / merged.weight.sum()).max() < 1e-9
    assert not merged.duplicated(census.FEATURES).any()


def test_importance_measures_side_by_side(spark, tiny):
    rows = census.census_importance_comparison(spark, tiny).toPandas().set_index("feature")
    ranking = {r.feature: r["mean"] for r in census.census_importance_ranking(spark, tiny).collect()}
    assert rows.permutation_importance.to_dict() == pytest.approx(ranking)
    for rank, value in (("coef_rank", "abs_coef"), ("permutation_rank", "permutation_importance"), ("shap_rank", "mean_abs_shap")):
        assert rows.sort_values(rank)[value].is_monotonic_decreasing and sorted(rows[rank]) == [1, 2, 3, 4, 5, 6]


def test_preview_shows_the_first_respondents(spark, tiny):
    table = read_table(spark, tiny, "wage_survey").toPandas().drop_duplicates("respondent_id").sort_values("respondent_id")
    got = wages.wage_preview(spark, tiny).toPandas().sort_values("respondent_id")
    assert got.respondent_id.tolist() == table.respondent_id.head(5).tolist()
    assert got.WAGE.fillna(-1).tolist() == table.WAGE.head(5).fillna(-1).tolist()


def test_corrections_are_shuffled_once(spark, tiny):
    plan = audits.census_correction_effects(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_person_with_all_its_folds_counts_in_every_fit(spark, tiny):
    rows = census.census_stored_rows(spark, tiny).select("person_id", *census.FEATURES, "label").cache()
    packed = census.census_fold_rows(rows).cache()
    assert packed.count() == rows.count()
    long = repeated_stratified_kfold(rows, "person_id", "label", 5, 5, seed=0, purpose="stratkfold")
    scaler = (np.full(6, 20.0), np.array([10.0, 1e5, 3.0, 7e3, 400.0, 12.0]))
    once, per_repeat = (census.fit_fold_logits(folds, {(0, 1): scaler, (4, 2): scaler}) for folds in (packed, long))
    for key, model in once.items():
        assert [model.intercept, *model.coef] == pytest.approx([per_repeat[key].intercept, *per_repeat[key].coef])
