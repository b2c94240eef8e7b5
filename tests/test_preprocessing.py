"""Preprocessing is learned once and encodes later rows the same way."""

from __future__ import annotations

import math
import uuid

import pytest

from glassbox.operators import preprocessing
from glassbox.operators.preprocessing import Preprocessing
from glassbox.plans.catalog import catalog_design_matrix

from .helpers import assert_same_rows, duckdb_frame, rows_of, spark_rows

STEPS = {"a": "impute", "b": "standardise", "c": "pass", "n": "ordinal", "t": "ordinal", "w": "one_hot"}
TRAIN = [(1.0, 2.0, 5, 10, "b", "x"), (None, 4.0, 6, 9, "B", "y"), (3.0, float("nan"), 7, 100, None, "x"), (float("nan"), 6.0, None, None, "é", None)]
SCHEMA = "a double, b double, c int, n int, t string, w string"


@pytest.mark.parametrize("inline", [200, 0])
def test_stored_steps_encode_new_rows_without_the_train_rows(spark, tmp_path, monkeypatch, inline):
    monkeypatch.setattr(preprocessing, "INLINE_LEVELS", inline)
    steps = STEPS if inline else {c: s for c, s in STEPS.items() if s != "one_hot"}
    path = str(tmp_path / "steps")
    Preprocessing.fit_once(path, spark.createDataFrame(TRAIN, SCHEMA), steps, spark)

    def never():
        raise AssertionError("learned twice")

    again = Preprocessing.fit_once(path, never, steps, spark)
    assert bool(again.tables) == (not inline)
    new = [(None, 4.0, 1, 9, "b", "y"), (7.0, None, 2, 11, "zz", "new"), (0.0, 8.0, None, None, None, None), (0.0, 4.0, 3, 100, "é", "x")]
    scale = math.sqrt(8 / 3)
    want = [(2.0, 0.0, 1.0, 0.0, 1.0, 1.0), (7.0, None, 2.0, -1.0, -1.0, 0.0), (0.0, 4 / scale, None, None, None, 0.0), (0.0, 0.0, 3.0, 2.0, 2.0, 0.0)]
    got = spark_rows(again.transform(spark.createDataFrame(new, SCHEMA), []))
    assert_same_rows(got, [w[: len(steps)] for w in want])


def test_a_hundred_thousand_levels(spark, tmp_path):
    rows = spark.range(100_000).selectExpr("id", "concat('level-', uuid()) name").checkpoint()
    steps = Preprocessing.fit_once(str(tmp_path / uuid.uuid4().hex), rows, {"name": "ordinal"}, spark)
    coded = steps.transform(rows.selectExpr("id", "name", "name raw"), ["id", "raw"]).orderBy("raw").toPandas()
    assert coded["name"].tolist() == list(range(100_000))


CENSUS_AND_PASSENGERS = """
WITH census AS (SELECT person_id k, max_by(struct_pack(age, hours_per_week), loaded_at) r FROM census_income GROUP BY 1),
people AS (
  SELECT 'census_income' dataset, k, 'age' feature, 1 "position", r.age::DOUBLE x, NULL t FROM census
  UNION ALL SELECT 'census_income', k, 'hours_per_week', 6, r.hours_per_week, NULL FROM census
  UNION ALL SELECT DISTINCT ON (passenger_id) 'passenger_manifest', passenger_id, 'pclass', 1, pclass, 'c' FROM passenger_manifest
  UNION ALL SELECT DISTINCT ON (passenger_id) 'passenger_manifest', passenger_id, 'fare', 7, fare, NULL FROM passenger_manifest),
hashed AS (SELECT *, ('0x' || substr(md5('42:split:' || k), 1, 13))::BIGINT h FROM people),
split AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY h, k) <= ceil(count(*) OVER (PARTITION BY feature) / 4.0) test FROM hashed),
means AS (SELECT feature, avg(x) m FROM split WHERE NOT test AND NOT isnan(x) AND t IS NULL GROUP BY 1),
codes AS (SELECT x, row_number() OVER (ORDER BY x) - 1 code FROM (SELECT DISTINCT x FROM split WHERE NOT test AND t = 'c' AND x IS NOT NULL))
SELECT dataset, k row_id, feature, "position", if(test, 'test', 'train') split,
  CASE WHEN t = 'c' THEN CASE WHEN s.x IS NULL THEN NULL ELSE coalesce(code, -1) END WHEN s.x IS NULL OR isnan(s.x) THEN m ELSE s.x END value
FROM split s LEFT JOIN means USING (feature) LEFT JOIN codes ON codes.x = s.x AND t = 'c'
"""


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_catalogued_datasets_match_plain_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = catalog_design_matrix(spark, data_dir)
    assert matrix.columns == ["dataset", "row_id", "feature", "position", "split", "value"]
    assert matrix.select("dataset", "row_id", "feature").distinct().count() == matrix.count()
    some = matrix.where("feature in ('pclass', 'fare', 'hours_per_week') or dataset = 'census_income' and feature = 'age'")
    some = some.where("feature <> 'age' or dataset = 'census_income'")
    assert_same_rows(spark_rows(some), rows_of(duckdb_frame(CENSUS_AND_PASSENGERS, data_dir)))
