"""Streams survive restarts: rows are neither lost nor doubled."""

from __future__ import annotations

import os
import shutil
import tempfile

from glassbox.sources.loaders import latest_versions
from glassbox.sources.tables import read_table
from glassbox.streaming import jobs, sinks

from .helpers import assert_same_rows, spark_rows


def test_census_upsert_resumes_after_a_restart(spark, tiny):
    raw = read_table(spark, tiny, "census_income")
    folder = tempfile.mkdtemp(prefix="census-stream-")
    table = os.path.join(folder, "census_income.parquet")
    staged = os.path.join(folder, "incoming")
    # Three intake files with rows in no particular order, so a person's
    # older version can arrive after a newer one and must be ignored.
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(staged, f"part{i}"))
    os.makedirs(table)

    def publish(i: int) -> None:
        src = os.path.join(staged, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(table, f"file{i}-{name}"))

    ckpt = os.path.join(folder, "checkpoint")
    target = os.path.join(folder, "target")
    publish(0)
    publish(1)
    jobs.census_upsert_stream(spark, folder, ckpt, target).awaitTermination()
    publish(2)
    jobs.census_upsert_stream(spark, folder, ckpt, target).awaitTermination()
    jobs.census_upsert_stream(spark, folder, ckpt, target).awaitTermination()
    got = jobs.census_upsert_table(spark, target)
    expected = latest_versions(raw, "person_id", "loaded_at", jobs.UPSERT_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def _publish(df, folder, name):
    """Write ``df`` as one file of the census table in ``folder``, replacing that file."""
    table = os.path.join(folder, "census_income.parquet")
    os.makedirs(table, exist_ok=True)
    df.toPandas().to_parquet(os.path.join(table, name), coerce_timestamps="us", index=False)


def test_rewritten_and_added_files_count_once(spark, tiny):
    raw = read_table(spark, tiny, "census_income")
    folder = tempfile.mkdtemp(prefix="census-rewritten-")

    def right():
        want = latest_versions(read_table(spark, folder, "census_income"), "person_id", "loaded_at", jobs.UPSERT_COLUMNS)
        assert_same_rows(spark_rows(jobs.census_stream_upsert(spark, folder)), spark_rows(want))

    _publish(raw.where("person_id % 4 = 0"), folder, "a.parquet")
    right()
    _publish(raw.where("person_id % 4 < 2"), folder, "b.parquet")  # added: the stream goes on
    right()
    _publish(raw.where("person_id % 4 = 3"), folder, "a.parquet")  # rewritten: it starts anew
    right()
    right()


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    target, schema = str(tmp_path / "t"), "person_id long, v int, loaded_at int"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    sinks.upsert_batch(frame([(i, 0, 5) for i in range(300)]), target, 0, "person_id", "loaded_at")
    before = sinks._buckets(spark, target)
    sinks.upsert_batch(frame([(7, 1, 6), (7, 2, 4), (8, 3, 4), (900, 4, 1)]), target, 1, "person_id", "loaded_at")
    sinks.upsert_batch(frame([(9, 9, 9)]), target, 1, "person_id", "loaded_at")  # a replay
    after = sinks._buckets(spark, target)
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 3
    got = {r.person_id: r.v for r in sinks.read_upserted(spark, target, frame([]).schema).collect()}
    assert got == {i: 0 for i in range(300)} | {7: 1, 900: 4}


def test_upserts_write_a_row_few_times(spark, tmp_path):
    """Many batches that touch all buckets do not each write the whole table again."""
    target, schema = str(tmp_path / "t"), "person_id long, v int, loaded_at int"
    want = {}
    for batch in range(8):
        rows = [(i, batch, (7 * i + 3 * batch) % 8) for i in range(40 * batch, 40 * batch + 80)]
        sinks.upsert_batch(spark.createDataFrame(rows, schema), target, batch, "person_id", "loaded_at", buckets=2)
        for i, v, version in rows:
            want[i] = max(want.get(i, (-1, -1)), (version, v))
        got = {r.person_id: (r.loaded_at, r.v) for r in sinks.read_upserted(spark, target, spark.createDataFrame([], schema).schema).collect()}
        assert got == want
    written = sum(spark.read.parquet(path).count() for path in sinks.committed_batches(spark, target))
    assert written <= 80 * 8 * 2.5


def test_small_files_share_a_batch(spark, tiny):
    raw = read_table(spark, tiny, "census_income")
    folder = tempfile.mkdtemp(prefix="census-small-files-")
    for i in range(4):
        _publish(raw.where(f"person_id % 4 = {i}"), folder, f"{i}.parquet")
    jobs.census_upsert_stream(spark, folder, f"{folder}/checkpoint", f"{folder}/target").awaitTermination()
    assert len(sinks.committed_batches(spark, f"{folder}/target")) == 1


def test_reasons_follow_corrections(spark, tiny):
    """Corrected persons are explained by their latest version; one that lacks a feature is not."""
    from glassbox.plans import census

    raw = read_table(spark, tiny, "census_income")
    folder = tempfile.mkdtemp(prefix="census-reasons-")
    _publish(raw.where("person_id % 3 > 0"), folder, "b.parquet")
    _publish(raw.where("person_id % 3 = 0"), folder, "a.parquet")
    got = {r.person_id: r for r in jobs.census_stream_reasons(spark, folder).collect()}
    latest = census.census_latest(spark, folder, [census.KEY, *census.FEATURES]).toPandas()
    complete = latest.dropna(subset=census.FEATURES)
    assert set(got) == set(complete.person_id)
    explained = census.census_linear_shap(spark, folder).toPandas()
    assert len(explained) > 100
    for person, rows in explained.groupby("person_id"):
        top = min(zip(-rows["shap"].abs(), rows["feature"], rows["shap"]))
        assert got[person].top_feature == top[1]
        assert abs(got[person].top_shap - top[2]) < 1e-9 and abs(got[person].prediction - rows["prediction"].iloc[0]) < 1e-9
