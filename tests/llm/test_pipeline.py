"""The whole corpus pipeline on odd rows with columns of many names. All texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from glassbox.llm import exact_dedup, jobs, mixing, secrets, simhash

from .rows import documents, empty

NAMES = ("_id", "_source", "_stamp", "_words", "_version", "_kept", "row", "stamp", "kept", "place", "whole", "id", "mark", "a.b")


def with_names(docs):
    return docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(NAMES)])


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    docs = with_names(documents(spark))
    for step in (exact_dedup.drop_copies, simhash.drop_near_duplicates, mixing.mix_documents):
        kept = step(docs)
        assert kept.columns == docs.columns and 0 < kept.count()
        assert kept.select(*[f"`{n}`" for n in NAMES]).distinct().collect() == [tuple(range(len(NAMES)))]
        assert step(with_names(empty(spark))).count() == 0
    found = secrets.scan_versions(docs, str(tmp_path / "ledger"))
    assert found.count() == docs.count() and set(NAMES) <= set(found.columns)


def test_pipeline_packs_every_word_it_should(spark, tmp_path):
    docs = with_names(documents(spark))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stage, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, step in corpus_pipeline.STAGES[:3]:
        stage = step(spark, stage, str(tmp_path))
        seen[name] = {r.doc_id for r in stage.collect()}
    plain = {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
    assert seen["identify language"] == plain
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert {groups[i] for i in seen["drop near copies"]} == {groups[i] for i in seen["drop exact copies"]}
    assert len(seen["drop near copies"]) == len({groups[i] for i in seen["drop near copies"]})
    assert {p.doc_id for p in pieces} <= seen["drop near copies"]
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048
    assert jobs.tokenizer_path().endswith(".json")
