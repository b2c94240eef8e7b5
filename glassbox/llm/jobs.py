"""Corpus jobs, one function of a session and a table folder each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.sources.store import dataset_tag, shared_root

from . import alignment, exact_dedup, filter_audit, language, line_dedup, mixing, packing, pages, personal_data, quality, secrets, simhash, token_matrix
from .frames import read_corpus, staged
from .spans import joined_spans, span_counts, spans_of

#: Vocabulary files in the folder that TOKENIZER_DIR names: the one that sequences are
#: packed with, and the two that are aligned with each other.
VOCABULARY = "word_bpe_49k.json"
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    return mixing.mix_report(read_corpus(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_path())


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_copies(read_corpus(spark, data_dir, "documents")).drop("stamp")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, the base rule and the learned rules' verdict per document."""
    return quality.judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, scanned through the ledger of this input: another run
    scans only texts that are new."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, f"{shared_root(spark)}/corpus/secrets-{dataset_tag(data_dir)}")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *span_counts(F.col("findings"), base),
        F.sha2(joined_spans(spans_of(F.col("findings"), *base)), 256).alias("base_sha256"),
        joined_spans(F.col("findings")).alias("spans"),
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *span_counts(F.col("strict"), personal_data.STRICT_KINDS),
        F.sha2(joined_spans(F.col("strict")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled ones that are not held out."""
    return language.predict_languages(read_corpus(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents")).drop("kept", "stamp")


def write_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed id matrices of all documents, one row per training window."""
    return token_matrix.token_matrices(read_corpus(spark, data_dir, "documents"), tokenizer_path())


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract_articles(read_corpus(spark, data_dir, "pages"))


def audit_quality_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five usual quality filters remove, together and one by one, in any order.

    A: short texts. B: texts that repeat their words. C: texts in capitals. D: texts
    with symbols of code or markup. E: copies of an earlier text.
    """
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }
    return filter_audit.audit_filters(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"), filters)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual its pairs of tokens are."""
    aligned = alignment.align_tokens(read_corpus(spark, data_dir, "documents"), *(tokenizer_path(name=name) for name in ALIGNED))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(staged(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "aligned"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, and the digest of what stays without lines shared by many."""
    kept = line_dedup.drop_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
