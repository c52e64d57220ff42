"""Queries that run each operator with its production settings, given `(spark, data_dir)`.

Input tables:

documents    doc_id, text, lang, source and n_chars
labels       doc_id and quality (0 or 1), for a subset of the documents
pages        page_id, url and html
embeddings   vec_id and embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.embeddings import cluster_embeddings
from fleetlens.llm.html_text import with_main_text
from fleetlens.llm.jaccard import jaccard_classes
from fleetlens.llm.language import fit_language_model, with_language
from fleetlens.llm.lines import drop_duplicate_lines
from fleetlens.llm.mixing import (
    fit_mixture,
    with_sample_counts,
    with_token_count_and_topic,
)
from fleetlens.llm.pieces import load_tokenizer, with_token_ids
from fleetlens.llm.quality import fit_quality_model, with_quality
from fleetlens.llm.secret_scan import BASE_RULES, scan_versions
from fleetlens.session import create_scratch_dir
from fleetlens.sources.datasets import load, load_all


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces the original text."""
    encoded = with_token_ids(load(spark, data_dir, "documents"), load_tokenizer())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by exact Jaccard similarity of five-word shingles."""
    return jaccard_classes(load(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_in_fold(2, folds=4)
    predictions = with_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's findings as `kind:start:end`, with base-rule counts and a digest."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scan_versions(docs, ledger=create_scratch_dir(spark)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in any document."""
    deduplicated = drop_duplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity of at least 0.9 and cluster the near duplicates."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = with_main_text(load(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's calibrated sampling rate and sample count for a balanced mixture."""
    profiled = with_token_count_and_topic(load(spark, data_dir, "documents"))
    sampled = with_sample_counts(profiled, fit_mixture(profiled))
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs, labels = load_all(spark, data_dir, "documents", "labels")
    held_out = _is_in_fold(1, folds=3)
    scored = with_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _is_in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
