"""Corpus jobs: each applies one operator to a whole table.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per row of its table, unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.llm import (
    contamination,
    infilling,
    language,
    licenses,
    mixing,
    pages,
    personal_data,
    repeats,
    search,
    simhash,
    tokens,
    toxicity,
    vectors,
)
from yardstick.llm.shared import corpus_table, held_out

#: Tokens beyond which a document does not fit a training sequence.
SEQUENCE_TOKENS = 1024


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    texts = pages.extract_text(corpus_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings: links of each vector, its group, and whether it stands for the group."""
    linked = vectors.linked_vectors(corpus_table(spark, data_dir, "embeddings"))
    return linked.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier learned from the labelled ones that aren't held out."""
    documents = corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, corpus_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, output="score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from those that aren't held out."""
    documents = corpus_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(documents)
    found = language.identify_languages(documents.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, and the licence sentences found in it."""
    scanned = licenses.scan_licenses(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id",
        F.array_join("licenses.names", ",").alias("licenses"),
        F.array_join("licenses.sentences", ",").alias("sentences"),
        F.size("licenses.unmatched").cast("long").alias("n_unmatched"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of all sources: one row per appearance of a document, with its place in reading order."""
    mixed = mixing.mix_sources(corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "epoch", "place")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and a digest of the items found."""
    marked = contamination.mark_contamination(
        corpus_table(spark, data_dir, "documents").select("doc_id", "text"), corpus_table(spark, data_dir, "benchmark")
    )
    n_hit = contamination.hit_words(F.col("contamination.ranges"))
    return marked.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("contamination.ranges") > 0).alias("contaminated"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash fingerprint."""
    groups = simhash.near_duplicates(corpus_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = personal_data.find_personal_data(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), output="found")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.ALWAYS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, personal_data.ALWAYS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, and whether it is longer than a training sequence.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    counted = tokens.count_tokens(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), content)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by its words, best first."""
    found = search.search(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that also stand earlier: bytes removed, runs, and a digest."""
    marked = repeats.mark_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    rest = repeats.without_ranges(F.col("text"), F.col("repeats"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cut = marked.select("doc_id", n_bytes.alias("n_bytes"), F.size("repeats").cast("long").alias("n_spans"), rest.alias("rest"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"), "n_spans", F.sha2("rest", 256).alias("kept_sha256")
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the training text and of the text restored from it."""
    made = infilling.rearrange_middles(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = infilling.restore_middles(F.col("infilling.text"), F.col("infilling.form"))
    return made.select(
        "doc_id",
        F.col("infilling.units").alias("n"),
        "infilling.form",
        "infilling.prefix_chars",
        "infilling.middle_chars",
        F.sha2(F.col("infilling.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
