"""Named jobs ``f(spark, data_dir) -> DataFrame`` over the text and embedding tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.config import new_run_dir
from dwell.llm import (alignment, decontamination, fill_in_middle, language, licences, mixing, near_duplicates, nearest,
                       personal_data, quality, repeated_text, secret_scan, simhash)
from dwell.llm.common import fold, read


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: the class of each and its number of links."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled documents outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    weights = quality.learn_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return (quality.score_quality(docs, weights)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document: counts per kind and where they stand.

    ``ledger`` is the path of the table of scanned texts; give the same one to each run to scan only what
    is new.  By default a run starts a ledger of its own.
    """
    findings = secret_scan.scan_with_ledger(read(spark, data_dir, "documents"), ledger or new_run_dir(spark, "scanned"))
    text = span_list(F.col("spans"))
    return findings.select("doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
                           F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its edit distance."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes under the sources' target weights."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the texts outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(fold("doc_id", 3) != 1))
    return (language.identify_languages(docs, profiles)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it and disclosing terms stand."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    spans = F.col("spans")
    base = span_list(F.filter(spans, lambda s: s["kind"] != personal_data.TERM))
    return found.select("doc_id", *[count_kind(spans, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(base, 256).alias("base_sha256"), span_list(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents with its family, place and probability."""
    docs = read(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.learn_licences(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a checksum of what is left."""
    return repeated_text.remove_repeats(read(spark, data_dir, "documents")).drop("kept")


def matched_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are.

    ``tokenizers`` is the folder of the vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.judge_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and rearranged for filling in the middle, with checksums of the result and of the way back."""
    made = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def alike_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the least document that is connected to it."""
    return simhash.simhash_duplicates(read(spark, data_dir, "documents"))
