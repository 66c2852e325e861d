"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents for the next one; ``run``
writes every stage's result to the shared folder, so a lost executor never costs more than one stage.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm.common import read, replace_spans, stage
from dwell.llm.decontamination import without_leaks
from dwell.llm.language import keep_identified, learn_profiles
from dwell.llm.mixing import mix_sources
from dwell.llm.near_duplicates import near_duplicates
from dwell.llm.secret_scan import scan_versions


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Each row of ``docs`` as one column ``doc``, so that no name clashes, with a number ``row`` of its own.

    The rows are written, so that the numbers stay the same.
    """
    return stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), name)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, which also fills in a missing ``lang``.

    Texts that are null or without letters go.
    """
    return keep_identified(docs, learn_profiles(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the least id; rows without an id come last."""
    rows = numbered(docs, "near-input")
    classes = (near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("n_links > 0")
               .select(F.col("doc_id").alias("row"), "class_id"))
    members = stage(rows.select("row", "doc.doc_id").join(classes, "row"), "near-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select("first.row")
    copies = stage(members.select("row").join(kept, "row", "left_anti"), "near-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read(spark, data_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind; ``n_chars`` follows the new text."""
    _, scanned = scan_versions(docs)
    leaking = stage(scanned.where(F.size("spans") > 0).select("blob", "spans"), "leaking-texts")
    joined = docs.select(F.struct("*").alias("doc")).join(leaking, F.sha2("doc.text", 256) == F.col("blob"), "left")
    clean = F.when(F.col("blob").isNull(), F.col("doc.text")).otherwise(
        replace_spans(F.col("doc.text"), F.col("spans"), lambda s: s["kind"]))
    changed = joined.select("doc", clean.alias("text"), F.col("blob").isNotNull().alias("changed"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(F.col("doc.n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by ``copy`` from 1; a column of that name is replaced."""
    rows = numbered(docs, "mix-input")
    copies = (mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), keep=("row",))
              .where("copies > 0").select("row", "copies"))
    return (rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copy"], "copy"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("secrets", no_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
