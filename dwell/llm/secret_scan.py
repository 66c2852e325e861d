"""Secret scans over versioned text with an incremental blob ledger.

Every version of a text is addressed by its content (SHA-256).  The ledger remembers which blob was
scanned with which version of the rules; only unseen pairs are scanned, and the findings are joined
back to every document that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.common import small_slices, stage
from dwell.streaming.runner import table_exists

#: Kind, pattern, the group whose length counts, and its least length; in reporting order.
RULES: tuple[tuple[str, str, int, int], ...] = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Changes with ``RULES``, so that the ledger scans known blobs again with new rules.
RULES_VERSION = "1"
KINDS = tuple(rule[0] for rule in RULES)

LEDGER_SCHEMA = "blob string, rules_version string, spans array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(RULES[0][1], re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(RULES[1][1])
# A match is a whole run of the class, so asking for its least length skips short runs at once.
_HEX = re.compile(r"[0-9a-f]{%d,}" % RULES[2][3])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then in the order of ``RULES``.

    Matches are leftmost and do not overlap within a kind; those below the least length are dropped.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= RULES[0][3]]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= RULES[1][3]]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in small_slices(batches):
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)]
                 for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["blob"], pa.array([RULES_VERSION] * len(spans), pa.string()),
             pa.array(spans, spans_type)], names=["blob", "rules_version", "spans"])


def scan_versions(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan the blobs of ``docs`` that ``ledger`` does not know under the present rules.

    Returns the findings, ``doc_id, blob, spans`` for every row of ``docs``, and the ledger entries
    to append, ``blob, rules_version, spans``.  A null text counts as empty; a text without secrets
    has an empty list, and its ledger entry keeps it from being scanned again.  Documents with equal
    texts share one scan.  Rows with a null id keep it and are found through their blob like others.
    """
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    addressed = versions.withColumn("blob", F.sha2("text", 256))
    paths = addressed.select("doc_id", "blob")
    unseen = paths.groupBy("blob").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    if ledger is not None:
        # An entry may have been appended twice, by runs side by side or repeated ones.
        known = ledger.where(F.col("rules_version") == RULES_VERSION).dropDuplicates(["blob"])
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    unseen = unseen.select(F.col("first.doc_id").alias("_id"), F.col("blob").alias("_blob"))
    # One document stands for all copies of its blob; only its text goes to the scan.
    to_scan = addressed.join(unseen, F.col("doc_id").eqNullSafe(F.col("_id"))
                             & (F.col("blob") == F.col("_blob"))).select("blob", "text")
    entries = stage(to_scan.mapInArrow(_scan, LEDGER_SCHEMA), "secret-ledger").dropDuplicates(["blob"])
    current = entries if ledger is None else known.select(*entries.columns).unionByName(entries)
    return paths.join(current.drop("rules_version"), "blob").select("doc_id", "blob", "spans"), entries


def scan_with_ledger(docs: DataFrame, path: str) -> DataFrame:
    """The findings of ``scan_versions`` with the ledger kept at ``path``, which may not exist yet.

    What this run scans is appended there, so the next run with the same path only scans new texts, or
    all of them once the rules change.
    """
    spark = docs.sparkSession
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path) if table_exists(spark, path) else None
    findings, entries = scan_versions(docs, ledger)
    entries.write.mode("append").parquet(path)
    return findings
