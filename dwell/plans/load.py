"""The idempotent load of the raw log into the event store.

One run: validate every record, append failing records to the dead-letter
table (skipping positions already dead-lettered), keep the first arrival of
each identity, drop identities the store holds and append the rest.  Dead
letters are written before events and both steps skip what is already
there, so a run that stopped between them can simply run again; a second
run over the same records changes neither table.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.config import kept
from dwell.operators import ingest
from dwell.schemas import DEAD_LETTER_COLUMNS, RAW_COLUMNS
from dwell.sources.store import DeadLetterStore, EventStore


def with_retries(action: Callable[[int], None], attempts: int = 3, wait_s: float = 1.0) -> None:
    """Run ``action(attempt)``; on failure retry up to ``attempts - 1`` more times, ``wait_s`` apart."""
    for attempt in range(attempts):
        try:
            return action(attempt)
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(wait_s)


def checked_once(envelopes: DataFrame, profile: str = "contract") -> DataFrame:
    """The checked records, written once for all their readers; only failing ones keep their bytes."""
    checked = ingest.check_records(envelopes, profile)
    failed = ~F.col("valid")
    rows = checked.select(*ingest.RECORD_ID, "timestamp", *[F.when(failed, F.col(c)).alias(c) for c in ("key", "value")],
                          "valid", "reason", "violations", *ingest.EVENT_FIELDS)
    return kept(rows, "checked")


def dead_letter_rows(checked: DataFrame, dead: DeadLetterStore | None,
                     known: DataFrame | None, clock: Column | None = None) -> DataFrame:
    """Failing records not dead-lettered yet, with the failure time."""
    already = []
    if dead is not None:
        already.append(dead.read().select(*ingest.RECORD_ID))
    if known is not None:
        already.append(known.select(*ingest.RECORD_ID))
    skip = None
    for frame in already:
        skip = frame if skip is None else skip.unionByName(frame)
    now = clock if clock is not None else F.current_timestamp()
    return ingest.failed_records(checked, skip).withColumn("failed_at", now).select(*DEAD_LETTER_COLUMNS)


def load_log(envelopes: DataFrame, store: EventStore, dead: DeadLetterStore,
             known_dead: DataFrame | None = None, clock: Column | None = None,
             profile: str = "contract", attempts: int = 3, earlier_wins: bool = False,
             before_append: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Load ``envelopes`` once; returns the rows appended to ``store`` (materialised).

    With ``earlier_wins``, a record that precedes the one an earlier load into ``store`` took for the same
    identity takes its place, so the order of loads does not matter.  Base tables are never changed.
    ``before_append`` is called with the new rows, if there are any, before they are stored.
    """
    checked = checked_once(envelopes, profile)
    letters = dead_letter_rows(checked, dead, known_dead, clock).checkpoint(eager=True)
    if not letters.isEmpty():
        with_retries(lambda attempt: dead.append(letters if not attempt else letters.join(
            dead.read().select(*ingest.RECORD_ID), ingest.RECORD_ID, "left_anti")), attempts)
    # First arrivals are materialised once; only the stored identities of their
    # dates (at most one per day of history) are then compared.
    firsts = kept(ingest.to_raw_rows(ingest.first_records(checked), clock), "firsts")
    first, last, dates = firsts.agg(F.min(F.unix_micros("occurred_at")), F.max(F.unix_micros("occurred_at")),
                                    F.collect_set(F.to_date("occurred_at"))).first()
    if first is None:
        return firsts
    held = store.identities_between(first, last, dates)
    # Materialise before appending to the table the anti-join read; with nothing to compare, all are new.
    added = firsts if held.isEmpty() else kept(ingest.new_events(firsts, held), "added")
    if earlier_wins:
        store.put_earlier(firsts, first, last)
    if not added.isEmpty():
        if before_append:
            before_append(added.select(*RAW_COLUMNS))
        # A failed attempt may have stored a part of the rows.
        with_retries(lambda attempt: store.append(added if not attempt else ingest.new_events(
            added, store.identities_between(first, last, dates))), attempts)
    return added


def reload_range(envelopes: DataFrame, partition: int, first_offset: int, last_offset: int, store: EventStore,
                 dead: DeadLetterStore, known_dead: DataFrame | None = None) -> DataFrame:
    """Load one range of log offsets (ends included) again; what is stored already is not repeated."""
    chosen = (F.col("partition") == partition) & F.col("offset").between(first_offset, last_offset)
    return load_log(envelopes.filter(chosen), store, dead, known_dead)


def replay(dlq_records: DataFrame, store: EventStore, dead: DeadLetterStore) -> DataFrame:
    """Append the valid, not yet stored events of a dead-letter topic; a second run adds nothing."""
    checked = ingest.check_records(dlq_records)
    dead.append(dead_letter_rows(checked, dead, None))
    # Materialise before appending to the table the anti-join read.
    added = ingest.to_raw_rows(ingest.new_events(ingest.replayable_records(checked), store.identities())).checkpoint(eager=True)
    store.append(added)
    return added
