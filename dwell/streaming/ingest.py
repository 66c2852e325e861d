"""Continuous load of the raw log: the batch load inside ``foreachBatch``.

Each micro-batch is validated, dead-lettered and inserted-if-absent against
everything stored so far, so an event is stored however late its record
arrives (no watermark on this path).  Of several records of one event the first
in the log stays, in whatever order the batches bring them.  Dead letters are written before
events and both skip what is already there, so a batch that crashed between
the two simply runs again.  A failing store fails the batch; the stream then
restarts from its checkpoint instead of dead-lettering good events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dwell.plans.load import load_log
from dwell.sources.store import DeadLetterStore, EventStore
from dwell.streaming.runner import run_batches


def ingest_stream(envelopes: DataFrame, store: EventStore, dead: DeadLetterStore, checkpoint: str,
                  known_dead: DataFrame | None = None, profile: str = "contract", **trigger):
    """Start the load of a stream of envelopes; returns the streaming query."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_log(batch, store, dead, known_dead, profile=profile, earlier_wins=True)

    return run_batches(envelopes, handle, checkpoint, name=trigger.pop("name", None), **trigger)
