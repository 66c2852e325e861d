"""Structured Streaming jobs.

Stateless steps run inside ``foreachBatch`` with the same operators as the
batch jobs; what a job must remember between micro-batches lives in tables
under its run folder, written so that a retried batch changes nothing.  The
source position lives in the stream's checkpoint, so a stopped job resumes
where it stopped.
"""
