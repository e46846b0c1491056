"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``, to which the caller adds a
checkpoint location and a trigger. Batches are idempotent, so they can be retried after a failure.

Functions that take a data directory replay its stored tables through a job and return the final
result. They write to ``database`` if given, otherwise to a new scratch database. If ``folder`` is set,
they persist their checkpoint, state and output there, so a later call can resume where they stopped,
even from another process.
"""
