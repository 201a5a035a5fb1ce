"""Structured Streaming versions of the jobs.

Each ``start_*`` function returns a running ``StreamingQuery``; the trigger is a
parameter (processing-time triggers in service, ``availableNow`` to drain
what has landed).  All sinks are idempotent per micro-batch id, so a restart
from the checkpoint neither loses nor repeats output.
"""
