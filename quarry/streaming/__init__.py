"""Structured Streaming versions of the ingest and report jobs.

Every query checkpoints its progress (and state) under a caller-given
folder.  Sinks are ``foreachBatch`` writers that put each micro-batch in its
own ``batch=<id>`` folder with mode overwrite, so a batch replayed after a
restart replaces its earlier attempt instead of adding to it: together with
the checkpointed offsets every input row lands exactly once.
"""
