"""Structured Streaming versions of the order jobs.

Each query keeps its progress in a checkpoint folder, so a restart after a
stop resumes where it left off: file sources remember which files they
read, de-duplication state remembers which order lines were seen, and
sinks either commit exactly once (file sink) or rewrite idempotently per
micro-batch (``foreachBatch`` keyed by the batch id).
"""
