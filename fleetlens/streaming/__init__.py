"""Structured Streaming jobs. Each keeps its progress in a checkpoint and writes its tables
idempotently per micro-batch id, so a batch replayed after a failure changes nothing."""
