"""Structured Streaming jobs with checkpointed, idempotent table sinks."""
