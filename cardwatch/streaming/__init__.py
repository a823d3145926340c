"""Structured Streaming jobs over the payment and alert feeds, with
checkpointed progress and exactly-once or idempotent sinks."""
