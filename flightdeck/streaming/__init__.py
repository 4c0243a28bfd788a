"""Structured Streaming: micro-batch sinks and the live scoring and statistics jobs."""
