"""Structured Streaming: the alert job, its sinks, and live report counts."""
