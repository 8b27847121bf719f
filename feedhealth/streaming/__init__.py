"""Structured Streaming: micro-batch telemetry, replay-safe sinks, windows and timeouts."""
