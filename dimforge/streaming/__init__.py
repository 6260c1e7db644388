"""Structured Streaming: incremental loads merged as they land."""
