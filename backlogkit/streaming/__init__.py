"""Structured Streaming jobs: durable landing of feed responses and the periodic refresh."""
