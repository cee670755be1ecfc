"""Incremental pick-up of newly landed inputs with Structured Streaming."""
