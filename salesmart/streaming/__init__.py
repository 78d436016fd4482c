"""Structured Streaming jobs that keep staging and marts current as files land."""
