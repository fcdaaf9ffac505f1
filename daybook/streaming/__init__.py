"""Structured Streaming jobs that keep the ingested tables current as files arrive."""
