"""Structured Streaming jobs that incrementally update feature books, scores and monitors as files arrive."""
