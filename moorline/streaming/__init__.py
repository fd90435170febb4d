"""Structured Streaming jobs that update persisted tables as report files arrive."""
