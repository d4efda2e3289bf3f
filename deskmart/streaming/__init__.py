"""Structured Streaming pipelines that update tables incrementally as export files arrive."""
