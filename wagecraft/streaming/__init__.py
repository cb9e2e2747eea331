"""Structured Streaming operators that incrementally update tables as new files arrive."""
