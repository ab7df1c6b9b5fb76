"""Structured Streaming jobs that incrementally update tables from the landing area."""
