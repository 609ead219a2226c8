"""Structured Streaming queries that incrementally update tables as data arrives."""
