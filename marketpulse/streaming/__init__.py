"""Structured Streaming forms of the post job."""
