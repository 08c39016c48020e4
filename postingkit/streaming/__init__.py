"""Structured Streaming versions of the postings and export jobs."""
