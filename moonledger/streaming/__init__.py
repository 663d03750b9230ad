"""Structured Streaming jobs. Each processes the available data and stops; the next run resumes from its checkpoint."""
