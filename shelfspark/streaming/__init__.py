"""Structured Streaming jobs. Each stores its checkpoint and tables in one directory and resumes from there."""
