"""Incremental loads with Structured Streaming: each run processes the log files
that arrived since the last run, exactly once, and resumes from its checkpoint."""
