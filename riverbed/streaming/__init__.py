"""Structured Streaming jobs with exactly-once sinks that survive restarts."""
