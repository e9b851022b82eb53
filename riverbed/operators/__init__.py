"""Batch operators, one module per family of jobs."""
