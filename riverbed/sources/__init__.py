"""Readers for the raw exports and live stores the jobs consume."""
