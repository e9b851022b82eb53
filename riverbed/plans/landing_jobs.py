"""Batch jobs over the landing-folder event export in a folder of tables."""

from __future__ import annotations

from riverbed.operators import landing
from riverbed.sources.tables import read_landing_files


def file_arrival_log(spark, base_dir):
    """One record per file admitted from the landing folder: first put's time, size and lines."""
    return landing.file_arrival_log(read_landing_files(spark, base_dir))


def landing_corrections(spark, base_dir):
    """Lines read from landing files that were overwritten or deleted since."""
    return landing.landing_corrections(read_landing_files(spark, base_dir))


def file_versions(spark, base_dir):
    """Per landing path: writes, deletes, distinct contents and its last event."""
    return landing.file_versions(read_landing_files(spark, base_dir))
