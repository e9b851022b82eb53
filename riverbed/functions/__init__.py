"""Column expressions shared by the jobs: tag extraction, line splitting, payload decoding."""
