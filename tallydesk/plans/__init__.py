"""Whole-run jobs: landing the sources, the reporting snapshot, JSON export and event merges."""
