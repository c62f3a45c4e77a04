"""Structured Streaming versions of the reports, kept current as rows arrive.

Every stream checkpoints its offsets and state, so a stopped query resumes
where it left off, and writes each micro-batch once into a batch-keyed sink,
so a replayed batch adds nothing.
"""
