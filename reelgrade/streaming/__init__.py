"""Structured Streaming jobs that read from file sources.

Each job keeps its output and checkpoint in one ``store`` directory. A run processes all available
data and returns the accumulated output. The next run with the same store resumes from the
checkpoint with exactly-once semantics, even after a crash. No job sets a watermark, because late
data must never be dropped.
"""
