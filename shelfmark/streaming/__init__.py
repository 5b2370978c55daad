"""Structured Streaming jobs.

Each job processes the files that have landed since its last checkpoint and then stops. Rerun it with
the same ``out_dir`` to pick up new files or to recover from a failure.
"""
