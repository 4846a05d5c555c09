"""Structured Streaming jobs.

Each job processes all available data and then stops. Rerunning it with the same folder resumes from the checkpoint,
with exactly-once semantics.
"""
